"""Passages that repeat across documents, found with a sparse suffix array.

Of every WINDOW neighbouring starts, only the suffix whose first GRAM words
have the smallest hash is kept, so equal passages of LEAST words keep the same
suffixes wherever they stand.  The kept suffixes are sorted over the cluster.
Where neighbours start with the same words, the match is extended to the left
and to the right, and counts when it reaches LEAST words in two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load

LEAST = 50                    # words in a repeated passage, at least
GRAM = 26                     # words that neighbours must share at once
WINDOW = LEAST - GRAM + 1     # starts of which one is kept
REACH = LEAST - GRAM          # words looked at on either side
HELD_ROWS = 50_000            # suffixes that a task compares at once
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def kept_suffixes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the first words, position, words to the right, words to the left) of each kept suffix.

    Words are what white space separates, in lower case; the sides hold a byte
    pair per word, nearest first, as 16-bit hashes with 0 beyond the text.
    """
    words = (text or "").lower().encode("utf-8", "replace").split()
    if len(words) < LEAST:
        return (np.empty(0, np.uint64), np.empty(0, np.int64), *[np.empty((0, REACH), np.uint16)] * 2)
    digest = xxhash.xxh3_64_digest
    hashes = np.frombuffer(b"".join(map(digest, words)), np.uint64)
    n = len(words) - GRAM + 1
    grams = hashes[:n].copy()
    for i in range(1, GRAM):
        grams = grams * _STEP + hashes[i:i + n]
    grams = _mix(grams)
    kept = np.unique(np.arange(n - WINDOW + 1) + np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(1))
    short = np.zeros(len(words) + 2 * REACH, np.uint16)
    short[REACH:-REACH] = np.maximum(1, hashes & np.uint64(0xFFFF))
    around = np.lib.stride_tricks.sliding_window_view(short, REACH)
    return grams[kept], kept, around[kept + REACH + GRAM], around[kept][:, ::-1]


def sample_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 256):
            rows = batch.slice(part, 256)
            found = [kept_suffixes(t.as_py()) for t in rows["text"]]
            docs = np.repeat(rows["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64), [len(f[0]) for f in found])
            grams, at, right, left = (np.concatenate([f[i] for f in found]) for i in range(4))
            yield _suffixes(grams.view(np.int64), docs, at, right, left)


def _binary(rows: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * 2 * REACH
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _suffixes(grams: np.ndarray, docs: np.ndarray, at: np.ndarray, right: np.ndarray, left: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(grams), pa.array(docs), pa.array(at.astype(np.int32)), _binary(right), _binary(left)],
        ["gram", "doc_id", "at", "right", "left"])


def windows_of_words(grams: np.ndarray, docs: np.ndarray, right: np.ndarray, left: np.ndarray) -> Iterator[tuple]:
    """The suffixes' stretches of LEAST words around their first GRAM, by how many words lie to the left.

    Gives (words to the left, rows sorted by stretch and document, hash of each
    row's stretch, first row of each group of equal stretches, size of each
    group).  Stretches that a text's start or end cuts short are left out.
    """
    def prefixes(side: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        out = [np.zeros(len(side), np.uint64)]
        for i in range(REACH):
            out.append(_mix(out[-1] + _STEP * side[:, i]))
        return out, np.cumprod(side > 0, axis=1).sum(1)

    (rights, right_words), (lefts, left_words) = prefixes(right), prefixes(left)
    for n in range(REACH + 1):
        rows = np.flatnonzero((left_words >= n) & (right_words >= REACH - n))
        if not len(rows):
            continue
        key = _mix(grams[rows].view(np.uint64) + _mix(lefts[n][rows]) * _STEP + _mix(rights[REACH - n][rows] ^ _STEP))
        order = np.lexsort((docs[rows], key))
        key = key[order]
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        yield n, rows[order], key, start, np.diff(np.r_[start, len(key)])


def compared(part: list[np.ndarray], cut: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (doc_id, start, end) among suffixes, and stretches to compare elsewhere.

    Suffixes marked in ``cut`` belong to a group of equal first words of which
    other rows lie elsewhere.  Their stretches come out with ``gram`` and
    ``key``; of those that documents here share, the first and the last
    document are enough.
    """
    grams, docs, at, right, left = part
    to_left, to_right = np.full(len(grams), -1), np.full(len(grams), -1)
    for n, rows, key, start, sizes in windows_of_words(grams, docs, right, left):
        several = docs[rows[start]] != docs[rows[start + sizes - 1]]
        shared = np.repeat(several, sizes)
        to_left[rows[shared]] = n
        to_right[rows[shared]] = np.maximum(to_right[rows[shared]], REACH - n)
        sent = ~shared
        sent[start] = sent[start + sizes - 1] = True
        sent &= cut[rows]
        if sent.any():
            yield _stretches(docs[rows[sent]], at[rows[sent]] - n, at[rows[sent]] - n + LEAST, grams[rows[sent]], key[sent])
    hit = to_left >= 0
    yield _stretches(docs[hit], (at - to_left)[hit], (at + GRAM + to_right)[hit])


def _stretches(docs: np.ndarray, start: np.ndarray, end: np.ndarray, *keys: np.ndarray) -> pa.RecordBatch:
    keys = [pa.array(k.view(np.int64)) for k in keys] or [pa.nulls(len(docs), pa.int64())] * 2
    return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(start.astype(np.int64)), pa.array(end.astype(np.int64)), *keys],
                                      ["doc_id", "start", "end", "gram", "key"])


def matches_of_runs(batches: Iterator[pa.RecordBatch], held_rows: int) -> Iterator[pa.RecordBatch]:
    """Compares suffixes that are sorted by their first words, about ``held_rows`` at a time.

    The task's first and last group of equal first words may go on in another
    task, and a group of more than ``held_rows`` doesn't fit at once: these are cut.
    """
    def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        sides = [np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REACH) for c in ("right", "left")]
        return [batch["gram"].to_numpy(), batch["doc_id"].to_numpy(), batch["at"].to_numpy(), *sides]

    held: list[np.ndarray] = []
    goes_on = True  # the first group held may have rows before it
    for batch in chain(batches, [None]):
        if batch is not None and len(batch):
            held = [np.concatenate(c) for c in zip(held, columns(batch))] if held else columns(batch)
        if not held or batch is not None and len(held[0]) < held_rows:
            continue
        grams = held[0]
        starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        sizes = np.diff(np.r_[starts, len(grams)])
        everything = batch is None or len(starts) == 1
        cut = np.zeros(len(grams), bool)
        cut[:sizes[0]] = goes_on
        cut[starts[-1]:] |= everything
        # Otherwise the last group waits for the next rows.
        taken = (np.repeat(sizes > 1, sizes) | cut) & (everything | (np.arange(len(grams)) < starts[-1]))
        if taken.any():
            yield from compared([c[taken] for c in held], cut[taken])
        goes_on = everything
        held = [] if everything else [c[starts[-1]:] for c in held]


def repeated_passages(df: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """(doc_id, start, end) of every passage of LEAST words or more that another document has too.

    Positions count words from 0, ``end`` exclusive; passages of a document
    that touch are one.  Texts that are null or shorter have none; rows without
    an id are left out, and rows that share an id are one document.  Suffixes
    with equal first words are spread over tasks by the words around them.
    Where a group lies in several tasks, each compares its own part, and the
    stretches of LEAST words are then matched between the parts by their hashes.
    """
    rows = df.select(doc_id.cast("long").alias("doc_id"), text.alias("text")).where("doc_id is not null")
    suffixes = rows.mapInArrow(sample_texts, "gram long, doc_id long, at int, right binary, left binary")
    order = ["gram", "right", "left", "doc_id"]
    held_rows = HELD_ROWS
    found = (suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(lambda batches: matches_of_runs(batches, held_rows),
                         "doc_id long, start long, end long, gram long, key long").checkpoint())
    same = Window.partitionBy("gram", "key")
    between = (found.where("key is not null")
               .withColumn("several", F.min("doc_id").over(same) < F.max("doc_id").over(same)).where("several"))
    columns = ["doc_id", "start", "end"]
    spans = found.where("key is null").select(columns).union(between.select(columns)).distinct()

    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    islands = spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn(
        "island", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy("doc_id", "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of every document that stand in other documents too."""
    return repeated_passages(load(spark, data_dir, "documents", "doc_id", "text"), F.col("doc_id"), F.col("text"))
