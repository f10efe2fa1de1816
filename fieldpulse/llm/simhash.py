"""SimHash near-duplicates.

A fingerprint has 64 bits, each set where more than half of the hashes of the
text's word shingles have it set.  Fingerprints that differ in few bits are
found by pigeonhole: of ``n`` blocks of bits, at most MAX_BITS can differ, so
two close fingerprints agree in the other blocks, for at least one choice of
them.  Fingerprints with the same choice of blocks meet in one task, which
compares them and passes on just enough links to connect the close ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import checkpoint_root
from ..sources.tables import load
from .graph import components

SHINGLE = 4
MAX_BITS = 4
#: Fingerprints that agree in the same blocks are compared pair by pair up to
#: this number; larger crowds are linked through the points between them.
CROWD = 2000


def simhash(text: str | None) -> int:
    """Fingerprint of a whole text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest, last = xxhash.xxh64_digest, min(SHINGLE, len(words))
    hashes = np.frombuffer(b"".join([digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[last:])]), np.uint8)
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 20):
        bits += np.unpackbits(hashes[part:part + (1 << 20)]).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes) // 8).view(">i8")[0])


@F.arrow_udf(LongType())
def fingerprint(text: pa.Array) -> pa.Array:
    return pa.array([simhash(t.as_py()) for t in text], pa.int64())


def block_masks(n_fingerprints: int) -> list[int]:
    """Bit masks of which two close fingerprints agree in at least one.

    More blocks make longer keys and more of them; this takes the number of
    blocks that gives the least work for so many fingerprints.
    """
    def work(blocks: int) -> float:
        return comb(blocks, MAX_BITS) * (1 + n_fingerprints / 2 ** (64 * (blocks - MAX_BITS) / blocks))

    n = min(range(MAX_BITS + 1, 13), key=work)
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(blocks, n - MAX_BITS)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def linked(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints among neighbours with equal keys.

    Rows come sorted by key.  Each step compares every row with the one ``d``
    places on; rows that are connected already give no further link.
    """
    label = np.arange(len(keys))
    found: list[tuple[int, int]] = []
    near = np.arange(len(keys))
    for d in range(1, len(keys)):
        near = near[near < len(keys) - d]
        near = near[keys[near] == keys[near + d]]
        if not len(near):
            break
        close = near[np.bitwise_count(prints[near] ^ prints[near + d]) <= MAX_BITS]
        close = close[label[close] != label[close + d]]
        for i in close.tolist():
            a, b = i, i + d
            while label[a] != a:
                a = label[a]
            while label[b] != b:
                b = label[b]
            if a != b:
                label[max(a, b)] = min(a, b)
                found.append((i, i + d))
        if len(close):
            while (label[label] != label).any():
                label = label[label]
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def links_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows (key, fingerprint) sorted by key; members of crowds come out with a null partner."""
    def out(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        partner = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), partner], ["a", "b"])

    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        crowded = np.repeat(sizes > CROWD, sizes)
        done = np.arange(len(keys)) < (len(keys) if batch is None else starts[-1])
        if crowded.any():
            yield out(prints[crowded], None)
        few = done & ~crowded & np.repeat(sizes > 1, sizes)
        yield out(*linked(keys[few], prints[few]))
        # The last run may go on.  Of a crowd, enough rows stay to know it again.
        rest = slice(-CROWD - 1, None) if crowded[-1] else ~done
        keys, prints = (keys[rest], prints[rest]) if batch is not None else (keys[:0], prints[:0])


def crowd_links(crowd: DataFrame) -> DataFrame:
    """Links among fingerprints of large crowds, in work linear in their number.

    Two fingerprints differ in at most 4 bits just when some point differs
    from each in at most 2.  Around a point there are 2,081 at most.
    """
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i, j in combinations(range(64), 2))]
    points = crowd.select("a", F.explode(F.lit([signed(f) for f in flips]).cast("array<bigint>")).alias("flip"))
    return (points.groupBy(F.col("a").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_set("a").alias("near"))
            .where(F.size("near") > 1).select(F.explode("near").alias("a"), F.array_min("near").alias("b")))


def near_duplicates(df: DataFrame, text: Column, *ids: str) -> DataFrame:
    """(*ids, fingerprint, component_id, component) for every row of ``df``.

    Rows are linked when their fingerprints differ in at most MAX_BITS bits.
    ``component_id`` is the smallest first id that can be reached over links;
    rows whose first id is null take part and only get null when no row they
    reach has one.  ``component`` is the smallest fingerprint of the component
    and tells components apart whose rows share ids or have none.  Null and
    empty texts have fingerprint 0.
    """
    checkpoint_root(df.sparkSession)
    prints = df.select(*ids, fingerprint(text).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(ids[0]).alias("first_id"))
    masks = block_masks(classes.count())
    parts = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(m))))
                      for i, m in enumerate(masks)])
    keyed = classes.select("fingerprint", F.explode(parts).alias("key"))
    links = (keyed.repartition("key").sortWithinPartitions("key")
             .mapInArrow(links_of_runs, "a long, b long").checkpoint())
    pairs, crowd = links.where("b is not null"), links.where("b is null").select("a").distinct()
    if not crowd.isEmpty():
        pairs = pairs.union(crowd_links(crowd))

    members = components(pairs).join(classes, F.col("node") == F.col("fingerprint"))
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    joined = members.join(least, "component").select("fingerprint", "component_id", "component")
    answer = classes.join(joined, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("component", "fingerprint").alias("component"))
    # Stored first, so that adaptive execution can split a fingerprint that many rows share.
    return prints.join(answer.checkpoint(), "fingerprint").select(*ids, "fingerprint", "component_id", "component")


def deduplicated_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents are told apart by id and text, so rows that repeat both count as
    one, and documents without an id stay apart if their texts do.
    """
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    groups = near_duplicates(marked, F.col("text"), "doc_id", "_text")
    kept = groups.groupBy("component").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("_id"), "_text")).alias("first"))
    kept = kept.select("first._id", "first._text").alias("kept")
    same = F.col("docs.doc_id").eqNullSafe(F.col("kept._id")) & (F.xxhash64("docs.text") == F.col("kept._text"))
    return docs.alias("docs").join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = near_duplicates(load(spark, data_dir, "documents", "doc_id", "text"), F.col("text"), "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
