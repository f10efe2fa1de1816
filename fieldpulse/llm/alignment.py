"""Aligns the tokens that two tokenizers make of the same text.

Tokens of both stand for bytes of the text.  Where a token of each ends at the
same byte, the text can be cut, and the tokens between neighbouring cuts belong
together.  Cuts are found by dividing: look near the middle of a stretch for an
end that the other tokenizer shares (by bisection), cut there and go on with
both halves; a stretch without a shared end is a group.  All stretches of a
block of documents take their steps at once.

Tokens that overlap are linked.  How often two ids are linked in the whole
corpus tells which links are usual.  Links are counted per block before they
are shuffled, and a block gets back only the counts of its own pairs, so
neither pairs nor documents pass through the driver or one task.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import checkpoint_root
from ..sources.tables import load
from .bpe import byte_alphabet, read_vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 2 << 20         # text that is aligned at once

DOCUMENT = "doc_id: {id}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, groups: string"
BLOCK = "block string, docs array<struct<" + DOCUMENT + ">>, links binary, pairs array<bigint>, counts array<bigint>"


class Pair:
    """Both tokenizers, and the bytes of every token."""

    def __init__(self, vocabulary: str, pieces: bytes):
        spec = json.loads(vocabulary)
        special = {t["id"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        # Ids follow the order of the merges.
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
        self.vocabulary = vocabulary
        self.first = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.second.get_piece_size()
        self.pieces = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in ((i, self.second.id_to_piece(i)) for i in range(size))]
        self.lengths_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths_a[list(ranks.values())] = [len(t) for t in ranks]
        self.lengths_b = np.array([len(p) for p in self.pieces])
        # Ids as text, with what stands after them: within a group, between its sides, after it.
        top = max(len(self.lengths_a), size)
        self.written = [f"{i}{mark}".encode() for mark in ",|;" for i in range(top)]
        self.top = top

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.first.encode_to_numpy(" " + text, disallowed_special=())
        except ValueError:  # a run of white space too long for its patterns
            other = Tokenizer.from_str(self.vocabulary)
            other.encode_special_tokens = True
            return np.array(other.encode(" " + text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _pair(vocabulary: str, pieces: bytes) -> Pair:
    """Kept for the tasks that follow in the same process."""
    return Pair(vocabulary, pieces)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which tokens of A end where one of B does.

    Ends grow over all documents; ``first`` and ``last`` are the tokens at
    which each document starts and ends.  Both tokenizers end with the document.
    """
    cut = np.zeros(len(ends_a), bool)
    cut[last] = True
    low, high, step = first, last, np.zeros(len(first), int)
    while len(low):
        live = (low < high) & (step <= 2 * (high - low))
        low, high, step = low[live], high[live], step[live]
        # The middle, then its neighbours on either side in turn.
        at = (low + high) // 2 + np.where(step % 2, (step + 1) // 2, -(step // 2))
        inside = (at >= low) & (at < high)
        end = ends_a[np.where(inside, at, low)]
        found = inside & (ends_b[np.searchsorted(ends_b, end)] == end)
        cut[at[found]] = True
        rest = ~found
        low, high, step = (np.concatenate(x) for x in (
            (low[found], at[found] + 1, low[rest]), (at[found], high[found], high[rest]),
            (np.zeros(2 * found.sum(), int), step[rest] + 1)))
    return cut


def _align(texts: list[str | None], pair: Pair, keep: bool) -> tuple[list[tuple], np.ndarray]:
    """(n_a, n_b, n_groups, n_links, digest, groups) of each text, and all links in order."""
    plain = [t or "" for t in texts]
    second = pair.second.encode(plain, num_threads=1)
    a, b = [], []
    for text, ids in zip(plain, second):
        whole = bool(text) and b"".join(map(pair.pieces.__getitem__, ids)) == b" " + text.encode()
        a.append(pair.encode(text) if whole else np.empty(0, np.uint32))
        b.append(np.array(ids if whole else [], np.uint32))
    start_a, start_b = (np.cumsum([0, *map(len, x)]) for x in (a, b))
    a, b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
    ends_a, ends_b = np.cumsum(pair.lengths_a[a]), np.cumsum(pair.lengths_b[b])
    some = np.flatnonzero(np.diff(start_a))
    cut_a = shared_cuts(ends_a, ends_b, start_a[some], start_a[some + 1] - 1)
    cut_b = np.zeros(len(b), bool)
    cut_b[np.searchsorted(ends_b, ends_a[cut_a])] = True

    # Bytes between neighbouring ends of either side belong to one token of each: a link.
    ends = np.sort(np.concatenate([ends_a, ends_b[~cut_b]]), kind="stable")
    links = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]

    # Tokens in the order in which groups are written, each with the mark that follows it.
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    before_b = np.append(0, np.flatnonzero(cut_b) + 1)
    through_a = np.flatnonzero(cut_a) + 1
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + before_b[group_a]] = a + pair.top * cut_a
    if len(b):
        written[np.arange(len(b)) + through_a[group_b]] = b + 2 * pair.top * cut_b
    written = written.tolist()
    ends_of_docs = np.append(0, ends_a)[start_a]
    links_at = np.searchsorted(ends, ends_of_docs, side="right")
    groups_at = np.append(0, np.cumsum(cut_a))[start_a]
    out = []
    for i in range(len(texts)):
        text = b"".join(map(pair.written.__getitem__, written[start_a[i] + start_b[i]:start_a[i + 1] + start_b[i + 1]]))[:-1]
        out.append((int(start_a[i + 1] - start_a[i]), int(start_b[i + 1] - start_b[i]), int(groups_at[i + 1] - groups_at[i]),
                    int(links_at[i + 1] - links_at[i]), hashlib.sha256(text).hexdigest() if text else "",
                    text.decode() if keep else None))
    return out, links


def _packed(links: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Links as numbers of their pairs (the most frequent are smallest), with the pairs and their counts."""
    pairs, which, counts = np.unique(links, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    # Low and high bytes apart compress better.
    split = rank[which].view(np.uint8).reshape(-1, 4).T.tobytes()
    return zstandard.compress(split, 1), pairs[order], counts[order]


def _unpacked(packed: bytes) -> np.ndarray:
    split = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(split.T).view(np.uint32).ravel()


def aligned_documents(docs: DataFrame, vocabulary_path: str | None = None, pieces_path: str | None = None,
                      keep_groups: bool = True) -> DataFrame:
    """One row per row of ``docs`` (doc_id of any type, text; other columns are left out).

    n_a and n_b count the tokens of the byte-level vocabulary (of the text after
    a space) and of the pieces, n_groups the groups, n_links the overlapping
    tokens, n_best the links whose pair is the most frequent of its piece, and
    count_sum adds up how often each link's pair is linked in the corpus.
    ``groups`` writes the ids out as ``a1,a2|b1;a3|b2,b3``, unless
    ``keep_groups`` is false, and groups_sha256 is its digest.

    Null and empty texts, and those that the pieces don't give back byte for
    byte, have no tokens: zeros and empty strings.  Repeated rows count each
    time.  An empty table gives no rows.  Paths default to the folder that the
    environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    folder = os.environ.get("TOKENIZER_DIR", "")
    vocabulary = read_vocabulary(spark, vocabulary_path or os.path.join(folder, BYTE_VOCABULARY))
    files = spark.sparkContext.broadcast((vocabulary, _read(spark, pieces_path or os.path.join(folder, PIECES))))
    rows = docs.select("doc_id", "text")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*files.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            blocks = sizes // BLOCK_BYTES
            for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(blocks)) + 1):
                if not len(part):
                    continue
                some = batch.slice(int(part[0]), len(part))
                found, links = _align(some.column("text").to_pylist(), pair, keep_groups)
                packed, pairs, counts = _packed(links)
                fields = [some.column("doc_id"), *(pa.array(c) for c in zip(*found))]
                fields[-1] = fields[-1].cast(pa.string())
                docs_ = pa.StructArray.from_arrays(fields, NAMES)
                whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                         for x in (docs_, pa.array(pairs), pa.array(counts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), whole[0], pa.array([packed], pa.binary()), *whole[1:]],
                    ["block", "docs", "links", "pairs", "counts"])
            pa.default_memory_pool().release_unused()

    kind = rows.schema["doc_id"].dataType.simpleString()
    blocks = rows.mapInArrow(align, BLOCK.replace("{id}", kind)).checkpoint()

    pairs = blocks.select("block", F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "n"))
    piece = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("piece", piece)
    most = totals.groupBy("piece").agg(F.max("total").alias("most"))
    usual = totals.join(most, "piece").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = pairs.join(usual, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "total", "best")).alias("known"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                docs_ = row.column("docs").flatten()
                pairs_, total, best = np.empty(0, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
                if row.column("known").is_valid()[0].as_py():
                    pairs_, total, best = (c.to_numpy(zero_copy_only=False) for c in row.column("known").flatten().flatten())
                order = np.argsort(pairs_)
                mine = order[np.searchsorted(pairs_[order], row.column("pairs").flatten().to_numpy())]
                which = _unpacked(row.column("links")[0].as_py())
                ends = np.cumsum(np.append(0, docs_.field("n_links").to_numpy()))
                sums = [np.diff(np.append(0, np.cumsum(x.astype(np.int64)[mine][which]))[ends]) for x in (best, total)]
                yield pa.RecordBatch.from_arrays([*docs_.flatten(), *map(pa.array, sums)], [*NAMES, "n_best", "count_sum"])

    out = DOCUMENT.replace("{id}", kind).replace(":", "") + ", n_best bigint, count_sum bigint"
    return blocks.select("block", "docs", "links", "pairs").join(known, "block", "left").mapInArrow(add, out)


NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "groups"]


def _read(spark: SparkSession, path: str) -> bytes:
    """A file from a local path or any storage that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    return aligned_documents(docs, keep_groups=False).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
