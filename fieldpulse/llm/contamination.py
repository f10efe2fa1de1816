"""Finds texts of a benchmark inside training documents, word for word.

Documents lie in shards, one per task and few megabytes of text.  A shard
sorts the suffixes of its documents (a suffix starts at a word) and looks
every suffix of a benchmark text up in them by binary search, so it learns
where WINDOW words in a row are the same.  Suffixes whose first GRAM words
start no benchmark suffix are left out of the sort: they can match none.
Neighbouring places are joined to the longest match.

No document leaves its task.  The benchmark is sent to all tasks in blocks of
about BLOCK_CHARS characters, so it may have any size; with several blocks, each
adds to what the blocks before it found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import load

WINDOW = 10                   # words in a row that count as a match; a shorter text counts whole
GRAM = 4                      # first words by which suffixes are kept
SHARD_BYTES = 4 << 20
BLOCK_CHARS = 32 << 20
FOUND = "struct<hit: binary, n_words: bigint, n_hit: bigint, matches: array<struct<item_id: string, word: int, words: int>>>"

# Letters in lower case, digits and everything beyond ASCII make words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_BYTE_VALUE = np.random.default_rng(1).integers(1, 2 ** 64, 256, dtype=np.uint64)[_LOWER]
_BYTE_VALUE[~_IN_WORD[_LOWER]] = 0
_STEP, _BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2 ** 64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in order, and where each text's words start."""
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, np.uint8)
    ends = ends - ends[0]
    value = _BYTE_VALUE[data]
    inside = value > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < len(data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    size = max(SHARD_BYTES, 1 << int(len(data)).bit_length())
    hashes = np.add.reduceat(value * _powers(_STEP, size)[:len(data)], starts) if len(starts) else np.empty(0, np.uint64)
    return _mixed(hashes * _powers(_BACK, size)[starts]), np.searchsorted(starts, ends)


def _grams(hashes: np.ndarray, length: int) -> np.ndarray:
    out = hashes[:len(hashes) - length + 1].copy()
    for i in range(1, length):
        out = out * np.uint64(_STEP) + hashes[i:len(hashes) - length + 1 + i]
    return out


class Benchmark:
    """The suffixes of a block of benchmark texts, by the number of words that must match."""

    def __init__(self, item_ids: list[str], texts: pa.Array):
        self.item_ids = item_ids
        hashes, starts = word_hashes(texts)
        self.words = np.unique(hashes)
        sizes = np.diff(starts)
        lengths = np.minimum(sizes, WINDOW)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]):
            items = np.flatnonzero(lengths == length)
            counts = sizes[items] - length + 1
            at = np.repeat(starts[items], counts) + np.concatenate([np.arange(c) for c in counts])
            keys, which = np.unique(self.keys(hashes, at, length), return_inverse=True)
            # Each suffix with the texts that hold it, by suffix.
            owners = np.unique(np.stack([which, np.repeat(items, counts)], 1), axis=0)
            gram = min(GRAM, length)
            self.searches.append((int(length), np.unique(_grams(hashes, gram)[at]), keys,
                                  np.searchsorted(owners[:, 0], np.arange(len(keys) + 1)), owners[:, 1]))

    def keys(self, hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        """The first words of suffixes as byte strings that sort like them; words of no text are 0."""
        rows = hashes[at[:, None] + np.arange(length)]
        place = np.minimum(np.searchsorted(self.words, rows), len(self.words) - 1)
        known = np.where(self.words[place] == rows, place + 1, 0).astype(">u4")
        return np.ascontiguousarray(known).view(f"S{4 * length}").ravel()

    def matches(self, hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, places, texts) for each number of words: where so many words are those of a text."""
        for length, grams, keys, first, owners in self.searches:
            gram = min(GRAM, length)
            if len(hashes) < length:
                continue
            start = _grams(hashes, gram)
            place = np.minimum(np.searchsorted(grams, start), len(grams) - 1)
            at = np.flatnonzero(grams[place] == start)
            # A suffix ends with its document.
            at = at[at + length <= starts[np.searchsorted(starts, at, side="right")]]
            suffixes = self.keys(hashes, at, length)
            order = np.argsort(suffixes, kind="stable")
            suffixes, at = suffixes[order], at[order]
            low, high = np.searchsorted(suffixes, keys), np.searchsorted(suffixes, keys, side="right")
            found = np.flatnonzero(high > low)
            for key in found:
                held = owners[first[key]:first[key + 1]]
                places = at[low[key]:high[key]]
                yield length, np.repeat(places, len(held)), np.tile(held, len(places))


def _longest(places: np.ndarray, items: np.ndarray, words: np.ndarray, starts: np.ndarray):
    """For each document and text the longest run of matching places: document, text, place, words."""
    places, items, words = (x[np.lexsort((places, items))] for x in (places, items, words))
    doc = np.searchsorted(starts, places, side="right") - 1
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) != 1) | (np.diff(items) != 0) | (np.diff(doc) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places)) - 1
    length = places[last] - places[first] + words[last]
    order = np.lexsort((places[first], -length, items[first], doc[first]))
    doc, item, place, length = (x[order] for x in (doc[first], items[first], places[first], length))
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0)
    return doc[new], item[new], place[new], length[new]


def find(benchmark: Benchmark, texts: pa.Array, before: pa.Array) -> list[dict]:
    """What the documents of a shard share with the benchmark, added to what is known from ``before``."""
    hashes, starts = word_hashes(texts)
    hit = np.zeros(len(hashes) + 1, int)
    found = [(p, i, np.full(len(p), n)) for n, p, i in benchmark.matches(hashes, starts)]
    matches = [[] for _ in range(len(texts))]
    if found:
        places, items, words = (np.concatenate(x) for x in zip(*found))
        np.add.at(hit, places, 1)
        np.add.at(hit, places + words, -1)
        for d, i, place, length in zip(*(x.tolist() for x in _longest(places, items, words, starts))):
            matches[d].append({"item_id": benchmark.item_ids[i], "word": place - int(starts[d]), "words": length})
    hit = np.cumsum(hit[:-1]) > 0
    out = []
    for d, known in enumerate(before.to_pylist()):
        mine = hit[starts[d]:starts[d + 1]]
        if known is not None:
            mine = mine | np.unpackbits(np.frombuffer(known["hit"], np.uint8), count=len(mine)).astype(bool)
            matches[d] = known["matches"] + matches[d]
        out.append({"hit": np.packbits(mine).tobytes(), "n_words": len(mine), "n_hit": int(mine.sum()),
                    "matches": matches[d]})
    return out


def shards(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring rows of up to SHARD_BYTES, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SHARD_BYTES, side="right")))
        yield slice(start, end)
        start = end


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (any columns, among them text) with n_words, n_hit (words inside a
    match) and matches: for each benchmark text that occurs, its item_id and
    the longest match (first word, from 0, and number of words).

    ``benchmark`` has item_id and text.  Texts without words match nothing, on
    either side; a null text has none.  Repeated texts count for each of their
    ids; a null id is listed as an empty string.  Columns of ``docs`` that are named like a
    new one are replaced.  An empty benchmark matches nothing.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text") \
        .where("text is not null")
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    out = docs.withColumn("_found", F.lit(None).cast(FOUND))
    schema = out.schema["_found"].dataType

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        texts = part["text"].combine_chunks()
        shared = spark.sparkContext.broadcast(
            Benchmark(part["item_id"].to_pylist(), texts if isinstance(texts, pa.Array) else pa.array([], pa.string())))

        @F.arrow_udf(schema)
        def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            kind = pa.struct([("hit", pa.binary()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(
                pa.struct([("item_id", pa.string()), ("word", pa.int32()), ("words", pa.int32())])))])
            for text, before in batches:
                yield pa.array([row for s in shards(text) for row in find(shared.value, text[s], before[s])], kind)

        out = out.withColumn("_found", search("text", "_found"))
        if block + 1 < blocks:
            out = out.checkpoint()
    return out.withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "n_hit", "matches")}).drop("_found")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their columns, that share no match with the benchmark."""
    return benchmark_matches(docs.withColumn("_row", F.struct(*docs.columns)), benchmark) \
        .where("n_hit = 0").select("_row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that stand in a benchmark text, and in which texts."""
    found = benchmark_matches(load(spark, data_dir, "documents", "doc_id", "text"),
                              load(spark, data_dir, "benchmark", "item_id", "text"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
