"""Language identification by compression.

One raw-content zstandard dictionary per language, made of sample texts.  A
text belongs to the language whose dictionary compresses it best; the answer
is rejected when the runner-up is about as good.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load
from .samples import passage

UNKNOWN = "und"
SAMPLE_TEXTS = 200        # labelled texts per language that a dictionary is made of, at most
SAMPLE_PARTS = 32         # parts of a language that are ranked by themselves first
SAMPLE_CHARS = 2000       # characters of the passage that each of them gives, from anywhere in it
BLOCK = 1024              # bytes compressed at a time, so that the dictionary matters to the end of a text
LEVEL = 5
MIN_MARGIN = 0.002        # the best must be smaller than the runner-up by this share

# Bytes other than letters, the apostrophe and parts of non-ASCII characters become spaces.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 or b == 39 else 32 for b in range(256))


def _letters_only(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def fit_dictionaries(df: DataFrame, text: str = "text", lang: str = "lang", order: str = "doc_id") -> dict[str, bytes]:
    """Dictionary content for each value of ``lang``.

    Takes a passage of up to SAMPLE_TEXTS labelled texts per language, chosen by a
    hash of ``order`` and the text; rows that share both count once.
    Rows with a null text or language aren't used; without any, the result is
    empty.  A dictionary holds at most SAMPLE_TEXTS * SAMPLE_CHARS characters.
    """
    key = F.xxhash64(order, text)
    rows = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), passage(F.col(text), SAMPLE_CHARS, key).alias("text"), key.alias("key"))
    # Hashes first, so that tasks pass on no more texts than the sample holds.
    # The smallest of a language are among the smallest of its parts, which many tasks can rank.
    last = rows.select("lang", "key").distinct().withColumn("part", F.pmod("key", F.lit(SAMPLE_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        last = last.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy("key"))).where(F.col("n") <= SAMPLE_TEXTS)
    last = last.groupBy("lang").agg(F.max("key").alias("last"))
    # One row per language, as the dictionaries have: texts stay where they are.
    rows = rows.join(F.broadcast(last), "lang").where("key <= last").select("lang", "key", "text").distinct().collect()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(rows):
        texts.setdefault(row.lang, []).append(_letters_only(row.text))
    return {k: b" ".join(v) for k, v in sorted(texts.items()) if len(b"".join(v)) >= 8}


def classify(text: str | None, coders: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """Language, score and margin of a whole text.

    The score is the best language's share when each byte that another needs
    more halves that one's weight.
    """
    if not text or not any(map(str.isalpha, text)) or not coders:
        return UNKNOWN, 0.0, 0.0
    data = _letters_only(text)
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)] or [b""]
    sizes = {k: sum(len(c.compress(b)) for b in blocks) for k, c in coders.items()}
    best, *others = sorted(sizes, key=lambda k: (sizes[k], k))
    margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
    return best, 1 / sum(2.0 ** max(-1000, sizes[best] - s) for s in sizes.values()), margin


def identify(text: Column, spark: SparkSession, dictionaries: dict[str, bytes]) -> Column:
    """Struct (lang, score, rejected) for a text column.

    Texts that are null or have no letter are ``und``, with score 0, and
    rejected.  Others get a learned language, rejected when the margin is
    narrow; with a single language to choose from there is no runner-up.
    """
    shared = spark.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = {}
        for name, content in shared.value.items():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            coders[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False,
                                                    write_checksum=False, write_dict_id=False)
        for batch in batches:
            found = [classify(t.as_py(), coders) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] == UNKNOWN or f[2] < MIN_MARGIN for f in found], pa.bool_())],
                ["lang", "score", "rejected"])

    # Spark would predict again for each use of the result, such as a filter on it.
    return predict.asNondeterministic()(text)


def identified_documents(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with ``lang`` set to it.

    Learns from the documents that have a language.  When none has, nothing
    can be told apart and all documents stay as they are.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs
    name = max(docs.columns, key=len) + "_"  # longer than any column's, so none has it
    found = docs.withColumn(name, identify(F.col("text"), docs.sparkSession, dictionaries))
    return found.where(~F.col(name)["rejected"]).withColumn("lang", F.col(name)["lang"]).select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = load(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    dictionaries = fit_dictionaries(docs.where("not held_out"))
    found = docs.withColumn("found", identify(F.col("text"), spark, dictionaries))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
