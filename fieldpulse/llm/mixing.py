"""Mixing sources to target weights.

Every row gets a random key from a hash, which orders the rows of its source.
The keys of a source are cut into equal ranges; the words of each range are
summed first, so a row's position in its source is the sum of the ranges
before it plus a running sum inside its own range.  Ranges grow in number and
in size with the square root of the input, so no task holds a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3


def count_words(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: (source, source_size) plus ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    the total of all sizes.  A target stops at ``max_epochs`` times its
    source's size and the excess goes to the others by weight.  With sources
    ordered by the level at which they fill up, that level is known in closed
    form at each of them; the first source that doesn't fill gives the level
    of all that don't.  The table has one row per source of the recipe, so
    its windows need no partitions.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_level = everything.orderBy("full_at", "n")
    ranked = (sizes.withColumn("n", F.row_number().over(by_name) - 1)
              .withColumn("weight", F.get(cycle, F.col("n") % len(weights)))
              .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("full_at", F.col("most") / F.col("weight"))
              .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(
                  F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(
                  by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("shared", F.min(F.when(F.col("level") <= F.col("full_at"),
                                                 F.struct("full_at", "n", "level"))).over(everything)["level"]))
    return ranked.select("source", "source_size", F.least(
        "most", F.coalesce("shared", F.lit(math.inf)) * F.col("weight")).alias("target"))


def mix_sources(df: DataFrame, size: Column, source: Column, key: Sequence[Column],
                weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """Decide how many words of each row the mix takes.

    Returns the rows of ``df`` with ``size``, ``source_size``, ``target`` and
    ``taken`` (columns of these names are replaced).  Whole epochs of a source
    repeat all its rows; the rest of its budget goes to the rows first in key
    order, and the last of these gives only the words that still fit, so a
    source's taken words equal its rounded target.  ``key`` should tell rows
    apart; rows equal in it are ordered by size.  Null sizes count as 0, a
    null source is a source of its own, and an empty table stays empty.
    """
    ranges = math.isqrt(df.count()) + 1
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), source.alias("source"),
                     F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                     F.xxhash64(F.lit(seed), *key).alias("key"))
    rows = rows.withColumn("range", F.floor(F.shiftrightunsigned("key", 11) * F.lit(ranges / 2.0 ** 53)))

    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    cuts = (sums.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0))).alias("s")
            .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.source", "s.range", "start", "source_size", "target",
                    F.round("target").cast("long").alias("budget")))

    inside = Window.partitionBy("source", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("r").join(
        cuts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.range") == F.col("c.range")))
    whole = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0)
    rest = F.col("budget") - whole * F.col("source_size")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start") - F.col("inside")))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("size", "source_size", "target", "taken")]
    return placed.select(*kept, "size", "source_size", "target", taken.alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to and including its n-th word and the white space after it."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + leading).cast("int")), "")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: each one as often as it was taken, the last copy
    cut where its source's budget ends.  Columns stay those of ``docs``;
    ``n_chars`` follows the text.  Documents without words aren't taken."""
    mixed = mix_sources(docs.withColumn("_words", count_words(F.col("text"))), F.col("_words"), F.col("source"),
                        [F.col("doc_id"), F.col("text")])
    copies = mixed.where("taken > 0").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size"))
    text = F.when(words < F.col("size"), first_words(F.col("text"), words)).otherwise(F.col("text"))
    out = copies.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast("long"))
    return out.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = load(spark, data_dir, "documents", "doc_id", "source", "text").select(
        "doc_id", "source", count_words(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words"), F.col("source"), [F.col("doc_id")]).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
