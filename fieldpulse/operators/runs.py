"""Runs of equal values along series of any length.

Rows get their exact position in the order of (series, time) and are cut into
buckets of neighbouring positions.  Runs are found inside each bucket.  Only
those that touch an edge of their bucket, at most two per bucket, can go on
next door; they are put together in a second, tiny pass.  So a sensor that
holds a third of all readings, or a run over millions of them, is no more work
for any one task than the others are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import with_positions

BUCKET_ROWS = 500_000


def value_runs(df: DataFrame, key: str, order: list[str], value: Column, wanted: Column,
               lowest: dict[str, str], highest: dict[str, str]) -> DataFrame:
    """The longest runs of equal ``value`` in each ``key``'s series for which
    ``wanted`` (a condition on the column ``value``) holds.

    ``order`` must be total.  Returns key, value, first and last (structs of
    the ``order`` columns at either end), n_rows, at_end (the run holds the
    series' last row), and the smallest and largest measures named in
    ``lowest`` and ``highest`` (new name to column).
    """
    spread = with_positions(df.withColumn("value", value), [key, *order], "_pos")
    last = spread.groupBy(key).agg(F.max("_pos").alias("_end"))
    bucket = F.floor(F.col("_pos") / BUCKET_ROWS)
    inside = Window.partitionBy("_bucket").orderBy("_pos")
    same = F.lag(key).over(inside).eqNullSafe(F.col(key)) & F.lag("value").over(inside).eqNullSafe(F.col("value"))
    parts = (spread.withColumn("_bucket", bucket).withColumn("_new", F.when(same, 0).otherwise(1))
             .withColumn("_run", F.sum("_new").over(inside)).where(wanted)
             .groupBy("_bucket", "_run").agg(
                 F.any_value(key).alias(key), F.any_value("value").alias("value"), F.min("_pos").alias("_from"),
                 F.max("_pos").alias("_to"), F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"),
                 F.count("*").alias("n_rows"), *[F.min(c).alias(n) for n, c in lowest.items()],
                 *[F.max(c).alias(n) for n, c in highest.items()]).drop("_bucket", "_run"))
    at_edge = (F.col("_from") % BUCKET_ROWS == 0) | ((F.col("_to") + 1) % BUCKET_ROWS == 0)
    along = Window.partitionBy(key).orderBy("_from")
    goes_on = (F.lag("_to").over(along) + 1 == F.col("_from")) & (F.lag("value").over(along) == F.col("value"))
    edges = (parts.where(at_edge).withColumn("_new", F.when(goes_on, 0).otherwise(1))
             .withColumn("_run", F.sum("_new").over(along))
             .groupBy(key, "value", "_run").agg(
                 F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.min("first").alias("first"),
                 F.max("last").alias("last"), F.sum("n_rows").alias("n_rows"), *[F.min(n).alias(n) for n in lowest],
                 *[F.max(n).alias(n) for n in highest]))
    runs = parts.where(~at_edge).unionByName(edges.drop("_run"))
    return runs.join(last, key).withColumn("at_end", F.col("_to") == F.col("_end")).drop("_from", "_to", "_end")


def running_max(df: DataFrame, key: str, order: list[str], column: str, name: str) -> DataFrame:
    """Add the largest ``column`` of the rows before each one in its ``key``'s
    series (null for the first), whatever the series' length."""
    spread = with_positions(df, [key, *order], "_pos").withColumn("_bucket", F.floor(F.col("_pos") / BUCKET_ROWS))
    before = (Window.unboundedPreceding, -1)
    inside = F.max(column).over(Window.partitionBy(key, "_bucket").orderBy("_pos").rowsBetween(*before))
    # Only series that cross a bucket's edge get anything from earlier buckets.
    carried = spread.groupBy(key, "_bucket").agg(F.max(column).alias("_most")).select(
        key, "_bucket", F.max("_most").over(Window.partitionBy(key).orderBy("_bucket").rowsBetween(*before)).alias("_most")) \
        .where("_most is not null")
    return spread.withColumn("_inside", inside).join(carried, [key, "_bucket"], "left") \
        .withColumn(name, F.greatest("_inside", "_most")).select(*df.columns, name)
