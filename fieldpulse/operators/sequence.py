"""Row-count windows over per-key series, robust to hot keys.

Lag, rolling and difference features look back at most ``lookback`` rows of
a series (a sensor's or a location's readings in time order).  A plain
``Window.partitionBy(key)`` sends a whole series to one task, and a single
sensor may hold a third of all rows.  Instead the rows get their exact
position in the global (key, order) sort (``ordering.with_positions``), are
cut into fixed-size buckets of consecutive positions, and each bucket also
receives a copy of the ``lookback`` rows just before it (a halo).  The window
then runs per (bucket, key): every task holds at most ``bucket_rows +
lookback`` rows whatever the skew, and every row still sees all of its
predecessors within the look-back.  Halo copies are dropped afterwards.

With no key the same code evaluates a single global series in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from .ordering import with_positions

MIN_BUCKET_ROWS = 50_000
MAX_BUCKET_ROWS = 2_000_000


def bounded_window(df: DataFrame, keys: list[str], order: list[str], lookback: int,
                   build: Callable[[WindowSpec], dict[str, Column]],
                   bucket_rows: int | None = None) -> DataFrame:
    """Add the columns returned by ``build(w)``, where ``w`` is a window
    partitioned by ``keys`` and ordered by ``order`` (which must make the order
    total).  ``build`` may only use row frames reaching back at most
    ``lookback`` rows and no following rows."""
    spark = df.sparkSession
    positioned, total = with_positions(df, [*keys, *order], "_pos", return_total=True)
    if bucket_rows is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        bucket_rows = min(MAX_BUCKET_ROWS, max(MIN_BUCKET_ROWS, math.ceil(total / max(parts, 1))))
    bucket = F.floor(F.col("_pos") / F.lit(bucket_rows)).cast("long")
    own = positioned.withColumn("_bucket", bucket).withColumn("_halo", F.lit(False))
    halo = (positioned.where(F.col("_pos") % bucket_rows >= bucket_rows - lookback)
            .withColumn("_bucket", bucket + 1).withColumn("_halo", F.lit(True)))
    w = Window.partitionBy("_bucket", *keys).orderBy("_pos")
    cols = build(w)
    out = own.unionByName(halo).select("*", *[c.alias(n) for n, c in cols.items()])
    return out.where(~F.col("_halo")).drop("_bucket", "_halo", "_pos")
