"""Exact positions in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order keys, tagged
with ``monotonically_increasing_id`` (partition index in the high bits,
position in the low bits) and checkpointed, so the tagging is fixed even if
an executor is lost.  Per-partition row counts (one row per partition, a
proven small size) give each partition's offset; a row's global position is
its offset plus its position within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_positions(df: DataFrame, order: list[Column | str], name: str = "_pos",
                   num_partitions: int | None = None, return_total: bool = False):
    """Add a 0-based position of each row in ``order`` (which must be total).

    The tagged rows are checkpointed (reliably, under the session's
    checkpoint folder), so positions stay fixed if tasks are re-run.  The
    per-partition counts, one row per partition, become a literal array of
    offsets.  With ``return_total`` the row count is returned as well:
    ``(frame, total)``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = dict(tagged.groupBy(pid.alias("_pid")).count().collect())
    offsets, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(p, 0)
    # An array is read by index, at the same cost for any number of partitions.
    offset = F.get(F.lit(offsets or [0]).cast("array<bigint>"), pid.cast("int"))
    out = tagged.withColumn(name, offset + F.col("_mid").bitwiseAND(F.lit(_LOW_MASK))).drop("_mid")
    return (out, total) if return_total else out


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no") -> DataFrame:
    """1-based row numbers in a total order (``row_number`` without the
    single partition)."""
    return with_positions(df, order, "_p").withColumn(name, F.col("_p") + 1).drop("_p")
