"""Append-only commit index for snapshot sinks.

A micro-batch writes its output to a fresh folder and then appends one row
(batch_id, path) to the index.  Readers take the highest committed batch, so
a half-written folder is never visible, nothing is overwritten, and a batch
that Structured Streaming replays after a failure is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SCHEMA = "batch_id bigint, path string"


def _index(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(SCHEMA).json(_index(root))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest(spark: SparkSession, root: str, below: str | None = None) -> tuple[int, str] | None:
    """The last registered output, optionally only of those ``below`` a folder."""
    idx = committed(spark, root)
    if idx is None:
        return None
    if below:
        idx = idx.where(F.col("path").startswith(f"{below.rstrip('/')}/"))
    row = idx.orderBy(F.col("batch_id").desc()).first()
    return None if row is None else (row.batch_id, row.path)


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    idx = committed(spark, root)
    return idx is not None and idx.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def commit(spark: SparkSession, root: str, batch_id: int, *paths: str) -> None:
    """Register outputs.  They stand in one file, so readers see all of them or none."""
    spark.createDataFrame([(batch_id, p) for p in paths], SCHEMA).coalesce(1).write.mode("append").json(_index(root))
