"""Publishing new table versions and report exports.

A job never rewrites a table it reads.  It writes the new version to a fresh
folder under the table's root and registers it in the root's append-only
commit index (see ``streaming.commits``); readers take the latest
registered version.  Logs only grow, so their new rows are appended in the
same way without writing the old ones again.  Every data folder has its own
roots.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import state_path
from ..streaming import commits
from . import parts


def table_root(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where jobs over ``data_dir`` keep their versions of a table."""
    return state_path(spark, "tables", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16], name)


def _new_path(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{kind}-{time.time_ns() // 1000}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, rejects: DataFrame | None = None) -> str:
    """Write df as a new version under root, which no reader sees yet; return its path.
    Rejected rows are written beside it first, so no version lacks them."""
    path = _new_path(root, "v")
    if rejects is not None:
        rejects.write.parquet(f"{path}-rejects")
    df.write.parquet(path)
    return path


def write_upserted(store: DataFrame, held: str | None, batch: DataFrame, root: str, merge, rejects: DataFrame) -> str:
    """As ``write_version``, for a store in parts: of the version ``held``, only
    the parts that the batch touches are written anew."""
    path = _new_path(root, "parts")
    rejects.write.parquet(f"{path}-rejects")
    return parts.write_upserted(store, held if held and _in_parts(held) else None, batch, path, merge)


def _in_parts(path: str) -> bool:
    return path.rsplit("/", 1)[1].startswith("parts-")


def read_version(spark: SparkSession, path: str) -> DataFrame:
    return parts.read(spark, path) if _in_parts(path) else spark.read.parquet(path)


def register(spark: SparkSession, root: str, path: str) -> str:
    """Make a written version the latest one; return its path."""
    commits.commit(spark, root, time.time_ns() // 1000, path)
    return path


def publish(df: DataFrame, root: str, rejects: DataFrame | None = None) -> str:
    """Write df as a new version under root and register it; return its path."""
    return register(df.sparkSession, root, write_version(df, root, rejects))


def _joint_root(root: str) -> str:
    return f"{root.rstrip('/').rsplit('/', 1)[0]}/_joint"


def switch_together(spark: SparkSession, data_dir: str, paths: list[str]) -> None:
    """Make written versions of several tables the latest ones, all at once."""
    commits.commit(spark, _joint_root(table_root(spark, data_dir, "any")), time.time_ns() // 1000, *paths)


def append(df: DataFrame, root: str) -> str:
    """Add the rows of df to the log under root; return their path."""
    return publish(df, f"{root.rstrip('/')}/appended")


def appended(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows appended to the log under root.

    The log is read as one folder, however many runs have added to it; files of
    runs that never finished are left out, as those aren't registered.
    """
    log = f"{root.rstrip('/')}/appended"
    runs = commits.committed(spark, log)
    if runs is None:
        return None
    rows = spark.read.option("recursiveFileLookup", "true").parquet(log)
    finished = runs.select(F.element_at(F.split("path", "/"), -1).alias("_run")).distinct()
    return (rows.withColumn("_run", F.element_at(F.split("_metadata.file_path", "/"), -2))
            .join(finished, "_run", "left_semi").select(*rows.columns))


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Where the version lies that was registered last, by itself or together with other tables."""
    found = [commits.latest(spark, root), commits.latest(spark, _joint_root(root), below=root)]
    last = max((f for f in found if f), default=None)
    return None if last is None else last[1]


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The version registered last."""
    path = latest_path(spark, root)
    return None if path is None else read_version(spark, path)


def next_ids(existing: DataFrame, new_rows: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """Give new rows ids after the largest existing id, in ``order``."""
    from ..operators.ordering import number_rows
    top = existing.agg(F.max(id_col)).first()[0] or 0
    return number_rows(new_rows, order, "_n").withColumn(id_col, F.col("_n") + F.lit(top)).drop("_n")


def export_csv(df: DataFrame, path: str) -> None:
    """A report section as CSV files with a header row."""
    df.write.option("header", True).csv(path)


def report_name(report_type: str, day: dt.date) -> str:
    return f"{report_type}_report_{day:%Y%m%d}"
