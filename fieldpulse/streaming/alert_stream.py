"""Alerts farms when a sensor at their location turns critically dry or wet.

Readings arrive as files, in the order of their record_id.  Between
micro-batches the job keeps one row per sensor: the latest time it reported and
its status then.  A batch's notifications and the new states are registered in
one commit, so a batch that is replayed after a stop neither loses nor repeats
an alert.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import rules
from ..operators.runs import running_max
from ..operators.sequence import bounded_window
from . import commits
from .daily_stream import READING_SCHEMA

M, T, H = "soil_moisture_percent", "temperature_celsius", "humidity_percent"
STATE = "sensor_id string, latest timestamp_ntz, soil_status string"
NOTIFICATIONS = ("farm_id bigint, record_id bigint, farmer_id bigint, sensor_id string, location string, "
                 "raised_at timestamp_ntz, soil_moisture_percent double, soil_status string, recommendation string")


def raise_alerts(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts that new readings raise after ``state``, and the state after them.

    A reading is current unless its sensor already sent a later one; only
    current readings count.  A critical one raises an alert unless the current
    reading before it had the same status.
    """
    rows = rows.select("record_id", "sensor_id", "location", "timestamp", M, rules.soil_status(M, T, H).alias("soil_status"))
    known = state.select("sensor_id", "latest", F.col("soil_status").alias("_known"))
    seen = running_max(rows, "sensor_id", ["record_id"], "timestamp", "_before").join(known, "sensor_id", "left")
    latest = F.greatest("_before", "latest")
    current = seen.where(latest.isNull() | (F.col("timestamp") >= latest))
    current = bounded_window(current, ["sensor_id"], ["record_id"], 1,
                             lambda w: {"_last": F.lag("soil_status").over(w)}).checkpoint()
    changed = ~F.col("soil_status").eqNullSafe(F.coalesce("_last", "_known"))
    alerts = current.where(F.col("soil_status").isin("Critical Low", "Critical High") & changed)
    now = current.groupBy("sensor_id").agg(F.max(F.struct("record_id", "timestamp", "soil_status")).alias("n")) \
        .select("sensor_id", F.col("n.timestamp").alias("latest"), F.col("n.soil_status").alias("soil_status"))
    return alerts.drop("latest", "_before", "_known", "_last"), state.join(now, "sensor_id", "left_anti").unionByName(now)


def _process(spark: SparkSession, root: str, farms: DataFrame):
    def run(batch: DataFrame, batch_id: int) -> None:
        if commits.is_committed(spark, root, batch_id):
            return
        last = commits.latest(spark, root, below=f"{root}/state")
        state = spark.read.parquet(last[1]) if last else spark.createDataFrame([], STATE)
        alerts, after = raise_alerts(batch, state)
        told = alerts.join(farms, "location").select(
            "farm_id", "record_id", "farmer_id", "sensor_id", "location", F.col("timestamp").alias("raised_at"), M, "soil_status",
            rules.irrigation_recommendation("soil_status").alias("recommendation"))
        paths = [f"{root}/{part}/{batch_id:08d}-{uuid.uuid4().hex}" for part in ("notifications", "state")]
        for df, path in zip((told, after), paths):
            df.write.parquet(path)
        commits.commit(spark, root, batch_id, *paths)
    return run


def start(spark: SparkSession, source_dir: str, root: str, checkpoint: str, farms: DataFrame, glob: str = "*.parquet",
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Watch ``source_dir`` and notify ``farms`` (id, farmer_id, location)."""
    reader = spark.readStream.schema(READING_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    told = farms.select(F.col("id").alias("farm_id"), "farmer_id", "location")
    writer = reader.parquet(source_dir).writeStream.foreachBatch(_process(spark, root.rstrip("/"), told)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def notifications(spark: SparkSession, root: str) -> DataFrame:
    """All notifications so far."""
    done = commits.committed(spark, root)
    paths = [] if done is None else [r.path for r in done.where(F.col("path").startswith(f"{root.rstrip('/')}/notifications/"))
                                     .select("path").collect()]
    return spark.read.schema(NOTIFICATIONS).parquet(*paths) if paths else spark.createDataFrame([], NOTIFICATIONS)
