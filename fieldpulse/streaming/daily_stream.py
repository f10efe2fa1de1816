"""Streaming daily mean moisture.

Readings arrive as files; a stateful streaming aggregation keeps, per UTC
date, the reading count and the exact decimal sum of moisture in the
checkpointed state store.  There is no watermark, so a reading that arrives
days late still updates its own day.  Each micro-batch publishes the full
(small: one row per day) result as a new snapshot; restarts resume from the
checkpoint without counting any reading twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.rounding import exact_sum, ratio_half_up
from . import commits

READING_SCHEMA = ("record_id bigint, sensor_id string, location string, soil_moisture_percent double, "
                  "temperature_celsius double, humidity_percent double, timestamp timestamp_ntz, status string, "
                  "battery_voltage double, irrigation_action string")


def _publish(spark: SparkSession, out_root: str):
    def run(batch_df: DataFrame, batch_id: int) -> None:
        if commits.is_committed(spark, out_root, batch_id):
            return
        path = f"{out_root.rstrip('/')}/snapshot-{batch_id:08d}-{uuid.uuid4().hex}"
        batch_df.select("date", ratio_half_up("sm", "reading_count").alias("avg_moisture"),
                        "reading_count").write.parquet(path)
        commits.commit(spark, out_root, batch_id, path)
    return run


def start(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str, glob: str = "*.parquet",
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(READING_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    readings = reader.parquet(source_dir)
    daily = readings.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("reading_count"), exact_sum("soil_moisture_percent").alias("sm"))
    writer = daily.writeStream.outputMode("complete").foreachBatch(_publish(spark, out_root)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current(spark: SparkSession, out_root: str) -> DataFrame | None:
    last = commits.latest(spark, out_root)
    return None if last is None else spark.read.parquet(last[1])
