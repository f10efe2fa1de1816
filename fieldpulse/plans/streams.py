"""Streaming jobs run to completion over the files available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..ml.bundle import bundle_key
from ..session import state_path
from ..sources.tables import load, readings, stream_source
from ..streaming import alert_stream, daily_stream, ingest_stream


def readings_ingest_stream(spark: SparkSession, data_dir: str, stream_name: str | None = None) -> DataFrame:
    """Stream the upload files of ``data_dir`` into the readings store,
    starting from its stored readings, and return the published store.
    Rerunning resumes from the stream's checkpoint: already applied files are
    not applied again."""
    key = stream_name or bundle_key(data_dir.rstrip("/"), "ingest")
    root = state_path(spark, "streams", "ingest", key)
    folder, names = stream_source(spark, data_dir, "upload_files")
    q = ingest_stream.start(spark, folder, f"{root}/store", f"{root}/checkpoint", readings(spark, data_dir), glob=names)
    q.awaitTermination()
    store = ingest_stream.current_store(spark, f"{root}/store")
    return store if store is not None else readings(spark, data_dir)


def daily_moisture_stream(spark: SparkSession, data_dir: str, stream_name: str | None = None) -> DataFrame:
    """Maintain the daily mean moisture over readings arriving as a stream
    and return the published result."""
    key = stream_name or bundle_key(data_dir.rstrip("/"), "daily")
    root = state_path(spark, "streams", "daily_moisture", key)
    folder, names = stream_source(spark, data_dir, "readings")
    q = daily_stream.start(spark, folder, f"{root}/out", f"{root}/checkpoint", glob=names)
    q.awaitTermination()
    out = daily_stream.current(spark, f"{root}/out")
    if out is None:
        return spark.createDataFrame([], "date date, avg_moisture double, reading_count bigint")
    return out


def critical_soil_alerts(spark: SparkSession, data_dir: str, stream_name: str | None = None) -> DataFrame:
    """Watch readings as they arrive and notify every farm at a location where
    a sensor turns critically dry or wet; returns the stored notifications.
    Rerunning resumes from the stream's checkpoint."""
    key = stream_name or bundle_key(data_dir.rstrip("/"), "alerts")
    root = state_path(spark, "streams", "alerts", key)
    folder, names = stream_source(spark, data_dir, "readings")
    q = alert_stream.start(spark, folder, f"{root}/out", f"{root}/checkpoint", load(spark, data_dir, "farms"), glob=names)
    q.awaitTermination()
    return alert_stream.notifications(spark, f"{root}/out")
