"""Loading the stored tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Loading
is lazy; callers select the columns they need so that Catalyst prunes the
scan (``ReadSchema``) and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import sinks

#: Session setting: "true" makes every job read tables as earlier jobs left them.
READ_CURRENT = "spark.fieldpulse.readCurrentTables"

READINGS_COLUMNS = (
    "record_id", "sensor_id", "location", "soil_moisture_percent",
    "temperature_celsius", "humidity_percent", "timestamp", "status",
    "battery_voltage", "irrigation_action",
)

TABLES = (
    "readings", "upload_files", "users", "account_requests", "assignments",
    "assignment_changes", "farms", "farm_requests", "weather_payloads",
    "observations", "status_predictions", "forecasts",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def reads_current(spark: SparkSession) -> bool:
    return spark.conf.get(READ_CURRENT, "false") == "true"


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one stored table, optionally projected to ``columns``."""
    if reads_current(spark):
        df = current(spark, data_dir, name)
    else:
        df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def current(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> DataFrame:
    """A table as jobs left it: the version published last, or else the stored
    table, and the rows appended to it."""
    root = root or sinks.table_root(spark, data_dir, name)
    df = sinks.latest(spark, root)
    if df is None:
        df = spark.read.parquet(table_path(data_dir, name))
    more = sinks.appended(spark, root)
    return df if more is None else df.unionByName(more)


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """(folder, file name pattern) that a stream reads a stored table from:
    the table's own folder of part files, or the data folder when the table is
    a single file.  A missing table raises an error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (table_path(data_dir, name), "*.parquet") if status.isDirectory() else (data_dir, f"{name}.parquet")


def readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "readings", *columns)
