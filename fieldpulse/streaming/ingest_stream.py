"""Streaming ingest of uploaded reading files into the readings store.

Uploads arrive as files in a landing folder (each a table of upload rows:
file_id, file_name, uploaded_at, content).  Every micro-batch applies the
batch ingest rules (file checks, row parsing, last-wins upsert) and
publishes a new store snapshot, for which it reads and writes only the parts
of the store that hold uploaded records.  The store keeps, per record, the apply key
(uploaded_at, file_id, row_no) of the row that wrote it, and a row replaces
a record only when its key is larger.  The result is therefore identical to
the batch ingest however the files are grouped into micro-batches and
whatever order the batches see them in; restarts resume from the stream
checkpoint and the commit index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.upsert import APPLY_ORDER, together
from ..sources import csv_upload as cu
from ..sources import parts
from ..sources.tables import READINGS_COLUMNS
from . import commits

UPLOAD_SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string"
_PAYLOAD = [c for c in READINGS_COLUMNS if c != "record_id"]


def _winners(accepted: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.struct(*APPLY_ORDER).alias("k"), *[F.col(c) for c in _PAYLOAD]))
    won = accepted.groupBy("record_id").agg(best.alias("_w"))
    return won.select("record_id", *[F.col(f"_w.{c}").alias(c) for c in _PAYLOAD],
                      F.col("_w.k").alias("_applied"))


def merge(store: DataFrame, batch: DataFrame, place: dict[str, Column]) -> DataFrame:
    """Store with ``_applied`` keys, updated by batch winners whose key is
    larger than the record's current one (records never written by an
    upload have a null key and lose to any upload)."""
    rows, record = together(store, batch, place)
    rows = rows.withColumns({"_old": F.max(F.when(~F.col("_new"), F.col("_applied"))).over(record),
                             "_latest": F.max(F.when(F.col("_new"), F.col("_applied"))).over(record)})
    replaced = F.col("_latest").isNotNull() & (F.col("_old").isNull() | (F.col("_latest") > F.col("_old")))
    return rows.where(F.col("_new") == replaced).drop("_new", "_old", "_latest")


def _process(spark: SparkSession, store_root: str, initial: DataFrame):
    def run(batch_df: DataFrame, batch_id: int) -> None:
        if commits.is_committed(spark, store_root, batch_id):
            return
        last = commits.latest(spark, store_root)
        parsed = cu.parse_rows(cu.judge_files(batch_df))
        path = f"{store_root.rstrip('/')}/snapshot-{batch_id:08d}-{uuid.uuid4().hex}"
        cu.rejected_rows(parsed).write.parquet(f"{path}-rejects")
        parts.write_upserted(initial, last and last[1], _winners(cu.accepted_rows(parsed)), path, merge)
        commits.commit(spark, store_root, batch_id, path)
    return run


def start(spark: SparkSession, landing_dir: str, store_root: str, checkpoint: str, initial_store: DataFrame,
          glob: str = "*.parquet", files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; ``initial_store`` is the readings store the
    first batch upserts into."""
    initial = initial_store.select(*READINGS_COLUMNS).withColumn(
        "_applied", F.lit(None).cast("struct<uploaded_at: timestamp_ntz, file_id: bigint, row_no: int>"))
    reader = spark.readStream.schema(UPLOAD_SCHEMA).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    src = reader.parquet(landing_dir)
    writer = src.writeStream.foreachBatch(_process(spark, store_root, initial)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_store(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The latest published snapshot, as readings columns."""
    last = commits.latest(spark, store_root)
    return None if last is None else parts.read(spark, last[1]).select(*READINGS_COLUMNS)
