"""A readings store kept in parts, of which an upsert rewrites only some.

A part holds the records of one range of record_id, in a folder of its own.
A version of the store is a list of such folders.  Uploads mostly bring new
records and late corrections, so a new version writes the few parts that they
fall into and names the old folders of all others.  Nothing is overwritten:
readers of an older version keep its folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Width of a part in record ids, which bounds its rows.  Stores written with
#: another width can't be updated, only read.
PART_IDS = 1 << 24
#: Tasks that write one part, at most.  Tasks sort their rows, and a task may get several
#: slices, so a slice (262,144 ids) is small beside the memory of a task.
SLICES = 64

Merge = Callable[[DataFrame, DataFrame, dict[str, Column]], DataFrame]


def part_of(record_id: Column) -> Column:
    """Number of the part that a record belongs to; records without an id lie in part 0."""
    return F.coalesce(F.floor(record_id / PART_IDS), F.lit(0)).cast("bigint")


def _written(spark: SparkSession, path: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in listed]
    return [f"{path}/{name}" for name in names if name.startswith("_part=")]


def _write(store: DataFrame, batch: DataFrame, path: str, merge: Merge) -> list[str]:
    spark = store.sparkSession
    place = {"_part": part_of(F.col("record_id")), "_piece": F.floor(F.col("record_id") * SLICES / PART_IDS)}
    df = merge(store, batch, place).drop("_piece")
    df.write.partitionBy("_part").parquet(f"{path}/rows")
    folders = _written(spark, f"{path}/rows")
    if not folders:  # no rows: the columns still have to be known
        folders = [f"{path}/none/_part=0"]
        df.drop("_part").limit(0).write.parquet(folders[0])
    return folders


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders that make up a version, one for each part."""
    return [r.value for r in spark.read.text(f"{path}/_folders").collect()]


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(*folders(spark, path))


def write_upserted(initial: DataFrame, held: str | None, batch: DataFrame, path: str,
                   merge: Merge) -> str:
    """Write the store after ``merge(store, batch, place)`` as a version at ``path``; return the path.

    The store is the version ``held``, or ``initial`` if there is none yet,
    which is then written whole.  ``merge`` may change only records whose ids
    are in the batch, and leaves its rows dealt to tasks by the columns ``place``.  The driver handles one folder name for each part.
    """
    spark = batch.sparkSession
    kept: list[str] = []
    if held is None:
        new = _write(initial, batch, path, merge)
    else:
        batch = batch.checkpoint()
        touched = {f"_part={r.part}" for r in batch.select(part_of(F.col("record_id")).alias("part")).distinct().collect()}
        before = folders(spark, held)
        kept = [f for f in before if f.rsplit("/", 1)[1] not in touched]
        old = [f for f in before if f.rsplit("/", 1)[1] in touched]
        # Where all touched parts are new, a kept one lends its columns.
        store = spark.read.parquet(*old) if old else spark.read.parquet(before[0]).limit(0)
        new = _write(store, batch, path, merge) if touched else []
    spark.createDataFrame([(f,) for f in kept + new], "value string").coalesce(1).write.text(f"{path}/_folders")
    return path
