"""Token counts of documents in flat token files.

A flat file is nothing but token ids of a fixed width, each document followed
by a separator id, with no index.  Spark's text reader splits files of any size
between tasks, in any storage it reads: "lines" that end in a byte of the
separator, put together again, are the bytes of the file.  They are searched in
blocks for the separator, and a prefix scan over the blocks of a file tells where
each begins and joins tokens and documents that a boundary cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 18


def count_document_tokens(spark: SparkSession, path: str, separator: int, token_bytes: int = 2,
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, doc_index, first_token, n_tokens) of every document below ``path``.

    Ids are little-endian and unsigned, ``token_bytes`` (2, 4 or 8) wide.
    Documents are numbered from 0 in each file; the separator doesn't count.
    Two separators in a row hold an empty document between them; tokens after
    the last separator form a document of their own.  A file whose size isn't
    a multiple of the width raises an error.  Files may have any size; a
    task holds some documents and blocks at a time, so each document must fit.
    """
    mark = separator.to_bytes(token_bytes, "little")
    line_end = max(mark)
    size = block_tokens * token_bytes
    edge = token_bytes - 1

    def block(key: tuple[int, int], number: int, data: bytes) -> pa.RecordBatch:
        found, places = np.frombuffer(data, np.uint8), max(len(data) - edge, 0)
        at = np.flatnonzero(np.logical_and.reduce([found[i:i + places] == m for i, m in enumerate(mark)]))
        return pa.RecordBatch.from_pydict({
            "file_id": pa.array([key[0]], pa.int64()), "split": pa.array([key[1]], pa.int64()), "number": pa.array([number], pa.int64()),
            "bytes": pa.array([len(data)], pa.int64()), "head": pa.array([data[:edge]], pa.binary()),
            "tail": pa.array([data[-edge:]], pa.binary()), "at": pa.array([at], pa.list_(pa.int64()))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, number, held = None, 0, b""
        for batch in batches:
            if not len(batch):
                continue
            files, splits = batch["file_id"].to_numpy(), batch["split"].to_numpy()
            lines = batch["data"].cast(pa.large_binary())
            _, ends, data = lines.buffers()
            ends = np.frombuffer(ends, np.int64)[lines.offset:lines.offset + len(lines) + 1]
            starts = np.flatnonzero(np.r_[True, (files[1:] != files[:-1]) | (splits[1:] != splits[:-1])])
            for i, j in zip(starts, [*starts[1:], len(lines)]):
                if key != (files[i], splits[i]):
                    if held:
                        yield block(key, number, held)
                    key, number, held = (files[i], splits[i]), 0, b""
                held += data[int(ends[i]):int(ends[j])].to_pybytes()
                whole = len(held) // size * size
                for k in range(0, whole, size):
                    yield block(key, number, held[k:k + size])
                    number += 1
                held = held[whole:]
        if held:
            yield block(key, number, held)

    file_id = F.xxhash64("_metadata.file_path").alias("file_id")
    files = spark.read.format("binaryFile").load(path).where(F.when(F.col("length") % token_bytes == 0, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("Not a whole number of tokens: "), F.col("path"))).cast("boolean"))).select(
        file_id, F.col("path").alias("file"))
    lines = spark.read.text(path, lineSep=chr(line_end)) if line_end < 128 else (
        spark.read.option("encoding", "ISO-8859-1").text(path, lineSep=chr(line_end)))
    found = lines.select(file_id, F.col("_metadata.file_block_start").alias("split"),
                         F.concat(F.col("value").cast("binary"), F.lit(bytes([line_end]))).alias("data")).mapInArrow(
        search, "file_id long, split long, number long, bytes long, head binary, tail binary, at array<long>").join(files, "file_id")

    by_block = Window.partitionBy("file_id").orderBy("split", "number")
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    shift = token_bytes.bit_length() - 1
    # A token that a boundary cuts belongs to the block in which it ends.
    over = F.col("start").bitwiseAND(F.lit(edge)).cast("int")
    cut = F.concat(F.substring("tails", -over, over), F.substring("head", F.lit(1), token_bytes - over))
    places = F.transform("at", lambda a: a + F.col("start"))
    ends = F.concat(F.when((over > 0) & (cut == F.lit(mark)), F.array(F.shiftright("start", shift))).otherwise(
        F.array().cast("array<bigint>")), F.transform(F.filter(places, lambda a: a.bitwiseAND(F.lit(edge)) == 0),
                                                      lambda a: F.shiftright(a, shift)))
    placed = (found.withColumn("start", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
              .withColumn("tails", F.aggregate(F.collect_list("tail").over(by_block.rowsBetween(-edge, -1)),
                                               F.lit(b""), lambda a, b: F.concat(a, b)))
              .withColumn("ends", ends))
    # The reader doesn't tell whether the last line of a file has its end; one byte too many makes no token.
    scanned = (placed.withColumn("docs_before", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
               .withColumn("open_since", F.coalesce(F.max(F.element_at("ends", F.when(F.size("ends") > 0, -1))).over(before) + 1,
                                                    F.lit(0)))
               .withColumn("stop", F.shiftright(F.col("start") + F.col("bytes"), shift))
               .withColumn("last", F.lead("number").over(by_block).isNull()))
    # What follows the last separator of a file ends where the file does.
    tail = F.coalesce(F.element_at("ends", F.when(F.size("ends") > 0, -1)) + 1, F.col("open_since")) < F.col("stop")
    ends = F.when(F.col("last") & tail, F.array_append("ends", F.col("stop"))).otherwise(F.col("ends"))
    docs = (scanned.withColumn("ends", ends)
            .withColumn("starts", F.concat(F.array("open_since"), F.transform("ends", lambda e: e + 1)))
            .select("file", "docs_before", "starts", F.posexplode("ends").alias("i", "end")))
    first = F.get("starts", F.col("i"))
    return docs.select("file", (F.col("docs_before") + F.col("i")).alias("doc_index"), first.alias("first_token"),
                       (F.col("end") - first).alias("n_tokens"))
