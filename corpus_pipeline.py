"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept, as written to the
shared folder: texts of a clear language, one of each group of near-copies,
personal data replaced, sources mixed to their weights, and token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.llm.bpe import encoded_documents
from fieldpulse.llm.language import identified_documents
from fieldpulse.llm.mixing import mixed_documents
from fieldpulse.llm.personal_data import redacted_documents
from fieldpulse.llm.simhash import deduplicated_documents
from fieldpulse.sources import sinks
from fieldpulse.sources.tables import load


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, with ``lang`` set to it."""
    return identified_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return deduplicated_documents(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers replaced."""
    return redacted_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encoded_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet and read again.

    With a ``name``, work goes on after the last stage that a run of the same
    name finished over this folder; without one, every stage runs.  Once a stage
    is written, the files that this run made for the one before it are deleted.
    """
    root = sinks.table_root(spark, sf_dir, f"corpus-{name or uuid.uuid4().hex}")
    finished = [name and sinks.latest_path(spark, f"{root}/{stage}") for stage, _ in STAGES]
    done = max((i for i, path in enumerate(finished, 1) if path), default=0)
    docs = spark.read.parquet(finished[done - 1]) if done else load(spark, sf_dir, "documents")
    made = None
    for stage, function in STAGES[done:]:
        before, made = made, sinks.publish(function(spark, docs, sf_dir), f"{root}/{stage}")
        docs = spark.read.parquet(made)
        if before:
            folder = spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return docs
