import uuid

import corpus_pipeline
import pytest
from fieldpulse.llm.simhash import near_duplicates
from fieldpulse.sources import sinks
from pyspark.sql import functions as F


def test_whole_pipeline(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, sf_small)
        assert kept.columns == docs.columns, name
    assert kept.count() >= 0.97 * near_duplicates(docs, F.col("text"), "doc_id").select("component_id").distinct().count()
    out = corpus_pipeline.run(spark, sf_small)
    assert set(docs.columns) < set(out.columns)
    assert out.where("n_tokens <> size(token_ids) or text like '%@%.%'").count() == 0 < out.count()


def test_named_run_goes_on_after_the_last_finished_stage(spark, sf_small, monkeypatch):
    calls, broken = [], [True]

    def stage(name):
        def apply(spark, docs, folder):
            calls.append(name)
            if name == "c" and broken:
                raise RuntimeError("lost")
            return docs.withColumn("text", F.concat_ws("", "text", F.lit(name)))
        return name, apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n) for n in "abcd"])
    name = uuid.uuid4().hex
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf_small, name)
    broken.clear()
    out = corpus_pipeline.run(spark, sf_small, name)
    assert calls == [*"abc", *"cd"]
    assert out.where("text like '%abcd'").count() == out.count() == spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert corpus_pipeline.run(spark, sf_small, name).count() == out.count() and len(calls) == 5
    root = sinks.table_root(spark, sf_small, f"corpus-{name}")
    for stage_name in "ac":  # replaced by the stage after them in the same run
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            spark.read.parquet(sinks.latest_path(spark, f"{root}/{stage_name}"))
