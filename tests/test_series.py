"""Jobs along series and over the whole store, against SQL."""

import os
import time

import pytest
from pyspark.sql import functions as F

from fieldpulse.operators import runs
from fieldpulse.plans import cleaning, series
from fieldpulse.sources import sinks

from .compare import assert_same, duck


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("bucket", [3, runs.BUCKET_ROWS])
def test_critical_episodes(spark, folder, bucket, monkeypatch):
    monkeypatch.setattr(runs, "BUCKET_ROWS", bucket)
    assert_same(series.critical_soil_episodes(spark, folder), duck(folder, series.CRITICAL_SOIL_EPISODES_SQL))


def test_a_run_over_many_buckets_is_one(spark, monkeypatch):
    monkeypatch.setattr(runs, "BUCKET_ROWS", 4)
    rows = spark.range(30).select(F.lit("s").alias("k"), "id", F.when(F.col("id").isin(2, 27), "b").otherwise("a").alias("v"))
    got = runs.value_runs(rows, "k", ["id"], F.col("v"), F.col("value") == "a", {"lo": "id"}, {"hi": "id"})
    assert sorted((r.lo, r.hi, r.n_rows, r.at_end) for r in got.collect()) == [(0, 1, 2, False), (3, 26, 24, False), (28, 29, 2, True)]


def test_irrigation_effect(spark, folder):
    assert_same(series.irrigation_effect(spark, folder), duck(folder, series.IRRIGATION_EFFECT_SQL))


def test_irrigation_effect_of_a_busy_sensor(spark, tmp_path):
    # 200,000 readings within a day: looking at all later ones anew for each would take hours.
    first = F.col("id") == 0
    spark.range(200_000).select(
        F.lit("s").alias("sensor_id"), F.lit("field").alias("location"),
        F.timestamp_micros(F.col("id") * 400_000).cast("timestamp_ntz").alias("timestamp"),
        F.when(first, "Irrigate").otherwise("").alias("irrigation_action"),
        F.when(first, 30.0).otherwise(50.0).alias("soil_moisture_percent")).write.parquet(f"{tmp_path}/readings.parquet")
    began = time.monotonic()
    got = {r.moisture_category: r[2:] for r in series.irrigation_effect(spark, str(tmp_path)).collect()}
    assert got == {"Low": (1, 0, 20.0, None, None), "Moderate": (0, 199_998, None, 0.0, None)}
    assert time.monotonic() - began < 60


def test_clean_readings(spark, folder, tmp_path):
    root = str(tmp_path / "clean")
    out = cleaning.clean_readings(spark, folder, publish_to=root)
    assert_same(out, duck(folder, cleaning.CLEAN_READINGS_SQL))
    kept = sinks.latest(spark, root)
    assert kept.count() == out.where("outcome = 'kept'").count() > 0
    assert kept.columns == spark.read.parquet(f"{folder}/readings.parquet").columns
