import pytest
from pyspark.sql import functions as F

from fieldpulse.functions import rules
from fieldpulse.plans import soil_status as s

from .compare import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (s.reading_soil_status, s.READING_SOIL_STATUS_SQL),
    (s.reading_moisture_category, s.READING_MOISTURE_CATEGORY_SQL),
    (s.location_irrigation_plan, s.LOCATION_IRRIGATION_PLAN_SQL),
    (s.status_lag_features, s.STATUS_LAG_FEATURES_SQL),
    (s.status_rolling_features, s.STATUS_ROLLING_FEATURES_SQL),
    (s.status_change_features, s.STATUS_CHANGE_FEATURES_SQL),
    (s.calendar_features, s.CALENDAR_FEATURES_SQL),
    (s.interaction_features, s.INTERACTION_FEATURES_SQL),
    (s.lag_features_global_order, s.LAG_FEATURES_GLOBAL_ORDER_SQL),
    (s.soil_status_distribution, s.SOIL_STATUS_DISTRIBUTION_SQL),
    (s.standardize_measures, s.STANDARDIZE_MEASURES_SQL),
    (s.class_weights, s.CLASS_WEIGHTS_SQL),
])
def test_matches_sql(spark, sf_check, fn, sql):
    assert_same(fn(spark, sf_check), duck(sf_check, sql))


STATUS_CASES = [
    (30, 20, 40, "Normal"), (60, 35, 80, "Normal"), (29.99, 25, 60, "Dry"),
    (29.99, 25, 39.99, "Critical Low"), (10, 35.01, 20, "Critical Low"), (60.01, 25, 60, "Wet"),
    (60.01, 25, 80.01, "Wet"), (60.01, 19.99, 80.01, "Critical High"), (10, 25, 90, "Normal"),
    (None, 25, 60, "Unknown"), (float("nan"), 25, 60, "Unknown"),
]


def test_status_boundaries(spark):
    cases = [tuple(None if v is None else float(v) for v in c[:3]) + (c[3],) for c in STATUS_CASES]
    df = spark.createDataFrame(cases, "m double, t double, h double, want string")
    got = df.select(rules.soil_status("m", "t", "h").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_all_27_score_combinations(spark):
    values = {"m": (10, 45, 70), "t": (40, 25, 10), "h": (30, 60, 90)}
    rows = [(float(m), float(t), float(h)) for m in values["m"] for t in values["t"] for h in values["h"]]
    df = spark.createDataFrame(rows, "m double, t double, h double")
    out = df.select(rules.score_total("m", "t", "h").alias("s"),
                    rules.soil_status("m", "t", "h").alias("st")).collect()
    want = {-6: "Critical Low", -4: "Critical Low", -2: "Dry", 0: "Normal", 2: "Wet",
            4: "Wet", 6: "Critical High"}
    assert len(out) == 27 and all(want[r.s] == r.st for r in out)


def test_moisture_categories(spark):
    cases = [(0.0, "Very Low"), (19.99, "Very Low"), (20.0, "Low"), (40.0, "Moderate"),
             (60.0, "High"), (80.0, "Very High"), (100.0, "Very High"), (140.0, "Very High"),
             (-1.0, "Very High"), (None, None)]
    df = spark.createDataFrame(cases, "m double, want string")
    got = df.select(rules.moisture_category("m").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


def test_bounded_window_matches_plain_window_with_tiny_buckets(spark, sf_small):
    from pyspark.sql import Window
    from fieldpulse.operators.sequence import bounded_window
    df = spark.read.parquet(f"{sf_small}/readings.parquet").select(
        "record_id", "sensor_id", "timestamp", "soil_moisture_percent")
    w0 = Window.partitionBy("sensor_id").orderBy("timestamp", "record_id")
    want = df.select("record_id", F.avg("soil_moisture_percent").over(w0.rowsBetween(-11, 0)).alias("r"))
    got = bounded_window(df, ["sensor_id"], ["timestamp", "record_id"], 11,
                         lambda w: {"r": F.avg("soil_moisture_percent").over(w.rowsBetween(-11, 0))},
                         bucket_rows=37).select("record_id", "r")
    a = sorted((r.record_id, round(r.r, 9)) for r in got.collect())
    b = sorted((r.record_id, round(r.r, 9)) for r in want.collect())
    assert a == b


def test_stratified_split_counts_and_determinism(spark, sf_check):
    out = s.stratified_split(spark, sf_check)
    stats = out.groupBy("soil_status").agg(
        F.count("*").alias("c"), F.sum((F.col("split") == "test").cast("int")).alias("t")).collect()
    for r in stats:
        assert abs(r.t - 0.2 * r.c) <= 1
    again = s.stratified_split(spark, sf_check)
    assert out.where("split = 'test'").select("record_id").exceptAll(
        again.where("split = 'test'").select("record_id")).count() == 0


def test_training_frame_drops_first_three_and_zero_over_zero(spark):
    # Readings made up for the test; row 4 has moisture 0 at temperature -1.
    rows = [(i, "A", f"2024-01-01 0{i}:00:00", 10.0 + i, 25.0, 60.0) for i in range(6)]
    rows[4] = (4, "A", "2024-01-01 04:00:00", 0.0, -1.0, 60.0)
    df = (spark.createDataFrame(rows, "record_id long, sensor_id string, ts string, m double, t double, h double")
          .select("record_id", "sensor_id", F.lit("X").alias("location"),
                  F.col("ts").cast("timestamp_ntz").alias("timestamp"),
                  F.col("m").alias("soil_moisture_percent"), F.col("t").alias("temperature_celsius"),
                  F.col("h").alias("humidity_percent")))
    kept = sorted(r.record_id for r in s.training_frame(df).collect())
    assert kept == [3, 5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_features_match_sql(spark, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(s.snapshot_features(spark, d), duck(d, s.SNAPSHOT_FEATURES_SQL))
