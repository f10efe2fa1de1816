"""Stored forecasts: latest runs and accuracy against measured moisture.

A forecast row is evaluated against the newest reading at the same location
within ``window_hours`` before (and including) the forecast time.  The match
is an as-of lookup (``operators.asof``) bucketed by the window length, so a
reading older than one bucket can never qualify and hot locations stay
split across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.sqlref import moisture_category_sql
from ..ml import metrics
from ..operators.asof import asof_latest
from ..operators.filters import filter_location
from ..operators.ordering import number_rows
from ..sources.tables import load, readings

M = "soil_moisture_percent"


def latest_forecast_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent forecast run (rows sharing location and created_at) of
    each location, steps numbered in time order."""
    fc = load(spark, data_dir, "forecasts", "id", "location", "created_at", "timestamp",
              "predicted_category", "predicted_moisture_value", "confidence")
    newest = fc.groupBy("location").agg(F.max("created_at").alias("created_at"))
    run = fc.join(newest, ["location", "created_at"], "left_semi")
    # A run is one forecast's steps (56 at most for 7 days of 3-hour steps).
    w = Window.partitionBy("location", "created_at").orderBy("timestamp", "id")
    return run.select("id", "location", "created_at", F.row_number().over(w).cast("int").alias("step_no"),
                      "timestamp", "predicted_category", "predicted_moisture_value", "confidence")


LATEST_FORECAST_PER_LOCATION_SQL = """
SELECT id, location, created_at,
       CAST(row_number() OVER (PARTITION BY location, created_at ORDER BY timestamp, id) AS INTEGER) AS step_no,
       timestamp, predicted_category, predicted_moisture_value, confidence
FROM forecasts f
WHERE created_at = (SELECT max(created_at) FROM forecasts g WHERE g.location = f.location)
"""


def evaluated_forecasts(spark: SparkSession, data_dir: str, window_hours: int = 3) -> DataFrame:
    """Forecast rows with the measured moisture they are judged against:
    (id, predicted_category, predicted_moisture_value, actual_moisture)."""
    fc = load(spark, data_dir, "forecasts", "id", "location", "timestamp", "predicted_category",
              "predicted_moisture_value").withColumnRenamed("timestamp", "forecast_time")
    rd = readings(spark, data_dir, "record_id", "location", "timestamp", M)
    matched = asof_latest(fc, rd, ["location"], "forecast_time", "timestamp",
                          ["timestamp", "record_id"], [M], bucket_seconds=window_hours * 3600)
    lower = F.col("forecast_time") - F.make_dt_interval(F.lit(0), F.lit(window_hours))
    return matched.where(F.col("match").isNotNull() & (F.col("match.timestamp") > lower)).select(
        "id", "location", "forecast_time", "predicted_category", "predicted_moisture_value",
        F.col(f"match.{M}").alias("actual_moisture"))


def _pairs(spark, data_dir, window_hours):
    ev = evaluated_forecasts(spark, data_dir, window_hours)
    return ev.select(rules.moisture_category("actual_moisture").alias("actual"),
                     F.col("predicted_category").alias("predicted"),
                     "predicted_moisture_value", "actual_moisture")


def forecast_confusion_matrix(spark: SparkSession, data_dir: str, window_hours: int = 3) -> DataFrame:
    """25-cell confusion matrix of stored vs measured moisture categories."""
    return metrics.confusion_matrix(spark, _pairs(spark, data_dir, window_hours),
                                    list(rules.MOISTURE_CATEGORIES))


def forecast_classification_metrics(spark: SparkSession, data_dir: str, window_hours: int = 3) -> DataFrame:
    """Per-category precision, recall, F1, macro and weighted averages."""
    return metrics.classification_report(_pairs(spark, data_dir, window_hours))


def forecast_regression_metrics(spark: SparkSession, data_dir: str, window_hours: int = 3) -> DataFrame:
    """Count, RMSE, R-squared and MAE of stored forecast values."""
    return metrics.regression_metrics(_pairs(spark, data_dir, window_hours),
                                      "actual_moisture", "predicted_moisture_value")


_PAIRS_SQL = f"""
WITH m AS (
  SELECT f.id, f.predicted_category, f.predicted_moisture_value, r.soil_moisture_percent AS a,
         row_number() OVER (PARTITION BY f.id ORDER BY r.timestamp DESC, r.record_id DESC) AS rn
  FROM forecasts f JOIN readings r ON r.location = f.location
   AND r.timestamp > f.timestamp - INTERVAL 3 HOUR AND r.timestamp <= f.timestamp),
pairs AS (
  SELECT {moisture_category_sql('a')} AS actual, predicted_category AS predicted, predicted_moisture_value AS p, a
  FROM m WHERE rn = 1)
"""

FORECAST_CONFUSION_MATRIX_SQL = _PAIRS_SQL + """
, cats AS (SELECT unnest(['Very Low', 'Low', 'Moderate', 'High', 'Very High']) AS c)
SELECT a.c AS actual_category, p.c AS predicted_category,
       (SELECT count(*) FROM pairs WHERE actual = a.c AND predicted = p.c) AS pair_count
FROM cats a, cats p
"""

FORECAST_REGRESSION_METRICS_SQL = _PAIRS_SQL + """
SELECT count(*) AS pair_count, sqrt(avg((p - a) * (p - a))) AS rmse,
       CASE WHEN var_pop(a) * count(*) > 0 THEN 1 - sum((p - a) * (p - a)) / (var_pop(a) * count(*)) END AS r2,
       avg(abs(p - a)) AS mae
FROM pairs
"""

FORECAST_CLASSIFICATION_METRICS_SQL = _PAIRS_SQL + """
, labels AS (SELECT actual AS label FROM pairs UNION SELECT predicted FROM pairs),
per AS (
  SELECT label,
         (SELECT count(*) FROM pairs WHERE actual = label AND predicted = label) AS tp,
         (SELECT count(*) FROM pairs WHERE actual = label) AS support,
         (SELECT count(*) FROM pairs WHERE predicted = label) AS npred
  FROM labels),
rates AS (
  SELECT label, CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                     ELSE 0.0 END AS f1 FROM rates),
acc AS (SELECT sum(tp) / sum(support) AS accuracy FROM f)
SELECT label, precision, recall, f1, support, accuracy FROM f, acc
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support), (SELECT accuracy FROM acc) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support), (SELECT accuracy FROM acc) FROM f
"""


def forecast_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Stored forecast steps newest first (ties: larger id), numbered, for one
    location or all."""
    fc = filter_location(load(spark, data_dir, "forecasts", "id", "location", "timestamp", "predicted_category",
                              "predicted_moisture_value", "confidence", "created_at"), location)
    numbered = number_rows(fc, [F.col("timestamp").desc(), F.col("id").desc()], "position")
    return numbered.select("position", "id", "location", "timestamp", "predicted_category",
                           "predicted_moisture_value", "confidence", "created_at")


FORECAST_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY timestamp DESC, id DESC) AS position, id, location, timestamp,
       predicted_category, predicted_moisture_value, confidence, created_at
FROM forecasts
"""


def forecast_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored forecast run (the steps of a location created together):
    its steps, time span, horizon in hours and category mix."""
    steps = load(spark, data_dir, "forecasts", "location", "created_at", "timestamp", "predicted_category")
    mix = steps.groupBy("location", "created_at", "predicted_category").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    entry = F.when(F.col("predicted_category").isNotNull(), F.struct("predicted_category", "n"))
    runs = mix.groupBy("location", "created_at").agg(
        F.sum("n").alias("step_count"), F.min("first").alias("first_step"), F.max("last").alias("last_step"),
        F.map_from_entries(F.collect_list(entry)).alias("category_counts"))
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("last_step")) / 3.6e9
    return runs.select("location", "created_at", "step_count", "first_step", "last_step",
                       hours.alias("horizon_hours"), "category_counts")


FORECAST_RUN_SUMMARY_SQL = """
SELECT location, created_at, CAST(sum(n) AS BIGINT) AS step_count, min(first) AS first_step, max(last) AS last_step,
       (epoch_us(max(last)) - epoch_us(created_at)) / 3.6e9 AS horizon_hours,
       map_from_entries(list((predicted_category, n)) FILTER (predicted_category IS NOT NULL)) AS category_counts
FROM (SELECT location, created_at, predicted_category, count(*) AS n, min(timestamp) AS first, max(timestamp) AS last
      FROM forecasts GROUP BY 1, 2, 3)
GROUP BY location, created_at
"""
