"""Soil status jobs: rule status and advice per reading, moisture categories,
irrigation plans, the status-model feature tables and label statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.calendar import ntz, parse_timestamp
from ..functions.sqlref import (moisture_category_sql, safe_div_sql, series_window,
                                soil_status_sql)
from ..operators import features as fx
from ..ml.split import assign_split
from ..operators.summaries import latest_per_key
from ..sources.tables import load, readings

M, T, H = "soil_moisture_percent", "temperature_celsius", "humidity_percent"
DEFAULT_AS_OF = "2024-07-01 00:00:00"
_STATUS_SQL = soil_status_sql("soil_moisture_percent", "temperature_celsius", "humidity_percent")


def reading_soil_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule soil status, score total and irrigation recommendation per reading."""
    df = readings(spark, data_dir, "record_id", "location", "timestamp", M, T, H)
    total = rules.score_total(M, T, H)
    return df.select("record_id", "location", "timestamp", total.alias("score_total"),
                     rules.status_from_total(total).alias("soil_status")) \
        .withColumn("recommendation", rules.irrigation_recommendation("soil_status"))


READING_SOIL_STATUS_SQL = f"""
SELECT record_id, location, timestamp,
       CAST((CASE WHEN soil_moisture_percent < 30 THEN -2 WHEN soil_moisture_percent > 60 THEN 2 ELSE 0 END)
          + (CASE WHEN humidity_percent < 40 THEN -2 WHEN humidity_percent > 80 THEN 2 ELSE 0 END)
          + (CASE WHEN temperature_celsius > 35 THEN -2 WHEN temperature_celsius < 20 THEN 2 ELSE 0 END) AS INTEGER)
         AS score_total,
       {_STATUS_SQL} AS soil_status,
       CASE WHEN {_STATUS_SQL} IN ('Critical Low', 'Dry') THEN 'Intense Irrigation'
            WHEN {_STATUS_SQL} = 'Normal' THEN 'Reduced Irrigation'
            WHEN {_STATUS_SQL} IN ('Wet', 'Critical High') THEN 'No Irrigation'
            ELSE 'Normal Irrigation' END AS recommendation
FROM readings
"""


def reading_moisture_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moisture category and its midpoint per reading."""
    df = readings(spark, data_dir, "record_id", M)
    cat = rules.moisture_category(M)
    return df.select("record_id", M, cat.alias("moisture_category"),
                     rules.category_midpoint(cat).alias("category_midpoint"))


READING_MOISTURE_CATEGORY_SQL = f"""
SELECT record_id, soil_moisture_percent, {moisture_category_sql('soil_moisture_percent')} AS moisture_category,
       CASE {moisture_category_sql('soil_moisture_percent')} WHEN 'Very Low' THEN 10.0 WHEN 'Low' THEN 30.0
            WHEN 'Moderate' THEN 50.0 WHEN 'High' THEN 70.0 WHEN 'Very High' THEN 90.0 END AS category_midpoint
FROM readings
"""


def location_irrigation_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per location: rule status of the newest reading at or before as_of and
    the matching watering schedule."""
    df = readings(spark, data_dir, "record_id", "location", "timestamp", M, T, H)
    df = df.where(F.col("timestamp") <= ntz(parse_timestamp(as_of)))
    latest = latest_per_key(df, ["location"], ["timestamp", "record_id"],
                            ["record_id", "timestamp", M, T, H])
    status = rules.soil_status(M, T, H)
    out = latest.select("location", "record_id", "timestamp", status.alias("soil_status"))
    return out.select("*", *[rules.schedule_field("soil_status", f).alias(f)
                             for f in rules.SCHEDULE_FIELDS])


def _schedule_sql(field: str) -> str:
    i = rules.SCHEDULE_FIELDS.index(field)
    whens = " ".join(f"WHEN '{s}' THEN '{rules.IRRIGATION_SCHEDULES[s][i]}'"
                     for s in ("Critical Low", "Dry", "Wet", "Critical High"))
    return f"CASE soil_status {whens} ELSE '{rules.IRRIGATION_SCHEDULES['Normal'][i]}' END AS {field}"


LOCATION_IRRIGATION_PLAN_SQL = f"""
SELECT location, record_id, timestamp, soil_status,
       {', '.join(_schedule_sql(f) for f in rules.SCHEDULE_FIELDS)}
FROM (SELECT location, record_id, timestamp, {_STATUS_SQL} AS soil_status,
             row_number() OVER (PARTITION BY location ORDER BY timestamp DESC, record_id DESC) AS rn
      FROM readings WHERE timestamp <= TIMESTAMP '2024-07-01 00:00:00') t
WHERE rn = 1
"""


def _series_input(spark, data_dir):
    return readings(spark, data_dir, "record_id", "sensor_id", "timestamp", M, T, H)


def status_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged measures within each sensor's series."""
    out = fx.series_features(_series_input(spark, data_dir), ("sensor_id",),
                             lags=True, rolling=False, changes=False)
    return out.select("record_id", "sensor_id", *fx.LAGS)


_W = series_window("sensor_id")
STATUS_LAG_FEATURES_SQL = f"""
SELECT record_id, sensor_id,
       lag(soil_moisture_percent, 1) {_W} AS moisture_lag_1,
       lag(soil_moisture_percent, 2) {_W} AS moisture_lag_2,
       lag(soil_moisture_percent, 3) {_W} AS moisture_lag_3,
       lag(temperature_celsius, 1) {_W} AS temp_lag_1,
       lag(temperature_celsius, 2) {_W} AS temp_lag_2,
       lag(humidity_percent, 1) {_W} AS humidity_lag_1,
       lag(humidity_percent, 2) {_W} AS humidity_lag_2
FROM readings
"""


def status_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling means (3/6/12 rows), 6-row sample deviation and stability."""
    out = fx.series_features(_series_input(spark, data_dir), ("sensor_id",),
                             lags=False, rolling=True, changes=False)
    return out.select("record_id", *fx.ROLLING, *fx.ROLLING_STD, *fx.STABILITY)


def _rows(n: int) -> str:
    return series_window("sensor_id", f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW")


STATUS_ROLLING_FEATURES_SQL = f"""
SELECT record_id, moisture_rolling_3, moisture_rolling_6, moisture_rolling_12, temp_rolling_3,
       temp_rolling_6, humidity_rolling_3, humidity_rolling_6, moisture_rolling_std, temp_rolling_std,
       humidity_rolling_std, 1.0 / (moisture_rolling_std + 0.1) AS moisture_stability,
       1.0 / (temp_rolling_std + 0.1) AS temp_stability, 1.0 / (humidity_rolling_std + 0.1) AS humidity_stability
FROM (SELECT record_id,
        avg(soil_moisture_percent) {_rows(3)} AS moisture_rolling_3,
        avg(soil_moisture_percent) {_rows(6)} AS moisture_rolling_6,
        avg(soil_moisture_percent) {_rows(12)} AS moisture_rolling_12,
        avg(temperature_celsius) {_rows(3)} AS temp_rolling_3,
        avg(temperature_celsius) {_rows(6)} AS temp_rolling_6,
        avg(humidity_percent) {_rows(3)} AS humidity_rolling_3,
        avg(humidity_percent) {_rows(6)} AS humidity_rolling_6,
        stddev_samp(soil_moisture_percent) {_rows(6)} AS moisture_rolling_std,
        stddev_samp(temperature_celsius) {_rows(6)} AS temp_rolling_std,
        stddev_samp(humidity_percent) {_rows(6)} AS humidity_rolling_std
      FROM readings) t
"""


def status_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One- and two-step changes within each sensor's series."""
    out = fx.series_features(_series_input(spark, data_dir), ("sensor_id",),
                             lags=False, rolling=False, changes=True)
    return out.select("record_id", *fx.CHANGES)


STATUS_CHANGE_FEATURES_SQL = f"""
SELECT record_id,
       soil_moisture_percent - lag(soil_moisture_percent, 1) {_W} AS moisture_change,
       temperature_celsius - lag(temperature_celsius, 1) {_W} AS temp_change,
       humidity_percent - lag(humidity_percent, 1) {_W} AS humidity_change,
       soil_moisture_percent - lag(soil_moisture_percent, 2) {_W} AS moisture_change_2,
       temperature_celsius - lag(temperature_celsius, 2) {_W} AS temp_change_2,
       humidity_percent - lag(humidity_percent, 2) {_W} AS humidity_change_2
FROM readings
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, season and cyclical encodings of each reading's time."""
    cal = fx.calendar_columns()
    df = readings(spark, data_dir, "record_id", "timestamp")
    return df.select("record_id", *[cal[c].alias(c) for c in (
        "hour", "day_of_year", "month", "day", "season", *fx.CYCLICAL)])


CALENDAR_FEATURES_SQL = """
SELECT record_id, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(dayofyear(timestamp) AS INTEGER) AS day_of_year,
       CAST(month(timestamp) AS INTEGER) AS month, CAST(day(timestamp) AS INTEGER) AS day,
       CASE WHEN month(timestamp) IN (3, 4, 5) THEN 'Spring' WHEN month(timestamp) IN (6, 7, 8) THEN 'Summer'
            WHEN month(timestamp) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season,
       sin(2 * pi() * hour(timestamp) / 24) AS hour_sin, cos(2 * pi() * hour(timestamp) / 24) AS hour_cos,
       sin(2 * pi() * dayofyear(timestamp) / 365) AS day_of_year_sin,
       cos(2 * pi() * dayofyear(timestamp) / 365) AS day_of_year_cos,
       sin(2 * pi() * month(timestamp) / 12) AS month_sin, cos(2 * pi() * month(timestamp) / 12) AS month_cos
FROM readings
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction, ratio, polynomial, stress-index and risk-flag features."""
    inter = fx.interaction_columns()
    df = readings(spark, data_dir, "record_id", M, T, H)
    return df.select("record_id", *[inter[c].alias(c) for c in (
        *fx.INTERACTIONS, *fx.SQUARES, *fx.INDICES, *fx.FLAGS)])


_m, _t, _h = "soil_moisture_percent", "temperature_celsius", "humidity_percent"
INTERACTION_FEATURES_SQL = f"""
SELECT record_id, {_t} * {_h} AS temp_humidity_interaction,
       {safe_div_sql(_m, f'{_t} + 1')} AS moisture_temp_ratio,
       {safe_div_sql(_m, f'{_h} + 1')} AS moisture_humidity_ratio,
       {safe_div_sql(_t, f'{_h} + 1')} AS temp_humidity_ratio,
       {_m} * {_m} AS moisture_squared, {_t} * {_t} AS temp_squared, {_h} * {_h} AS humidity_squared,
       {safe_div_sql(safe_div_sql(_t, f'{_h} + 1'), f'{_m} + 1')} AS dryness_index,
       greatest(0.0, 60.0 - {_m}) AS moisture_deficit, greatest(0.0, {_t} - 30.0) AS heat_stress_index,
       abs({_h} - 60.0) AS humidity_stress_index,
       CAST({_m} < 30 AND {_t} > 30 AND {_h} < 50 AS INTEGER) AS critical_low_risk,
       CAST({_m} > 70 AND {_t} < 25 AND {_h} > 75 AS INTEGER) AS critical_high_risk
FROM readings
"""


def lag_features_global_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags over one global (timestamp, record_id) order of all readings,
    mixing sensors, evaluated in parallel buckets."""
    out = fx.series_features(_series_input(spark, data_dir), (),
                             lags=True, rolling=False, changes=False)
    return out.select("record_id", *fx.LAGS,
                      (F.col(M) - F.col("moisture_lag_1")).alias("moisture_change"))


_G = series_window("")
LAG_FEATURES_GLOBAL_ORDER_SQL = f"""
SELECT record_id,
       lag(soil_moisture_percent, 1) {_G} AS moisture_lag_1,
       lag(soil_moisture_percent, 2) {_G} AS moisture_lag_2,
       lag(soil_moisture_percent, 3) {_G} AS moisture_lag_3,
       lag(temperature_celsius, 1) {_G} AS temp_lag_1,
       lag(temperature_celsius, 2) {_G} AS temp_lag_2,
       lag(humidity_percent, 1) {_G} AS humidity_lag_1,
       lag(humidity_percent, 2) {_G} AS humidity_lag_2,
       soil_moisture_percent - lag(soil_moisture_percent, 1) {_G} AS moisture_change
FROM readings
"""


def training_frame(readings_df: DataFrame, keys: tuple[str, ...] = ("sensor_id",)) -> DataFrame:
    """Labelled 48-feature rows with incomplete rows dropped: a row needs all
    lags (so each series loses its first three rows) and no 0/0 ratio."""
    feats = fx.status_feature_frame(readings_df, keys)
    labelled = feats.withColumn("soil_status", rules.soil_status(M, T, H)) \
        .withColumn("irrigation_recommendation", rules.irrigation_recommendation("soil_status"))
    return labelled.where(fx.complete_features())


def status_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled 48-feature table the soil-status model trains on."""
    return training_frame(readings(spark, data_dir, "record_id", "sensor_id", "location",
                                   "timestamp", M, T, H))


def soil_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rule status among training rows, and their share.

    Training drops the first readings of each sensor, which lack a third lag,
    and rows with a ratio of 0 to 0.  So all rows are counted, and the few
    first ones of each sensor are taken off again; no series is sorted whole.
    """
    rows = readings(spark, data_dir, "record_id", "sensor_id", "timestamp", M, T, H)
    undefined = ((F.col(M) == 0) & ((F.col(T) == -1) | (F.col(H) == -1))
                 | (F.col(T) == 0) & ((F.col(M) == -1) | (F.col(H) == -1)))
    series = Window.partitionBy("sensor_id").orderBy("timestamp", "record_id")
    first = rows.withColumn("n", F.row_number().over(series)).where("n <= 3")
    status = rules.soil_status(M, T, H).alias("soil_status")
    counts = (rows.where(~undefined).select(status, F.lit(1).alias("n"))
              .union(first.where(~undefined).select(status, F.lit(-1)))
              .groupBy("soil_status").agg(F.sum("n").alias("row_count")).where("row_count > 0"))
    # At most six status rows meet in the share window.
    return counts.select("soil_status", "row_count",
                         (F.col("row_count") / F.sum("row_count").over(Window.partitionBy())).alias("share"))


SOIL_STATUS_DISTRIBUTION_SQL = f"""
WITH seq AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp, record_id) AS rn FROM readings),
kept AS (
  SELECT {_STATUS_SQL} AS soil_status FROM seq
  WHERE rn > 3
    AND NOT (soil_moisture_percent = 0 AND temperature_celsius = -1)
    AND NOT (temperature_celsius = 0 AND soil_moisture_percent = -1)
    AND NOT (soil_moisture_percent = 0 AND humidity_percent = -1)
    AND NOT (temperature_celsius = 0 AND humidity_percent = -1))
SELECT soil_status, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM kept GROUP BY soil_status
"""


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard scores with the mean and population deviation over all readings.
    The fitted statistics are one row, kept on the driver like a scaler's."""
    df = readings(spark, data_dir, "record_id", M, T, H)
    stats = df.agg(*[F.avg(c).alias(f"mu_{c}") for c in (M, T, H)],
                   *[F.stddev_pop(c).alias(f"sd_{c}") for c in (M, T, H)]).first()
    cols = []
    for c, name in ((M, "moisture_z"), (T, "temperature_z"), (H, "humidity_z")):
        mu, sd = stats[f"mu_{c}"], stats[f"sd_{c}"]
        if sd is None or sd == 0:
            cols.append(F.lit(0.0).alias(name))
        else:
            cols.append(((F.col(c) - F.lit(mu)) / F.lit(sd)).alias(name))
    return df.select("record_id", *cols)


STANDARDIZE_MEASURES_SQL = """
SELECT record_id,
       CASE WHEN sm = 0 THEN 0.0 ELSE (soil_moisture_percent - mm) / sm END AS moisture_z,
       CASE WHEN st = 0 THEN 0.0 ELSE (temperature_celsius - mt) / st END AS temperature_z,
       CASE WHEN sh = 0 THEN 0.0 ELSE (humidity_percent - mh) / sh END AS humidity_z
FROM readings, (SELECT avg(soil_moisture_percent) AS mm, stddev_pop(soil_moisture_percent) AS sm,
                       avg(temperature_celsius) AS mt, stddev_pop(temperature_celsius) AS st,
                       avg(humidity_percent) AS mh, stddev_pop(humidity_percent) AS sh FROM readings) s
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights N / (K * count) of the rule labels of all readings."""
    df = readings(spark, data_dir, M, T, H)
    counts = df.groupBy(rules.soil_status(M, T, H).alias("soil_status")) \
        .agg(F.count(F.lit(1)).alias("row_count"))
    whole = Window.partitionBy()
    return counts.select("soil_status", "row_count",
                         (F.sum("row_count").over(whole)
                          / (F.count(F.lit(1)).over(whole) * F.col("row_count"))).alias("weight"))


CLASS_WEIGHTS_SQL = f"""
SELECT soil_status, row_count, sum(row_count) OVER () / (count(*) OVER () * row_count) AS weight
FROM (SELECT {_STATUS_SQL} AS soil_status, count(*) AS row_count FROM readings GROUP BY 1) t
"""


def stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded stratified train/test assignment by rule soil status."""
    df = readings(spark, data_dir, "record_id", M, T, H) \
        .select("record_id", rules.soil_status(M, T, H).alias("soil_status"))
    return assign_split(df, "soil_status", test_fraction, seed)


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 status features for single observations without history."""
    obs = load(spark, data_dir, "observations", "obs_id", M, T, H, "observed_at")
    obs = obs.where(F.col(M).isNotNull() & F.col(T).isNotNull() & F.col(H).isNotNull())
    cols = fx.snapshot_feature_columns(F.col(M), F.col(T), F.col(H), F.col("observed_at"))
    return obs.select("obs_id", *[c.alias(n) for n, c in cols.items()])


def _snapshot_sql() -> str:
    m, t, h = "soil_moisture_percent", "temperature_celsius", "humidity_percent"
    src = {"moisture": m, "temp": t, "humidity": h}
    cols = {m: m, t: t, h: h,
            "hour_sin": "sin(2 * pi() * hour(observed_at) / 24)", "hour_cos": "cos(2 * pi() * hour(observed_at) / 24)",
            "day_of_year_sin": "sin(2 * pi() * dayofyear(observed_at) / 365)",
            "day_of_year_cos": "cos(2 * pi() * dayofyear(observed_at) / 365)",
            "month_sin": "sin(2 * pi() * month(observed_at) / 12)",
            "month_cos": "cos(2 * pi() * month(observed_at) / 12)"}
    for name in fx.LAGS + fx.ROLLING:
        cols[name] = src[name.split("_")[0]]
    for name in fx.ROLLING_STD:
        cols[name] = "0.1"
    for name in fx.CHANGES:
        cols[name] = "0.0"
    cols.update({
        "temp_humidity_interaction": f"{t} * {h}",
        "moisture_temp_ratio": safe_div_sql(m, f"{t} + 1"),
        "moisture_humidity_ratio": safe_div_sql(m, f"{h} + 1"),
        "temp_humidity_ratio": safe_div_sql(t, f"{h} + 1"),
        "moisture_squared": f"{m} * {m}", "temp_squared": f"{t} * {t}", "humidity_squared": f"{h} * {h}",
        "dryness_index": safe_div_sql(safe_div_sql(t, f"{h} + 1"), f"{m} + 1"),
        "moisture_deficit": f"greatest(0.0, 60.0 - {m})", "heat_stress_index": f"greatest(0.0, {t} - 30.0)",
        "humidity_stress_index": f"abs({h} - 60.0)",
        "critical_low_risk": f"CAST({m} < 30 AND {t} > 30 AND {h} < 50 AS INTEGER)",
        "critical_high_risk": f"CAST({m} > 70 AND {t} < 25 AND {h} > 75 AS INTEGER)"})
    for name in fx.STABILITY:
        cols[name] = "10.0"
    body = ",\n       ".join(f"{cols[c]} AS {c}" for c in fx.STATUS_FEATURES)
    return (f"SELECT obs_id,\n       {body}\nFROM observations\n"
            f"WHERE {m} IS NOT NULL AND {t} IS NOT NULL AND {h} IS NOT NULL")


SNAPSHOT_FEATURES_SQL = _snapshot_sql()
