"""Dashboard queries: network overview, daily trends, listings, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import ntz, parse_timestamp
from ..functions.rounding import exact_sum, ratio_half_up
from ..functions.sqlref import mean2
from ..operators import summaries
from ..operators.filters import filter_date_range, filter_location, date_range_condition
from ..operators.ordering import number_rows
from ..sources.tables import readings

DEFAULT_LOCATION = "Nairobi"
DEFAULT_AS_OF = "2024-07-01 00:00:00"
M, T, H = "soil_moisture_percent", "temperature_celsius", "humidity_percent"


def _filtered(spark, data_dir, location, start_date, end_date, *cols):
    df = readings(spark, data_dir, *cols) if cols else readings(spark, data_dir)
    return filter_date_range(filter_location(df, location), start_date, end_date)


def network_overview(spark: SparkSession, data_dir: str, location: str | None = None,
                     start_date=None, end_date=None) -> DataFrame:
    """Admin view summary: count, means and newest time of the filtered
    readings, plus the number of distinct locations over all readings and the
    default (smallest) location.  One scan and one aggregate: the filter is a
    condition inside the aggregates because the location facts ignore it."""
    df = readings(spark, data_dir, "location", "timestamp", M, T, H)
    cond = date_range_condition(start_date, end_date)
    if location:
        loc_cond = F.col("location") == F.lit(location)
        cond = loc_cond if cond is None else cond & loc_cond
    keep = F.lit(True) if cond is None else cond
    # Pre-aggregate per location: distinct locations and the conditional
    # measures combine exactly in the second step.
    per_loc = (df.withColumn("_k", keep).groupBy("location")
               .agg(F.count(F.when(F.col("_k"), 1)).alias("n"),
                    exact_sum(F.when(F.col("_k"), F.col(M))).alias("sm"),
                    exact_sum(F.when(F.col("_k"), F.col(T))).alias("st"),
                    exact_sum(F.when(F.col("_k"), F.col(H))).alias("sh"),
                    F.max(F.when(F.col("_k"), F.col("timestamp"))).alias("last")))
    total = F.sum("n")
    return per_loc.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("record_count"),
        ratio_half_up(F.sum("sm"), total).alias("avg_moisture"),
        ratio_half_up(F.sum("st"), total).alias("avg_temperature"),
        ratio_half_up(F.sum("sh"), total).alias("avg_humidity"),
        F.max("last").alias("last_update"),
        F.count(F.lit(1)).alias("location_count"),
        F.coalesce(F.min("location"), F.lit(DEFAULT_LOCATION)).alias("default_location"))


NETWORK_OVERVIEW_SQL = f"""
SELECT (SELECT count(*) FROM readings) AS record_count,
       (SELECT {mean2('soil_moisture_percent')} FROM readings) AS avg_moisture,
       (SELECT {mean2('temperature_celsius')} FROM readings) AS avg_temperature,
       (SELECT {mean2('humidity_percent')} FROM readings) AS avg_humidity,
       (SELECT max(timestamp) FROM readings) AS last_update,
       (SELECT count(DISTINCT location) FROM readings) AS location_count,
       (SELECT coalesce(min(location), 'Nairobi') FROM readings) AS default_location
"""


def daily_moisture(spark: SparkSession, data_dir: str, location: str | None = None,
                   start_date=None, end_date=None) -> DataFrame:
    """Mean soil moisture per UTC day over the filtered readings."""
    df = _filtered(spark, data_dir, location, start_date, end_date, "location", "timestamp", M)
    return summaries.daily_moisture(df)


DAILY_MOISTURE_SQL = f"""
SELECT CAST(timestamp AS DATE) AS date, {mean2('soil_moisture_percent')} AS avg_moisture,
       count(*) AS reading_count
FROM readings GROUP BY 1
"""


def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean moisture, temperature and humidity for every location."""
    df = readings(spark, data_dir, "location", "timestamp", M, T, H)
    return summaries.daily_conditions(df, ("location",))


DAILY_CONDITIONS_SQL = f"""
SELECT location, CAST(timestamp AS DATE) AS date,
       {mean2('soil_moisture_percent')} AS avg_moisture,
       {mean2('temperature_celsius')} AS avg_temperature,
       {mean2('humidity_percent')} AS avg_humidity, count(*) AS reading_count
FROM readings GROUP BY 1, 2
"""


def latest_readings(spark: SparkSession, data_dir: str, location: str | None = None,
                    start_date=None, end_date=None, n: int = 10,
                    show_all: bool = False) -> DataFrame:
    """Newest filtered readings, newest first (ties: larger record_id)."""
    df = _filtered(spark, data_dir, location, start_date, end_date,
                   "record_id", "location", "timestamp", M, "status")
    order = [F.col("timestamp").desc(), F.col("record_id").desc()]
    if show_all:
        ranked = number_rows(df, order, "position")
    else:
        # TakeOrderedAndProject: each partition keeps its own top n, then at
        # most n rows per partition meet; the numbering window sees n rows.
        top = df.orderBy(*order).limit(n)
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("position").cast("int").alias("position"), "record_id",
        F.date_format("timestamp", "yyyy-MM-dd HH:mm").alias("time_label"),
        "location", M, "status")


LATEST_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, record_id DESC) AS INTEGER) AS position,
       record_id, strftime(timestamp, '%Y-%m-%d %H:%M') AS time_label, location,
       soil_moisture_percent, status
FROM readings ORDER BY timestamp DESC, record_id DESC LIMIT 10
"""


def latest_reading_per_sensor(spark: SparkSession, data_dir: str,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each sensor's newest reading (ties: larger record_id) and its count."""
    cols = ["record_id", "location", "timestamp", M, T, H, "status", "battery_voltage"]
    df = readings(spark, data_dir, "sensor_id", *cols)
    if as_of is not None:
        df = df.where(F.col("timestamp") <= ntz(parse_timestamp(as_of)))
    out = summaries.latest_per_key(df, ["sensor_id"], ["timestamp", "record_id"], cols,
                                   count_name="reading_count")
    return out.select("sensor_id", *cols, "reading_count")


LATEST_READING_PER_SENSOR_SQL = """
SELECT sensor_id, record_id, location, timestamp, soil_moisture_percent, temperature_celsius,
       humidity_percent, status, battery_voltage, reading_count
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, record_id DESC) AS rn,
             count(*) OVER (PARTITION BY sensor_id) AS reading_count
      FROM readings WHERE timestamp <= TIMESTAMP '2024-07-01 00:00:00') t
WHERE rn = 1
"""


def location_summary(spark: SparkSession, data_dir: str, start_date=None,
                     end_date=None) -> DataFrame:
    """Per-location counts, sensors, active sensors, means, extremes, span."""
    df = _filtered(spark, data_dir, None, start_date, end_date,
                   "location", "sensor_id", "timestamp", "status", M, T, H)
    return summaries.location_summary(df)


LOCATION_SUMMARY_SQL = f"""
SELECT location, count(*) AS record_count, count(DISTINCT sensor_id) AS sensor_count,
       count(DISTINCT CASE WHEN lower(status) = 'active' THEN sensor_id END) AS active_sensor_count,
       {mean2('soil_moisture_percent')} AS avg_moisture,
       {mean2('temperature_celsius')} AS avg_temperature,
       {mean2('humidity_percent')} AS avg_humidity,
       min(soil_moisture_percent) AS min_moisture, max(soil_moisture_percent) AS max_moisture,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM readings GROUP BY location
"""



def sensor_battery_report(spark: SparkSession, data_dir: str, low_voltage: float = 3.3) -> DataFrame:
    """Battery state of every sensor: latest voltage, least-squares trend in
    volts per day and a low-battery flag.  Voltages that aren't finite numbers
    don't count; a sensor without any keeps its row."""
    v, at = F.col("battery_voltage"), F.col("timestamp")
    finite = F.abs(v) < float("inf")
    days = F.timestamp_diff("MICROSECOND", F.lit("2024-01-01").cast("timestamp_ntz"), at) / 86.4e9
    per_sensor = readings(spark, data_dir, "sensor_id", "record_id", "timestamp", "battery_voltage").groupBy(
        "sensor_id").agg(
        F.count(F.when(finite, 1)).alias("reading_count"),
        F.max(F.when(finite, F.struct("timestamp", "record_id", "battery_voltage"))).alias("latest"),
        F.min(F.when(finite, at)).alias("first_at"),
        F.regr_slope(F.when(finite, v), F.when(finite, days)).alias("slope"))
    return per_sensor.select(
        "sensor_id", "reading_count", F.col("latest.battery_voltage").alias("latest_voltage"),
        F.col("latest.timestamp").alias("latest_at"),
        F.when(F.col("first_at") < F.col("latest.timestamp"), F.round("slope", 6)).alias("volts_per_day"),
        (F.col("latest.battery_voltage") < low_voltage).alias("low_battery"))


SENSOR_BATTERY_REPORT_SQL = """
WITH f AS (SELECT * FROM readings WHERE isfinite(battery_voltage)),
g AS (
  SELECT sensor_id, count(*) AS n, arg_max(battery_voltage, (timestamp, record_id)) AS v, max(timestamp) AS latest_at,
         CASE WHEN min(timestamp) < max(timestamp) THEN round(regr_slope(
           battery_voltage, (epoch_us(timestamp) - epoch_us(TIMESTAMP '2024-01-01')) / 86.4e9), 6) END AS volts_per_day
  FROM f GROUP BY 1)
SELECT s.sensor_id, coalesce(n, 0) AS reading_count, v AS latest_voltage, latest_at, volts_per_day,
       v < 3.3 AS low_battery
FROM (SELECT DISTINCT sensor_id FROM readings) s LEFT JOIN g USING (sensor_id)
"""
