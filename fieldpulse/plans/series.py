"""What happens along a sensor's series: critical periods and the effect of watering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.sqlref import moisture_category_sql, soil_status_sql
from ..operators.runs import value_runs
from ..sources.tables import readings

M, T, H = "soil_moisture_percent", "temperature_celsius", "humidity_percent"


def critical_soil_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a sensor kept reporting critically dry or critically
    wet soil: its ends, number of readings, extremes, and whether it goes on."""
    rows = readings(spark, data_dir, "record_id", "sensor_id", "timestamp", M, T, H)
    runs = value_runs(rows, "sensor_id", ["timestamp", "record_id"], rules.soil_status(M, T, H),
                      F.col("value").isin("Critical Low", "Critical High"), {"min_moisture": M}, {"max_moisture": M})
    return runs.select(F.col("first.record_id").alias("first_record_id"), "sensor_id", F.col("value").alias("soil_status"),
                       F.col("first.timestamp").alias("started_at"), F.col("last.timestamp").alias("ended_at"),
                       F.col("n_rows").alias("reading_count"), "min_moisture", "max_moisture", F.col("at_end").alias("ongoing"))


CRITICAL_SOIL_EPISODES_SQL = f"""
WITH s AS (SELECT *, {soil_status_sql(M, T, H)} AS soil FROM readings),
p AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp, record_id)
                - row_number() OVER (PARTITION BY sensor_id, soil ORDER BY timestamp, record_id) AS run,
             row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, record_id DESC) = 1 AS newest
      FROM s)
SELECT arg_min(record_id, (timestamp, record_id)) AS first_record_id, sensor_id, soil AS soil_status,
       min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS reading_count,
       min(soil_moisture_percent) AS min_moisture, max(soil_moisture_percent) AS max_moisture, bool_or(newest) AS ongoing
FROM p WHERE soil LIKE 'Critical%' GROUP BY sensor_id, soil, run
"""


def _six(c: Column) -> Column:
    return F.round(c.cast("decimal(30,12)"), 6).cast("double")


def irrigation_effect(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """How moisture changes in the ``hours`` after watering, per location and
    moisture category, beside equally moist soil that wasn't watered.

    A reading's later readings lie in its own time bucket, behind it, or in the
    next one, up to its own place there.  So each reading is also handed to the
    bucket before, and running sums by place give every reading its later ones:
    all of the bucket, less those up to it, plus those of the next up to it.
    No task needs more of a sensor than two buckets, and the work doesn't depend
    on how many readings fall into ``hours``.
    """
    span = hours * 3600 * 1_000_000
    rows = readings(spark, data_dir, "sensor_id", "location", "timestamp", "irrigation_action", M) \
        .where(F.abs(M) < float("inf"))
    micros = F.unix_micros(F.col("timestamp").cast("timestamp"))
    # Moisture in millionths, so that sums don't depend on their order.
    place = F.pmod(micros, F.lit(span))
    spread = rows.withColumns({"_units": F.round(F.col(M) * 1_000_000).cast("decimal(38,0)"),
                               "_bucket": F.round((micros - place) / span), "_place": place}) \
        .withColumn("_next", F.explode(F.array(F.lit(False), F.lit(True)))) \
        .withColumn("_bucket", F.col("_bucket") - F.col("_next").cast("int"))
    bucket = Window.partitionBy("sensor_id", "_bucket").orderBy("_place")
    whole = bucket.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def later(c: Column) -> Column:
        own = F.when(~F.col("_next"), c).otherwise(0)
        return F.sum(own).over(whole) + F.sum(F.when(F.col("_next"), c).otherwise(-c)).over(so_far)

    seen = spread.select("*", later(F.col("_units")).alias("_sum"), later(F.lit(1)).alias("_n")) \
        .where(~F.col("_next") & (F.col("_n") > 0))
    change = (F.col("_sum") / F.col("_n") - F.col("_units")).cast("decimal(38,12)")
    watered = F.lower(F.trim("irrigation_action")) == "irrigate"
    watered = F.coalesce(watered, F.lit(False))
    sums = seen.withColumn("_change", change).groupBy("location", rules.moisture_category(M).alias("moisture_category")).agg(
        F.count_if(watered).alias("watered_count"), F.count_if(~watered).alias("other_count"),
        F.sum(F.when(watered, F.col("_change"))).alias("_w"), F.sum(F.when(~watered, F.col("_change"))).alias("_o"))
    w, o = (F.try_divide(F.col(s).cast("double"), F.col(n)) / 1_000_000 for s, n in (("_w", "watered_count"), ("_o", "other_count")))
    return sums.select("location", "moisture_category", "watered_count", "other_count", _six(w).alias("watered_change"),
                       _six(o).alias("other_change"), _six(w - o).alias("effect"))


_ROUNDED = "CAST(round(CAST({} AS DECIMAL(30, 12)), 6) AS DOUBLE)"
IRRIGATION_EFFECT_SQL = f"""
WITH r AS (SELECT * FROM readings WHERE isfinite(soil_moisture_percent)),
c AS (
  SELECT location, {moisture_category_sql(M)} AS moisture_category, lower(trim(irrigation_action)) = 'irrigate' AS watered,
         avg(soil_moisture_percent) OVER (PARTITION BY sensor_id ORDER BY timestamp RANGE BETWEEN
             INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 24 HOUR FOLLOWING) - soil_moisture_percent AS change
  FROM r),
g AS (
  SELECT location, moisture_category, count(*) FILTER (watered) AS watered_count, count(*) FILTER (NOT watered) AS other_count,
         avg(change) FILTER (watered) AS w, avg(change) FILTER (NOT watered) AS o
  FROM c WHERE change IS NOT NULL GROUP BY 1, 2)
SELECT location, moisture_category, watered_count, other_count, {_ROUNDED.format('w')} AS watered_change,
       {_ROUNDED.format('o')} AS other_change, {_ROUNDED.format('w - o')} AS effect FROM g
"""
