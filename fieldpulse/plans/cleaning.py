"""Cleaning the readings store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.filters import in_range
from ..sources import sinks
from ..sources.tables import readings

M, T, H = "soil_moisture_percent", "temperature_celsius", "humidity_percent"
SAME = ["sensor_id", "timestamp", M, T, H]


def clean_readings(spark: SparkSession, data_dir: str, publish_to: str | None = None) -> DataFrame:
    """What becomes of every reading: kept, set aside as impossible, or dropped
    as resent (the smallest record_id of equal readings stays).  Places and
    device states get one spelling.

    The kept readings are published as the table ``clean_readings``, with the
    impossible ones as received beside it.  The readings store stays as it is.
    """
    rows = readings(spark, data_dir)
    place = F.lower(F.trim("location"))
    possible = F.coalesce(in_range(F.col(M), 0, 100) & in_range(F.col(H), 0, 100) & in_range(F.col(T), -50, 50), F.lit(False))
    # One row per place and spelling, and per distinct reading: both combine before the shuffle.
    spellings = rows.groupBy("location").agg(F.count("*").alias("n")).groupBy(place.alias("_place")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "location"))["location"].alias("_spelling"))
    originals = rows.where(possible).groupBy(*SAME).agg(F.min("record_id").alias("_original")) \
        .select(*[F.col(c).alias(f"_o_{c}") for c in SAME], "_original")
    same = [F.col(c) == F.col(f"_o_{c}") for c in SAME]
    judged = (rows.withColumns({"_possible": possible, "_place": place})
              .join(originals, [F.col("_possible"), *same], "left").join(spellings, "_place", "left"))
    outcome = F.when(~F.col("_possible"), "impossible").when(F.col("_original") < F.col("record_id"), "resent").otherwise("kept")
    judged = judged.select(*rows.columns, outcome.alias("outcome"), F.col("_original").alias("original_record_id"),
                           F.col("_spelling"), F.lower(F.trim("status")).alias("device_status")).checkpoint()
    kept = judged.where("outcome = 'kept'").withColumns({"location": F.col("_spelling"), "status": F.col("device_status")})
    sinks.publish(kept.select(*rows.columns), publish_to or sinks.table_root(spark, data_dir, "clean_readings"),
                  rejects=judged.where("outcome = 'impossible'").select(*rows.columns))
    return judged.select("record_id", "outcome", "original_record_id", F.col("_spelling").alias("location"), "device_status")


CLEAN_READINGS_SQL = """
WITH r AS (
  SELECT *, coalesce(soil_moisture_percent BETWEEN 0 AND 100 AND humidity_percent BETWEEN 0 AND 100
                     AND temperature_celsius BETWEEN -50 AND 50, false) AS possible, lower(trim(location, ' ')) AS place
  FROM readings),
f AS (SELECT place, location, row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, location) AS rank
      FROM r GROUP BY place, location),
o AS (SELECT r.*, CASE WHEN possible THEN min(record_id) OVER (PARTITION BY possible, sensor_id, timestamp, soil_moisture_percent,
                                                     temperature_celsius, humidity_percent) END AS original FROM r)
SELECT record_id, CASE WHEN NOT possible THEN 'impossible' WHEN original < record_id THEN 'resent' ELSE 'kept' END AS outcome,
       original AS original_record_id, f.location, lower(trim(status, ' ')) AS device_status
FROM o JOIN f ON f.place = o.place AND f.rank = 1
"""
