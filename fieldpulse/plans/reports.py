"""Period reports, chart series, range listings and input validation."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import ntz, parse_date
from ..functions.rounding import exact, exact_sum, mean_half_up, ratio_half_up
from ..functions.sqlref import mean2
from ..operators import dimensions as dim
from ..operators.filters import filter_date_range, in_range, report_window
from ..operators.ordering import number_rows
from ..session import state_path
from ..sources import sinks
from ..sources.tables import load, readings

M, T, H = "soil_moisture_percent", "temperature_celsius", "humidity_percent"
REPORT_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}
DEFAULT_END = "2024-07-01"


def _two_dp(c) -> F.Column:
    return F.round(exact(c), 2).cast("double")


def _window_cond(column: str, start: dt.datetime, end: dt.datetime):
    return (F.col(column) >= ntz(start)) & (F.col(column) <= ntz(end))


def _report_events(spark, data_dir, end_date, with_location: bool = False):
    """Readings and predictions inside the widest report window, as one
    frame (kind 'r' or 'p', event time, moisture) so that every report type
    is computed in a single aggregate."""
    start, end = report_window(end_date, max(REPORT_DAYS.values()))
    loc = ["location"] if with_location else []
    r = readings(spark, data_dir, *loc, "timestamp", M).where(_window_cond("timestamp", start, end)) \
        .select(*loc, F.lit("r").alias("kind"), F.col("timestamp").alias("t"), F.col(M).alias("m"))
    p = load(spark, data_dir, "status_predictions", *loc, "prediction_for") \
        .where(_window_cond("prediction_for", start, end)) \
        .select(*loc, F.lit("p").alias("kind"), F.col("prediction_for").alias("t"),
                F.lit(None).cast("double").alias("m"))
    return r.unionByName(p)


def _report_aggs(end_date):
    aggs, structs = [], []
    for rtype, days in REPORT_DAYS.items():
        start, end = report_window(end_date, days)
        inw = _window_cond("t", start, end)
        rr = inw & (F.col("kind") == "r")
        m = F.when(rr, F.col("m"))
        aggs += [F.coalesce(mean_half_up(m), F.lit(0.0)).alias(f"{rtype}_avg"),
                 F.coalesce(_two_dp(F.min(m)), F.lit(0.0)).alias(f"{rtype}_min"),
                 F.coalesce(_two_dp(F.max(m)), F.lit(0.0)).alias(f"{rtype}_max"),
                 F.count(F.when(rr, 1)).alias(f"{rtype}_rc"),
                 F.count(F.when(inw & (F.col("kind") == "p"), 1)).alias(f"{rtype}_pc")]
        structs.append(F.struct(
            F.lit(rtype).alias("report_type"),
            F.lit(f"{rtype.capitalize()} Soil Moisture Report").alias("title"),
            F.lit(f"Period: {start:%Y-%m-%d} to {end:%Y-%m-%d}").alias("period_label"),
            F.col(f"{rtype}_avg").alias("avg_moisture"), F.col(f"{rtype}_min").alias("min_moisture"),
            F.col(f"{rtype}_max").alias("max_moisture"), F.col(f"{rtype}_rc").alias("reading_count"),
            F.col(f"{rtype}_pc").alias("prediction_count")))
    return aggs, structs


def period_report_summary(spark: SparkSession, data_dir: str, end_date=DEFAULT_END,
                          export_to: str | None = None) -> DataFrame:
    """Daily, weekly and monthly report summaries ending at end_date 00:00.
    Each report's summary, readings and predictions sections are exported
    as CSV under ``{type}_report_{yyyyMMdd}``."""
    aggs, structs = _report_aggs(end_date)
    one = _report_events(spark, data_dir, end_date).agg(*aggs)
    summary = one.select(F.inline(F.array(*structs))).checkpoint(eager=True)
    out = export_to or state_path(spark, "reports", f"run-{uuid.uuid4().hex}")
    day = parse_date(end_date)
    # The windows share their end, so each shorter window's rows are the tail
    # of the widest window's ordered rows: number once, then shift.
    widest = max(REPORT_DAYS, key=REPORT_DAYS.get)
    all_readings = period_report_readings(spark, data_dir, end_date, widest)
    all_predictions = period_report_predictions(spark, data_dir, end_date, widest)
    for rtype, days in REPORT_DAYS.items():
        start, _ = report_window(end_date, days)
        base = f"{out.rstrip('/')}/{sinks.report_name(rtype, day)}"
        sinks.export_csv(summary.where(F.col("report_type") == rtype), f"{base}/summary")
        sinks.export_csv(_tail(all_readings, "timestamp", start), f"{base}/readings")
        sinks.export_csv(_tail(all_predictions, "prediction_for", start).drop("in_preview"),
                         f"{base}/predictions")
    return summary


def _tail(numbered: DataFrame, column: str, start: dt.datetime) -> DataFrame:
    """Rows of a numbered section from ``start`` on, renumbered from 1."""
    before = numbered.where(F.col(column) < ntz(start)).count()
    shifted = numbered.where(F.col(column) >= ntz(start)).withColumn("row_no", F.col("row_no") - F.lit(before))
    return shifted.withColumn("in_preview", F.col("row_no") <= 10).orderBy("row_no")


def _summary_sql() -> str:
    parts = []
    end = parse_date(DEFAULT_END)
    for rtype, days in REPORT_DAYS.items():
        start = end - dt.timedelta(days=days)
        cond_r = f"timestamp BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"
        cond_p = f"prediction_for BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'"
        parts.append(f"""
SELECT '{rtype}' AS report_type, '{rtype.capitalize()} Soil Moisture Report' AS title,
       'Period: {start} to {end}' AS period_label,
       coalesce({mean2('soil_moisture_percent')}, 0.0) AS avg_moisture,
       coalesce(round(min(soil_moisture_percent), 2), 0.0) AS min_moisture,
       coalesce(round(max(soil_moisture_percent), 2), 0.0) AS max_moisture,
       count(*) AS reading_count,
       (SELECT count(*) FROM status_predictions WHERE {cond_p}) AS prediction_count
FROM readings WHERE {cond_r}""")
    return " UNION ALL ".join(parts)


PERIOD_REPORT_SUMMARY_SQL = _summary_sql()


def period_report_readings(spark: SparkSession, data_dir: str, end_date=DEFAULT_END,
                           report_type: str = "monthly") -> DataFrame:
    """Windowed readings oldest first (ties: smaller record_id), numbered,
    with the ten-row preview marked."""
    start, end = report_window(end_date, REPORT_DAYS[report_type])
    rd = readings(spark, data_dir, "record_id", "timestamp", "location", M, "status") \
        .where(_window_cond("timestamp", start, end))
    numbered = number_rows(rd, ["timestamp", "record_id"], "row_no")
    return numbered.select("record_id", "row_no", (F.col("row_no") <= 10).alias("in_preview"),
                           "timestamp", F.date_format("timestamp", "yyyy-MM-dd HH:mm").alias("time_label"),
                           "location", M, "status")


PERIOD_REPORT_READINGS_SQL = """
SELECT record_id, row_number() OVER (ORDER BY timestamp, record_id) AS row_no,
       row_number() OVER (ORDER BY timestamp, record_id) <= 10 AS in_preview, timestamp,
       strftime(timestamp, '%Y-%m-%d %H:%M') AS time_label, location, soil_moisture_percent, status
FROM readings WHERE timestamp BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01'
"""


def period_report_predictions(spark: SparkSession, data_dir: str, end_date=DEFAULT_END,
                              report_type: str = "monthly") -> DataFrame:
    """Logged status predictions whose target time lies in the window."""
    start, end = report_window(end_date, REPORT_DAYS[report_type])
    p = load(spark, data_dir, "status_predictions", "id", "prediction_for", "location",
             "predicted_moisture", "current_moisture").where(_window_cond("prediction_for", start, end))
    numbered = number_rows(p, ["prediction_for", "id"], "row_no")
    return numbered.select("id", "row_no", "prediction_for",
                           F.date_format("prediction_for", "yyyy-MM-dd HH:mm").alias("time_label"),
                           "location", "predicted_moisture", "current_moisture")


PERIOD_REPORT_PREDICTIONS_SQL = """
SELECT id, row_number() OVER (ORDER BY prediction_for, id) AS row_no, prediction_for,
       strftime(prediction_for, '%Y-%m-%d %H:%M') AS time_label, location, predicted_moisture, current_moisture
FROM status_predictions WHERE prediction_for BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01'
"""


def technician_period_report(spark: SparkSession, data_dir: str, end_date=DEFAULT_END) -> DataFrame:
    """Report summaries per (technician, report type) over assigned locations."""
    pairs = dim.assigned_pairs(load(spark, data_dir, "assignments", "technician_id", "location"))
    events = _report_events(spark, data_dir, end_date, with_location=True)
    # Pre-aggregate per (location, kind, day-level time) is not exact for the
    # moisture extremes per window, so aggregate per location first with the
    # exact partial sums of each report window, then combine per technician.
    parts = []
    for rtype, days in REPORT_DAYS.items():
        start, end = report_window(end_date, days)
        inw = _window_cond("t", start, end)
        rr = inw & (F.col("kind") == "r")
        m = F.when(rr, F.col("m"))
        parts += [exact_sum(m).alias(f"{rtype}_s"), F.min(m).alias(f"{rtype}_min"),
                  F.max(m).alias(f"{rtype}_max"), F.count(F.when(rr, 1)).alias(f"{rtype}_rc"),
                  F.count(F.when(inw & (F.col("kind") == "p"), 1)).alias(f"{rtype}_pc")]
    per_loc = events.groupBy("location").agg(*parts)
    per_tech_aggs, structs = [], []
    for rtype in REPORT_DAYS:
        per_tech_aggs += [F.sum(f"{rtype}_s").alias(f"{rtype}_s"), F.min(f"{rtype}_min").alias(f"{rtype}_min"),
                          F.max(f"{rtype}_max").alias(f"{rtype}_max"),
                          F.sum(f"{rtype}_rc").alias(f"{rtype}_rc"), F.sum(f"{rtype}_pc").alias(f"{rtype}_pc")]
        rc = F.coalesce(F.col(f"{rtype}_rc"), F.lit(0))
        structs.append(F.struct(
            F.lit(rtype).alias("report_type"),
            F.coalesce(ratio_half_up(f"{rtype}_s", rc), F.lit(0.0))
            .alias("avg_moisture"),
            F.coalesce(_two_dp(F.col(f"{rtype}_min")), F.lit(0.0)).alias("min_moisture"),
            F.coalesce(_two_dp(F.col(f"{rtype}_max")), F.lit(0.0)).alias("max_moisture"),
            rc.cast("long").alias("reading_count"),
            F.coalesce(F.col(f"{rtype}_pc"), F.lit(0)).cast("long").alias("prediction_count")))
    techs = pairs.select("technician_id").distinct()
    per_tech = pairs.join(per_loc, "location").groupBy("technician_id").agg(*per_tech_aggs)
    out = techs.join(per_tech, "technician_id", "left")
    return out.select("technician_id", F.inline(F.array(*structs)))


def _tech_report_sql() -> str:
    parts = []
    end = parse_date(DEFAULT_END)
    for rtype, days in REPORT_DAYS.items():
        start = end - dt.timedelta(days=days)
        parts.append(f"""
SELECT t.technician_id, '{rtype}' AS report_type,
       coalesce((SELECT {mean2('r.soil_moisture_percent')} FROM readings r
                 WHERE r.location IN (SELECT location FROM assignments a WHERE a.technician_id = t.technician_id)
                   AND r.timestamp BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'), 0.0) AS avg_moisture,
       coalesce((SELECT round(min(r.soil_moisture_percent), 2) FROM readings r
                 WHERE r.location IN (SELECT location FROM assignments a WHERE a.technician_id = t.technician_id)
                   AND r.timestamp BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'), 0.0) AS min_moisture,
       coalesce((SELECT round(max(r.soil_moisture_percent), 2) FROM readings r
                 WHERE r.location IN (SELECT location FROM assignments a WHERE a.technician_id = t.technician_id)
                   AND r.timestamp BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}'), 0.0) AS max_moisture,
       (SELECT count(*) FROM readings r
        WHERE r.location IN (SELECT location FROM assignments a WHERE a.technician_id = t.technician_id)
          AND r.timestamp BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}') AS reading_count,
       (SELECT count(*) FROM status_predictions p
        WHERE p.location IN (SELECT location FROM assignments a WHERE a.technician_id = t.technician_id)
          AND p.prediction_for BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end}') AS prediction_count
FROM (SELECT DISTINCT technician_id FROM assignments) t""")
    return " UNION ALL ".join(parts)


TECHNICIAN_PERIOD_REPORT_SQL = _tech_report_sql()


def location_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: aligned arrays of dates and daily means for charts.
    Daily means are computed first (one row per location-day), so each
    collected array holds one element per day with data."""
    daily = readings(spark, data_dir, "location", "timestamp", M, T, H) \
        .groupBy("location", F.to_date("timestamp").alias("date")) \
        .agg(mean_half_up(M).alias("m"), mean_half_up(T).alias("t"), mean_half_up(H).alias("h"))
    series = daily.groupBy("location").agg(F.sort_array(F.collect_list(F.struct("date", "m", "t", "h"))).alias("s"))
    return series.select(
        "location",
        F.transform("s", lambda x: F.date_format(x["date"], "yyyy-MM-dd")).alias("dates"),
        F.transform("s", lambda x: x["m"]).alias("moisture"),
        F.transform("s", lambda x: x["t"]).alias("temperature"),
        F.transform("s", lambda x: x["h"]).alias("humidity"))


LOCATION_TREND_SERIES_SQL = f"""
SELECT location, list(strftime(date, '%Y-%m-%d') ORDER BY date) AS dates, list(m ORDER BY date) AS moisture,
       list(t ORDER BY date) AS temperature, list(h ORDER BY date) AS humidity
FROM (SELECT location, CAST(timestamp AS DATE) AS date, {mean2('soil_moisture_percent')} AS m,
             {mean2('temperature_celsius')} AS t, {mean2('humidity_percent')} AS h
      FROM readings GROUP BY 1, 2) d
GROUP BY location
"""


def readings_in_moisture_range(spark: SparkSession, data_dir: str, min_moisture: float | None = None,
                               max_moisture: float | None = None, start_date=None,
                               end_date=None) -> DataFrame:
    """Readings with moisture in an optional range over an optional date
    range.  Invalid parameters raise before any data is read."""
    for name, v in (("min_moisture", min_moisture), ("max_moisture", max_moisture)):
        if v is not None and not (0 <= float(v) <= 100):
            raise ValueError(f"{name} must lie within [0, 100], got {v}")
    s, e = parse_date(start_date), parse_date(end_date)
    if s is not None and e is not None and s > e:
        raise ValueError("start_date must not be after end_date")
    df = readings(spark, data_dir, "record_id", "sensor_id", "location", M, "timestamp", "status")
    if min_moisture is not None:
        df = df.where(F.col(M) >= F.lit(float(min_moisture)))
    if max_moisture is not None:
        df = df.where(F.col(M) <= F.lit(float(max_moisture)))
    return filter_date_range(df, start_date, end_date)


READINGS_IN_MOISTURE_RANGE_SQL = """
SELECT record_id, sensor_id, location, soil_moisture_percent, timestamp, status FROM readings
"""


def observation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid/invalid field observations and the first out-of-range measure."""
    obs = load(spark, data_dir, "observations", "obs_id", "kind", M, T, H)
    m_ok, t_ok, h_ok = in_range(F.col(M), 0, 100), in_range(F.col(T), -50, 50), in_range(F.col(H), 0, 100)
    reason = (F.when(~m_ok, "moisture").when(~t_ok, "temperature").when(~h_ok, "humidity"))
    return obs.select("obs_id", "kind", (m_ok & t_ok & h_ok).alias("valid"), reason.alias("reason"))


OBSERVATION_VALIDATION_SQL = """
SELECT obs_id, kind,
       coalesce(soil_moisture_percent BETWEEN 0 AND 100 AND NOT isnan(soil_moisture_percent)
                AND temperature_celsius BETWEEN -50 AND 50 AND NOT isnan(temperature_celsius)
                AND humidity_percent BETWEEN 0 AND 100 AND NOT isnan(humidity_percent), false) AS valid,
       CASE WHEN NOT coalesce(soil_moisture_percent BETWEEN 0 AND 100 AND NOT isnan(soil_moisture_percent), false)
              THEN 'moisture'
            WHEN NOT coalesce(temperature_celsius BETWEEN -50 AND 50 AND NOT isnan(temperature_celsius), false)
              THEN 'temperature'
            WHEN NOT coalesce(humidity_percent BETWEEN 0 AND 100 AND NOT isnan(humidity_percent), false)
              THEN 'humidity' END AS reason
FROM observations
"""
