"""SQL text fragments for the DuckDB statements that state, independently of
Spark, what the jobs return.  Measures carry two decimals, so a half-up mean
is computed exactly from integer hundredths."""

from __future__ import annotations


def hundredths(x: str) -> str:
    return f"CAST(round({x} * 100) AS HUGEINT)"


def mean2(x: str) -> str:
    """Half-up mean to 2 dp of a two-decimal measure; null over no rows."""
    s, n = f"sum({hundredths(x)})", f"count({x})"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE "
            f"CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100.0 END)")


def ratio2(s: str, n: str) -> str:
    """Half-up 2 dp of (sum of hundredths s) / n."""
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE "
            f"CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100.0 END)")


def soil_status_sql(m: str, t: str, h: str) -> str:
    total = (f"((CASE WHEN {m} < 30 THEN -2 WHEN {m} > 60 THEN 2 ELSE 0 END) + "
             f"(CASE WHEN {h} < 40 THEN -2 WHEN {h} > 80 THEN 2 ELSE 0 END) + "
             f"(CASE WHEN {t} > 35 THEN -2 WHEN {t} < 20 THEN 2 ELSE 0 END))")
    return (f"(CASE WHEN {m} IS NULL OR {t} IS NULL OR {h} IS NULL OR isnan({m}) OR isnan({t}) OR isnan({h}) "
            f"THEN 'Unknown' WHEN {total} <= -4 THEN 'Critical Low' WHEN {total} = -2 THEN 'Dry' "
            f"WHEN {total} = 0 THEN 'Normal' WHEN {total} IN (2, 4) THEN 'Wet' ELSE 'Critical High' END)")


def moisture_category_sql(m: str) -> str:
    return (f"(CASE WHEN {m} IS NULL OR isnan({m}) THEN NULL WHEN {m} >= 0 AND {m} < 20 THEN 'Very Low' "
            f"WHEN {m} >= 20 AND {m} < 40 THEN 'Low' WHEN {m} >= 40 AND {m} < 60 THEN 'Moderate' "
            f"WHEN {m} >= 60 AND {m} < 80 THEN 'High' ELSE 'Very High' END)")


def safe_div_sql(num: str, den: str) -> str:
    return (f"(CASE WHEN ({num}) IS NULL OR ({den}) IS NULL THEN NULL WHEN ({den}) <> 0 THEN ({num}) / ({den}) "
            f"WHEN ({num}) > 0 THEN CAST('inf' AS DOUBLE) WHEN ({num}) < 0 THEN CAST('-inf' AS DOUBLE) "
            f"ELSE NULL END)")


def series_window(keys: str, frame: str = "") -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    return f"OVER ({part}ORDER BY timestamp, record_id {frame})"
