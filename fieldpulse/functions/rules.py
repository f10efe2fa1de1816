"""Rule tables: soil status, irrigation advice, moisture categories.

These are the domain rules of the monitoring system, written as native
Column expressions so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Soil statuses in severity order (dry to wet).
SOIL_STATUSES = ("Critical Low", "Dry", "Normal", "Wet", "Critical High")

# Moisture categories and their midpoints, lowest first.
MOISTURE_CATEGORIES = ("Very Low", "Low", "Moderate", "High", "Very High")
CATEGORY_MIDPOINTS = {"Very Low": 10.0, "Low": 30.0, "Moderate": 50.0,
                      "High": 70.0, "Very High": 90.0}

# Watering schedule per soil status: urgency, frequency, duration,
# water amount, monitoring.  Any other status gets the Normal schedule.
SCHEDULE_FIELDS = ("urgency", "frequency", "duration", "water_amount", "monitoring")
IRRIGATION_SCHEDULES = {
    "Critical Low": ("Immediate", "Every 2-3 hours", "15-20 minutes per session",
                     "Heavy watering", "Check every hour"),
    "Dry": ("Within 2-4 hours", "Every 4-6 hours", "10-15 minutes per session",
            "Moderate to heavy watering", "Check every 2-3 hours"),
    "Normal": ("Within 6-12 hours", "Every 12-24 hours", "5-10 minutes per session",
               "Light to moderate watering", "Check twice daily"),
    "Wet": ("Not required", "Monitor only", "No watering", "No watering",
            "Check daily"),
    "Critical High": ("Stop all irrigation", "No watering", "No watering",
                      "No watering - risk of root rot", "Check for drainage issues"),
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def moisture_score(m: Column | str) -> Column:
    m = _c(m)
    return F.when(m < 30, -2).when(m > 60, 2).otherwise(0)


def humidity_score(h: Column | str) -> Column:
    h = _c(h)
    return F.when(h < 40, -2).when(h > 80, 2).otherwise(0)


def temperature_score(t: Column | str) -> Column:
    """Temperature is inverted: heat dries the soil."""
    t = _c(t)
    return F.when(t > 35, -2).when(t < 20, 2).otherwise(0)


def score_total(m: Column | str, t: Column | str, h: Column | str) -> Column:
    """Sum of the three factor scores; null when a measure is null or NaN."""
    m, t, h = _c(m), _c(t), _c(h)
    total = moisture_score(m) + humidity_score(h) + temperature_score(t)
    return F.when(~(_missing(m) | _missing(t) | _missing(h)), total).cast("int")


def status_from_total(total: Column | str) -> Column:
    total = _c(total)
    return (F.when(total <= -4, "Critical Low")
            .when(total == -2, "Dry")
            .when(total == 0, "Normal")
            .when(total.isin(2, 4), "Wet")
            .when(total >= 6, "Critical High")
            .otherwise("Unknown"))


def soil_status(m: Column | str, t: Column | str, h: Column | str) -> Column:
    """Rule soil status of moisture, temperature and humidity."""
    return status_from_total(score_total(m, t, h))


def irrigation_recommendation(status: Column | str) -> Column:
    s = _c(status)
    return (F.when(s.isin("Critical Low", "Dry"), "Intense Irrigation")
            .when(s == "Normal", "Reduced Irrigation")
            .when(s.isin("Wet", "Critical High"), "No Irrigation")
            .otherwise("Normal Irrigation"))


def moisture_category(m: Column | str) -> Column:
    """[0,20) Very Low ... [60,80) High; everything else (incl. negative)
    Very High; null or NaN gives null."""
    m = _c(m)
    return (F.when(_missing(m), F.lit(None).cast("string"))
            .when((m >= 0) & (m < 20), "Very Low")
            .when((m >= 20) & (m < 40), "Low")
            .when((m >= 40) & (m < 60), "Moderate")
            .when((m >= 60) & (m < 80), "High")
            .otherwise("Very High"))


def category_midpoint(category: Column | str, default: float | None = None) -> Column:
    c = _c(category)
    expr = F.when(c == "Very Low", 10.0)
    for name in MOISTURE_CATEGORIES[1:]:
        expr = expr.when(c == name, CATEGORY_MIDPOINTS[name])
    return expr.otherwise(F.lit(default).cast("double"))


def schedule_field(status: Column | str, field: str) -> Column:
    """One field of the watering schedule for a soil status."""
    s = _c(status)
    i = SCHEDULE_FIELDS.index(field)
    expr = None
    for name in ("Critical Low", "Dry", "Wet", "Critical High"):
        value = IRRIGATION_SCHEDULES[name][i]
        expr = F.when(s == name, value) if expr is None else expr.when(s == name, value)
    return expr.otherwise(IRRIGATION_SCHEDULES["Normal"][i])
