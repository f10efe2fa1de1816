"""A plain-Python statement of the upload rules, used to check the Spark
ingest row by row."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

COLUMNS = ["record_id", "sensor_id", "location", "soil_moisture_percent", "temperature_celsius",
           "humidity_percent", "timestamp", "status", "battery_voltage", "irrigation_action"]
NUMBERS = ["soil_moisture_percent", "temperature_celsius", "humidity_percent", "battery_voltage"]
LIMITS = {"sensor_id": 50, "location": 100, "status": 50, "irrigation_action": 50}
csv.field_size_limit(10 ** 8)
INT_RE = re.compile(r"\s*[+-]?[0-9]+\s*")
DEC_RE = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
TS_RE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def judge_file(name: str, content: str):
    records = [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]
    if not name.endswith(".csv"):
        return "bad_name", []
    first = next((line for line in re.split(r"\r\n|\n|\r", content) if line != ""), "")
    header = first.split(",")
    if not all(c in header for c in COLUMNS):
        return "missing_columns", []
    out = []
    for i, row in enumerate(records[1:], start=1):
        vals = {c: (row[header.index(c)] if header.index(c) < len(row) else None) for c in COLUMNS}
        reason, parsed = None, None
        if len(row) < len(header):
            reason = "short_row"
        elif not INT_RE.fullmatch(vals["record_id"]):
            reason = "bad_record_id"
        elif any(not DEC_RE.fullmatch(vals[c]) or not math.isfinite(float(vals[c])) for c in NUMBERS):
            reason = "bad_number"
        else:
            m = TS_RE.fullmatch(vals["timestamp"])
            ts = None
            if m:
                try:
                    ts = dt.datetime(*[int(g) for g in m.groups()])
                except ValueError:
                    ts = None
            if ts is None:
                reason = "bad_timestamp"
            elif any(len(vals[c]) > n for c, n in LIMITS.items()):
                reason = "too_long"
            else:
                parsed = {**vals, "record_id": int(vals["record_id"]), "timestamp": ts,
                          **{c: float(vals[c]) for c in NUMBERS}}
        out.append((i, vals["record_id"], reason, parsed))
    return "used", out
