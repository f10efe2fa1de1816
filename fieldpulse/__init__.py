"""fieldpulse: soil-sensor monitoring analytics as Spark DataFrame jobs.

The package turns stored sensor readings, uploaded CSV files, weather API
payloads, field observations and people/farm dimensions into dashboard
summaries, period reports, rule-based soil status and irrigation advice,
time-series features, and tree models for soil status and moisture
forecasting.

Layout:
    sources/    table loading, CSV upload parsing, weather payload parsing, sinks
    functions/  Column-level helpers: rounding, rule tables, calendar, safe math
    operators/  DataFrame -> DataFrame building blocks (filters, aggregates,
                bounded windows, as-of lookups, dimension changes, ingest)
    ml/         feature frames, splits, metrics and model training/scoring
    plans/      end-user jobs taking (spark, data_dir, **params)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
