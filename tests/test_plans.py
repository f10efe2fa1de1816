"""Guards on physical plans: filters and column pruning reach the Parquet
scan, and series windows never collapse to a single partition."""

from fieldpulse.plans import dashboards, soil_status


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_check):
    df = dashboards.daily_moisture(spark, sf_check, location="Central Trial Field",
                                   start_date="2024-02-01", end_date="2024-03-01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(location), IsNotNull(timestamp), EqualTo(location,Central Trial Field)" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<location:string,soil_moisture_percent:double,timestamp:timestamp_ntz>" in scan


def test_series_windows_are_bucketed(spark, sf_check):
    plan = _plan(soil_status.lag_features_global_order(spark, sf_check))
    assert "SinglePartition" not in plan
    assert "Window [" in plan and "_bucket" in plan
