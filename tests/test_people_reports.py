import pytest
from fieldpulse.plans import reports as r

from .compare import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (r.period_report_summary, r.PERIOD_REPORT_SUMMARY_SQL),
    (r.period_report_readings, r.PERIOD_REPORT_READINGS_SQL),
    (r.period_report_predictions, r.PERIOD_REPORT_PREDICTIONS_SQL),
    (r.technician_period_report, r.TECHNICIAN_PERIOD_REPORT_SQL),
    (r.location_trend_series, r.LOCATION_TREND_SERIES_SQL),
    (r.readings_in_moisture_range, r.READINGS_IN_MOISTURE_RANGE_SQL),
    (r.observation_validation, r.OBSERVATION_VALIDATION_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, d), duck(d, sql))


def test_moisture_range_rejects_bad_parameters(spark, sf_check):
    with pytest.raises(ValueError):
        r.readings_in_moisture_range(spark, sf_check, min_moisture=-1)
    with pytest.raises(ValueError):
        r.readings_in_moisture_range(spark, sf_check, start_date="2024-02-02", end_date="2024-02-01")


def test_report_export_sections(spark, sf_check, tmp_path):
    r.period_report_summary(spark, sf_check, export_to=str(tmp_path))
    import os
    names = sorted(os.listdir(tmp_path))
    assert names == ["daily_report_20240701", "monthly_report_20240701", "weekly_report_20240701"]
    rows = spark.read.option("header", True).csv(str(tmp_path / "weekly_report_20240701" / "readings"))
    assert rows.count() == r.period_report_readings(spark, sf_check, report_type="weekly").count()
