from fieldpulse.plans import dashboards as d

from .compare import assert_same, duck


def test_network_overview(spark, sf_check):
    assert_same(d.network_overview(spark, sf_check), duck(sf_check, d.NETWORK_OVERVIEW_SQL))


def test_daily_moisture(spark, sf_check):
    assert_same(d.daily_moisture(spark, sf_check), duck(sf_check, d.DAILY_MOISTURE_SQL))


def test_daily_conditions(spark, sf_check):
    assert_same(d.daily_conditions(spark, sf_check), duck(sf_check, d.DAILY_CONDITIONS_SQL))


def test_latest_readings(spark, sf_check):
    assert_same(d.latest_readings(spark, sf_check), duck(sf_check, d.LATEST_READINGS_SQL))


def test_latest_readings_show_all_numbers_every_row(spark, sf_check):
    got = d.latest_readings(spark, sf_check, show_all=True)
    sql = d.LATEST_READINGS_SQL.replace("LIMIT 10", "")
    assert_same(got, duck(sf_check, sql))


def test_latest_reading_per_sensor(spark, sf_check):
    assert_same(d.latest_reading_per_sensor(spark, sf_check),
                duck(sf_check, d.LATEST_READING_PER_SENSOR_SQL))


def test_sensor_battery_report(spark, sf_check):
    assert_same(d.sensor_battery_report(spark, sf_check), duck(sf_check, d.SENSOR_BATTERY_REPORT_SQL))


def test_location_summary(spark, sf_check):
    assert_same(d.location_summary(spark, sf_check), duck(sf_check, d.LOCATION_SUMMARY_SQL))


def test_filters_keep_only_end_midnight(spark, sf_check):
    got = d.daily_moisture(spark, sf_check, location="Central Trial Field",
                           start_date="2024-02-01", end_date="2024-02-10")
    sql = d.DAILY_MOISTURE_SQL.replace(
        "FROM readings", "FROM readings WHERE location = 'Central Trial Field' AND "
        "timestamp >= TIMESTAMP '2024-02-01' AND timestamp <= TIMESTAMP '2024-02-10'")
    assert_same(got, duck(sf_check, sql))


def test_empty_overview_has_nulls_and_default(spark, sf_check):
    row = d.network_overview(spark, sf_check, location="no such place").first()
    assert row.record_count == 0 and row.avg_moisture is None and row.last_update is None
    assert row.location_count > 0
