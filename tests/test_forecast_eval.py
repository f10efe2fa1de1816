import os

import pytest
from fieldpulse.plans import forecast_eval as fe

from .compare import assert_same, duck


@pytest.mark.parametrize("fn,sql", [
    (fe.latest_forecast_per_location, fe.LATEST_FORECAST_PER_LOCATION_SQL),
    (fe.forecast_confusion_matrix, fe.FORECAST_CONFUSION_MATRIX_SQL),
    (fe.forecast_classification_metrics, fe.FORECAST_CLASSIFICATION_METRICS_SQL),
    (fe.forecast_regression_metrics, fe.FORECAST_REGRESSION_METRICS_SQL),
    (fe.forecast_history, fe.FORECAST_HISTORY_SQL),
    (fe.forecast_run_summary, fe.FORECAST_RUN_SUMMARY_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(fn(spark, d), duck(d, sql))
