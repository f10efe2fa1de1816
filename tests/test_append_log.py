import uuid

from fieldpulse.session import state_path
from fieldpulse.sources import sinks


def test_log_holds_the_rows_of_finished_runs(spark):
    root = state_path(spark, "append-log", uuid.uuid4().hex)
    assert sinks.appended(spark, root) is None
    for start in (0, 10, 10):
        sinks.append(spark.range(start, start + 3), root)
    sinks.write_version(spark.range(100, 103), f"{root}/appended")  # written, but never registered
    log = sinks.appended(spark, root)
    assert log.columns == ["id"]
    assert sorted(r.id for r in log.collect()) == [0, 1, 2, 10, 10, 11, 11, 12, 12]
