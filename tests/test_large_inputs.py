"""Inputs as they come on a cluster: tables of many files, large groups, large fields."""

import pytest
from fieldpulse.plans import streams


@pytest.fixture
def folder_tables(spark, sf_small, tmp_path):
    for name in ("readings", "upload_files"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_refuse_a_missing_table(spark, tmp_path):
    with pytest.raises(Exception, match="does not exist|FileNotFound"):
        streams.daily_moisture_stream(spark, str(tmp_path), "missing")
