"""Model bundles: fitted tree models plus the metadata needed to score
(scaler statistics, label order, feature list, imputation means).

Every save goes to a fresh folder and is registered by appending one row to
an index table next to it, so a bundle that is being read is never
overwritten and the latest registered bundle wins.  All I/O goes through
Spark, so the state folder can be any shared file system.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import state_path
from .trees import TreeModel


INDEX = "saved_at string, path string"


def bundle_key(*parts: object) -> str:
    """A short stable key for the training inputs (data folder, as_of...)."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def _root(spark: SparkSession, name: str, key: str) -> str:
    return state_path(spark, "models", name, key)


def save_bundle(spark: SparkSession, name: str, key: str, models: dict, meta: dict, register: bool = True) -> str:
    """Save ``models`` (name -> fitted model) and ``meta`` as a new bundle and
    register it as the latest, unless ``switch_together`` is to do that."""
    root = _root(spark, name, key)
    path = f"{root}/run-{uuid.uuid4().hex}"
    for part, model in models.items():
        model.save(f"{path}/{part}")
    doc = json.dumps({**meta, "parts": sorted(models)})
    spark.createDataFrame([(doc,)], "meta string").coalesce(1).write.text(f"{path}/meta")
    if register:
        _register(spark, f"{root}/_index", path)
    return path


def _register(spark: SparkSession, index: str, *paths: str) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
    spark.createDataFrame([(stamp, p) for p in paths], INDEX).coalesce(1).write.mode("append").json(index)


def switch_together(spark: SparkSession, paths: list[str]) -> None:
    """Make saved bundles of several models the latest ones, all at once."""
    if paths:
        _register(spark, state_path(spark, "models", "_joint"), *paths)


def _last_saved(spark: SparkSession, index: str, root: str):
    try:
        rows = spark.read.schema(INDEX).json(index).where(F.col("path").startswith(f"{root}/"))
        return rows.orderBy(F.col("saved_at").desc()).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_bundle(spark: SparkSession, name: str, key: str) -> tuple[str, dict] | None:
    """(path, meta) of the latest registered bundle, or None."""
    root = _root(spark, name, key)
    found = [_last_saved(spark, i, root) for i in (f"{root}/_index", state_path(spark, "models", "_joint"))]
    row = max((f for f in found if f), default=None)
    if row is None:
        return None
    return row.path, read_meta(spark, row.path)


def read_meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


def load_part(spark: SparkSession, path: str, part: str) -> TreeModel:
    return TreeModel.load(spark, f"{path}/{part}")


# Loaded models by (application, bundle path).  A bundle folder never
# changes once registered, so a loaded copy stays valid for the lifetime of
# the SparkContext that loaded it; the few most recent loads are kept.
_LOADED: dict[tuple[str, str], object] = {}
_KEEP = 4


def cached(spark: SparkSession, path: str, loader):
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        while len(_LOADED) >= _KEEP:
            _LOADED.pop(next(iter(_LOADED)))
        _LOADED[key] = loader()
    return _LOADED[key]
