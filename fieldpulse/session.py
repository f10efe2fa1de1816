"""SparkSession construction and shared-state folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting), no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fieldpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job state.

    Jobs cut long lineages with ``DataFrame.checkpoint()`` and keep model
    bundles, snapshots and stream checkpoints under this folder.  On a cluster
    it must be set (``spark.checkpoint.dir``) to storage every executor can
    reach.  Only a local-mode session without a setting gets a fresh private
    folder, so that notebooks and tests work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        current = tempfile.mkdtemp(prefix="fieldpulse-")
        sc.setCheckpointDir(current)
    return current


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, e.g. for model bundles."""
    root = checkpoint_root(spark)
    # The SparkContext appends a random sub-folder to the checkpoint dir;
    # job state goes next to it so that it survives across sessions.
    base = os.path.dirname(root.rstrip("/")) if _is_spark_subdir(root) else root
    return "/".join([base.rstrip("/"), "fieldpulse-state", *parts])


def _is_spark_subdir(path: str) -> bool:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(name) == 36 and name.count("-") == 4
