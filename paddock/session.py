"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the analyses are written for.  Adaptive execution re-plans joins
# from runtime sizes (a small side becomes a broadcast only after its size is
# measured) and splits skewed shuffle partitions; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "paddock", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from the running session: ``spark.checkpoint.dir``, else the
    context's checkpoint directory.  Only when neither is set is a folder
    under the session's warehouse location chosen (and registered as the
    checkpoint directory); the library never picks a machine-local
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_dir(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the checkpoint root, e.g. for a stream's state."""
    return "/".join([checkpoint_root(spark), "paddock", *parts])


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique sub-folder of the checkpoint root for one run."""
    return state_dir(spark, "scratch", f"{purpose}-{uuid.uuid4().hex[:12]}")
