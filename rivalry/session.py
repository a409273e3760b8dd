"""Spark session defaults and shared working folders.

Jobs that materialise intermediate results (schedule-strength rounds, global
rankings, published outputs) need a folder every executor can reach.  That
folder is the cluster's checkpoint directory, read from the session; only a
``local[...]`` session without one gets a private temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # remove checkpoint files of intermediate results once they are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "rivalry", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (AQE, UTC, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set from ``spark.checkpoint.dir`` when needed.

    A local-mode session with neither gets a fresh temporary folder, since local
    mode is one machine.  A cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="rivalry-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint directory for one job's written tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint, so lost executors recompute nothing upstream."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
