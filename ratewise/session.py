"""Session construction and the shared working folder.

Jobs that write tables (fact stores, staging files, stream checkpoints,
progress logs) put them under the cluster's shared checkpoint folder, as
named by ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder so that
concurrent or repeated runs never share state by accident.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ratewise session relies on: UTC session time (dates are
# calendar dates, timestamps are UTC), adaptive execution for runtime
# coalescing and skew handling, and last-wins map keys for feed documents.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ratewise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings ratewise expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.mapKeyDedupPolicy"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; ratewise jobs write their work tables "
                "under that shared folder")
        # A single-machine session has no shared storage to name; a fresh
        # local folder serves the same purpose for that session only.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, run-specific folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ratewise/{name}-{uuid.uuid4().hex[:12]}"
