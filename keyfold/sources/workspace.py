"""Run folders for job outputs, quarantine tables and streaming checkpoints.

Jobs write to a shared folder that every executor can reach: the folder the
cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so
a run never overwrites or removes output of another run.

When no folder is configured and Spark runs in local mode (one machine, as in
tests), a new temporary folder is taken and set on the session.  On a cluster
an unset folder is an error: a machine-local folder would not be shared.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    location = None
    try:
        location = spark.sparkContext.getCheckpointDir()
    except Exception:
        location = None
    if not location:
        location = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not location and _is_local(spark):
        location = tempfile.mkdtemp(prefix="keyfold-")
        spark.sparkContext.setCheckpointDir(location)
    if not location:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors; "
            "keyfold writes job outputs and streaming checkpoints there"
        )
    return location.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/keyfold/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
