"""Where jobs keep what they write.

Jobs write result tables, quarantine tables, stream checkpoints and staged
hand-offs under one shared folder.  It is the folder the cluster names in
``spark.checkpoint.dir``; callers may pass another one explicitly.  Every run
writes into a fresh sub-folder, so a job never removes or overwrites earlier
output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

SUBFOLDER = "logloom"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def run_id() -> str:
    """A sortable identifier unique to one run of one job."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, *parts: str, root: str | None = None) -> str:
    """A folder for one job's output under the shared folder (not created here)."""
    base = (root or f"{shared_dir(spark)}/{SUBFOLDER}").rstrip("/")
    return "/".join([base, *parts])
