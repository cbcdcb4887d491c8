"""Session settings and the shared working folder.

Stored tables, lineage cuts and stream checkpoints all live under the shared
folder the cluster names in ``spark.checkpoint.dir``. The library only reads
that setting; callers (and tests) set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins at runtime (broadcast
# when a side turns out small, split skewed partitions); the session time
# zone is pinned because the inputs carry zone-less date and time text.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # a recorded answer whose object repeats a key is still valid JSON
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs expect; returns the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``.

    Raises if the session names none: a machine-local fallback would break on
    a cluster, where executors cannot see the driver's disk.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir() or folder
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_folder(spark)}/touchpoints/{purpose}-{uuid.uuid4().hex[:12]}"
