"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL options every job sets on the session it is given. Time text is always UTC,
# adaptive execution re-plans joins and aggregations from measured sizes (it only
# broadcasts a side whose materialized size is below its threshold), and skewed
# join partitions are split at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_job_settings(spark: SparkSession) -> None:
    for name, value in JOB_SETTINGS.items():
        spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """Folder visible to every executor, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage (HDFS, object store). Only a
    local-mode session without the setting gets a fresh folder of its own. The folder
    is also registered for ``DataFrame.checkpoint()`` when the context has none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="keyflow-")
    if not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() writes below the context's folder; use the shared one.
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/keyflow/{job}/{uuid.uuid4().hex}"
