"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so a
lost executor never loses a written table. Local temporary folders are never
used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every adlens job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings adlens jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``; fails when the cluster names none,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; adlens needs a shared folder for "
            "checkpoints and written tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/Dataset checkpoints at the shared folder if not done yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(spark) + "/adlens-checkpoints")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared folder for one written table."""
    return f"{work_root(spark)}/adlens/{label}-{uuid.uuid4().hex}"
