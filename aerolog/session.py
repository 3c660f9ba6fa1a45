"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings the jobs' results depend on. Times are UTC instants; JSON keys may
# repeat in messages (the last one wins), which variant parsing must allow.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Execution settings a new session starts with: adaptive execution re-plans
# joins from measured sizes, coalesces small shuffle partitions and splits
# skewed ones. A cluster's own settings take precedence on an existing session.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpoints written by the jobs are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "aerolog",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**DEFAULT_CONF, **REQUIRED_CONF}
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the settings the jobs' results depend on, on an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int | None:
    """The cluster's default parallelism, or None on a session without a SparkContext (Spark Connect)."""
    try:
        return spark.sparkContext.defaultParallelism
    except PySparkNotImplementedError:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage cuts go below it. On a cluster it
    must be a shared file system; the session that launched the job names it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and parallelism(spark) is not None:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
