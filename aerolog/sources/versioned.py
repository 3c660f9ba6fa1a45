"""Tables replaced as a whole, atomically for readers.

A table folder holds numbered versions under ``data/`` and a commit log under
``commits``. A writer writes a complete new version into a folder of its own
beside the old ones and, once that write has committed, appends a one-row
entry naming the version and its folder to the log. Readers take the highest
logged version, so they see the old table or the new one, never a mix, and
older versions stay readable as history. Nothing is ever deleted: a retried
write goes to a new folder, and an attempt that never reached the log is
simply not read. Version numbers come from the caller (a batch id, or one
past the current version), so a retry logs the same version again with the
same contents.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def attempt_path(root: str, version: int) -> str:
    """A new folder for one attempt at writing a version."""
    return f"{root.rstrip('/')}/data/v={version:08d}-{uuid.uuid4().hex}"


def commit_log_path(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the table whose write committed: columns ``version`` and ``path``."""
    return spark.read.schema("version BIGINT, path STRING").json(commit_log_path(root))


def version_path(spark: SparkSession, root: str, version: int) -> str:
    """The folder holding a committed version."""
    row = committed_versions(spark, root).where(F.col("version") == version).agg(F.max("path")).first()
    return row[0]


def current_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """The highest committed version number (under ``below`` if given), or None."""
    try:
        versions = committed_versions(spark, root)
        if below is not None:
            versions = versions.where(F.col("version") < below)
        row = versions.agg(F.max("version")).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if row is None else row[0]


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Writes ``df`` as the given version of the table, then logs the commit."""
    path = attempt_path(root, version)
    df.write.parquet(path)
    spark = df.sparkSession
    entry = spark.range(1).select(
        F.lit(version).cast("long").alias("version"), F.lit(path).alias("path")
    )
    entry.coalesce(1).write.mode("append").json(commit_log_path(root))
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table's current version, or None when nothing is committed yet."""
    version = current_version(spark, root)
    return None if version is None else spark.read.parquet(version_path(spark, root, version))


def replace_table(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Writes ``df`` as the table's next version and returns its number."""
    current = current_version(spark, root)
    version = 1 if current is None else current + 1
    write_version(df, root, version)
    return version
