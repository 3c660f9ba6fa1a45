"""Batch reads of the landed tables by folder.

Each table is Parquet at ``<root>/<name>.parquet``. Reads name only the
columns the schema declares, so projections and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.schemas import CELL_SCHEMA, GROUP_OFFSETS_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA
from aerolog.session import parallelism


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """The scan, redistributed round-robin when it has fewer splits than there are cores.

    Parquet splits by row group, so a table landed as a few large row groups
    would leave most cores idle during the JSON parse. A scan of many files
    already has enough splits and is returned unchanged.
    """
    cores = parallelism(df.sparkSession)
    if cores is not None and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic as landed: topic, partition, offset, log_ts, value."""
    return spread(read_table(spark, root, "messages").select(*MESSAGE_SCHEMA.fieldNames()))


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cell table export: row_key, family, qualifier, value and the write's position."""
    return spread(read_table(spark, root, "cells").select(*CELL_SCHEMA.fieldNames()))


def lay_out_cells(cells: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Writes the cells as catalog table ``table`` at ``path``, all versions of a cell in one bucket and in order.

    Queries by row key and qualifier then need no shuffle. A busy row key is
    spread over as many buckets as it has qualifiers.
    """
    key = ["row_key", "qualifier"]
    laid_out = cells.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy("row_key", "qualifier", "log_ts")
    laid_out.option("path", path).saveAsTable(table)
    return cells.sparkSession.table(table)


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """The typed backfill from the legacy gateway."""
    return read_table(spark, root, "readings").select(*READING_SCHEMA.fieldNames())


def read_group_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The consumer groups' commit log."""
    return read_table(spark, root, "group_offsets").select(*GROUP_OFFSETS_SCHEMA.fieldNames())
