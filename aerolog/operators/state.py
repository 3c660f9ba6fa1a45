"""Keyed state over readings and over the cell table.

The ingest job writes one row per sensor (no time in the key) and the last
arrival wins, even when its event time is older. Older writes stay in the
table as older cell versions. Current values are therefore latest-by-position
aggregations, and history is a version numbering; both are queries over the
append-only cell table rather than updates in place.

Latest-by-position uses ``max_by`` with partial aggregation, so a hot key is
reduced map-side and duplicates of a position do not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.functions.timetext import decimal_text_to_double, iso_wall_clock
from aerolog.operators.messages import wide_rows_to_cells
from aerolog.operators.ordered import chunk_busy_keys, chunk_index, row_number_by
from aerolog.schemas import DECODED_COLUMNS, METRICS, QUALIFIERS


def arrival(prefix: str = "") -> Column:
    """Arrival order (log_ts, partition, offset) as one comparable struct."""
    return F.struct(
        F.col(f"{prefix}log_ts").alias("log_ts"),
        F.col(f"{prefix}partition").alias("partition"),
        F.col(f"{prefix}offset").alias("offset"),
    )


def latest_by(df: DataFrame, keys: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: the named columns of the row greatest in ``order``."""
    other = [c for c in columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in other]), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in other])


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each sensor's current reading: the one that arrived last (greatest position).

    Event time does not decide. Sensor ids compare as exact bytes.
    """
    return latest_by(readings, ["sensor_id"], arrival(), list(DECODED_COLUMNS)).select(
        *DECODED_COLUMNS
    )


def newest_readings_by_event_time(readings: DataFrame) -> DataFrame:
    """Each sensor's reading with the newest event time; ties go to the later arrival."""
    timed = readings.where(F.col("event_time").isNotNull())
    order = F.struct(F.col("event_time"), arrival())
    return latest_by(timed, ["sensor_id"], order, list(DECODED_COLUMNS)).select(*DECODED_COLUMNS)


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One reading per (sensor_id, timestamp text): the last to arrive."""
    return latest_by(readings, ["sensor_id", "timestamp"], arrival(), list(DECODED_COLUMNS)).select(
        *DECODED_COLUMNS
    )


def stale_overwrites(readings: DataFrame) -> DataFrame:
    """Sensors whose last arrival is not their newest reading by event time."""
    per_sensor = readings.groupBy("sensor_id").agg(
        F.max_by("event_time", arrival()).alias("last_event_time"),
        F.max("event_time").alias("newest_event_time"),
    )
    stale = F.col("last_event_time").isNull() | (
        F.col("last_event_time") < F.col("newest_event_time")
    )
    return per_sensor.where(F.col("newest_event_time").isNotNull() & stale)


CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "log_ts", "partition", "offset"]


def current_cells(cells: DataFrame) -> DataFrame:
    """The table's current contents: each (row, family, qualifier)'s newest cell."""
    return latest_by(cells, CELL_KEY, arrival(), CELL_COLUMNS).select(*CELL_COLUMNS)


def merged_cells(existing: DataFrame, wide: DataFrame) -> DataFrame:
    """The distinct cells of the table and of newly written wide rows.

    Copies share their position, so both are shuffled on it, the new cells
    while six of them are one row, and copies are dropped where they meet.
    """
    fresh = wide_rows_to_cells(wide.repartition("partition", "offset"))
    stored = existing.select(*CELL_COLUMNS).repartition("partition", "offset")
    return stored.unionByName(fresh.select(*CELL_COLUMNS)).distinct()


def newest_cells(cells: DataFrame) -> DataFrame:
    """The newest cell of each (row_key, qualifier) over all families."""
    # Row keys begin alike, so sorting compares their hashes first.
    hashed = cells.withColumn("_hash", F.xxhash64("row_key", "qualifier"))
    cols = ["row_key", "qualifier", "value", "log_ts", "partition", "offset"]
    return latest_by(hashed, ["_hash", "row_key", "qualifier"], arrival(), cols).select(*cols)


def cells_as_of(cells: DataFrame, instant: str) -> DataFrame:
    """The table as it stood at ``instant``: newest cell written before it.

    The time filter reaches the Parquet scan.
    """
    before = cells.where(F.col("log_ts") < F.lit(instant).cast("timestamp"))
    cols = ["row_key", "qualifier", "value", "log_ts", "partition", "offset"]
    return latest_by(before, ["row_key", "qualifier"], arrival(), cols).select(*cols)


def row_prefix_scan(cells: DataFrame, prefix: str) -> DataFrame:
    """Current cells of every row whose key starts with ``prefix`` (exact bytes)."""
    matching = cells.where(F.col("row_key").startswith(prefix))
    cols = ["row_key", "qualifier", "value", "log_ts", "partition", "offset"]
    return latest_by(matching, ["row_key", "qualifier"], arrival(), cols).select(*cols)


def cell_history(
    cells: DataFrame, max_versions: int | None = None, chunk_us: int = 3_600_000_000, most_rows: int = 100_000
) -> DataFrame:
    """Every distinct cell with its version: 1 for the newest of its column.

    Versions are numbered per (row_key, family, qualifier) by position, newest
    first, without gaps. For columns of more than ``most_rows`` cells the
    numbering runs per hour of ``log_ts`` and adds the counts of newer hours,
    so a busy row splits over many tasks. Copies of a cell are neighbours in
    its column's order, where they are dropped. With
    ``max_versions`` only that many newest versions are kept (1 gives the
    table's current contents).
    """
    position = ["log_ts", "partition", "offset"]
    chunked = chunk_busy_keys(cells.select(*CELL_COLUMNS), CELL_KEY, chunk_index(F.col("log_ts"), chunk_us), "_chunk", most_rows)
    newest_first = Window.partitionBy(*CELL_KEY, "_chunk").orderBy(*(F.desc(c) for c in position))
    chunked = chunked.withColumn("_newer", F.lag(F.struct(*position, "value")).over(newest_first))
    chunked = chunked.where(~F.col("_newer").eqNullSafe(F.struct(*position, "value"))).drop("_newer")
    numbered = row_number_by(chunked, CELL_KEY, "_chunk", position, "version")
    if max_versions is not None:
        numbered = numbered.where(F.col("version") <= max_versions)
    return numbered.select(*CELL_COLUMNS, "version")


def point_lookup(cells: DataFrame, row_key: str) -> DataFrame:
    """Full history of one row key, newest first per qualifier.

    The key filter reaches the Parquet scan as an equality predicate.
    """
    one = cells.where(F.col("row_key") == F.lit(row_key))
    history = cell_history(one)
    return history.select("qualifier", "value", "log_ts", "partition", "offset", "version")


def compact_cell_versions(cells: DataFrame, max_versions: int = 3) -> DataFrame:
    """The cells that a keep-newest-``max_versions`` policy retains.

    The version filter over ``row_number`` lets Spark keep at most
    ``max_versions`` rows per column in each task before the shuffle.
    """
    distinct = cells.select(*CELL_COLUMNS).distinct()
    w = Window.partitionBy(*CELL_KEY).orderBy(
        F.col("log_ts").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    return (
        distinct.withColumn("_v", F.row_number().over(w))
        .where(F.col("_v") <= max_versions)
        .select(*CELL_COLUMNS)
    )


def _pivot_writes(cells: DataFrame) -> DataFrame:
    """One row per write (row_key, partition, offset) with each qualifier's text."""
    values = [
        F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in QUALIFIERS
    ]
    # Sorting compares the first key first: offsets differ soon, row keys begin alike.
    return cells.groupBy("offset", "partition", "row_key").agg(
        F.max("log_ts").alias("log_ts"), *values
    )


def cells_to_readings(cells: DataFrame) -> DataFrame:
    """Typed readings from the stored text, one per write.

    Metric text that is a plain decimal or exponent number becomes its
    DOUBLE; anything else (``None``, ``True``, ``nan``, ``[1, 2]``) is null.
    Repeated rows do not change the pivot, so no separate de-duplication.
    """
    writes = _pivot_writes(cells)
    return writes.select(
        F.col("row_key").alias("sensor_id"),
        "timestamp",
        *[decimal_text_to_double(F.col(m)).alias(m) for m in METRICS],
        iso_wall_clock(F.col("timestamp")).alias("event_time"),
        "log_ts",
        "partition",
        "offset",
    )


def sensor_history_wide(cells: DataFrame, chunk_us: int = 3_600_000_000) -> DataFrame:
    """Every write as one wide text row with its version, 1 the row key's newest."""
    writes = _pivot_writes(cells).withColumn("_chunk", chunk_index(F.col("log_ts"), chunk_us))
    numbered = row_number_by(
        writes, ["row_key"], "_chunk", ["log_ts", "partition", "offset"], "version"
    )
    return numbered.select(
        "row_key", "partition", "offset", "log_ts", "version", *QUALIFIERS
    )


def cell_write_audit(cells: DataFrame) -> DataFrame:
    """Writes that do not hold exactly one cell for each of the six qualifiers."""
    known = F.col("qualifier").isin(*QUALIFIERS)
    per_write = cells.groupBy("row_key", "partition", "offset").agg(
        F.count(F.lit(1)).alias("cell_rows"),
        F.size(F.collect_set(F.when(known, F.col("qualifier")))).cast("int").alias("qualifiers"),
        F.size(F.collect_set(F.when(~known, F.col("qualifier")))).cast("int").alias("other_qualifiers"),
    )
    fine = (
        (F.col("cell_rows") == len(QUALIFIERS))
        & (F.col("qualifiers") == len(QUALIFIERS))
        & (F.col("other_qualifiers") == 0)
    )
    return per_write.where(~fine)
