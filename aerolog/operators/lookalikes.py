"""Sensors that resemble each other: ids one typing error apart, and series that move together."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.operators.timeseries import event_day, finite

# Tasks get this module's functions with their code, so workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def confusable_ids(readings: DataFrame) -> DataFrame:
    """Pairs of sensor ids that inserting, deleting or replacing one character turns into each other.

    Each id is listed under itself and under what is left of it without one
    character. Ids that leave the same text without the same character differ
    in that one; an id that is another's rest lacks one. So only confusable
    ids ever meet. Rests are compared by hash and the pairs checked.
    """
    days = F.array_sort(F.collect_set(F.to_date("log_ts")))
    ids = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("messages"), days.alias("days"))
    ids = ids.checkpoint(eager=True)  # one row per sensor, read by each side below
    places = F.transform(
        F.sequence(F.lit(1), F.length("sensor_id")),
        lambda i: F.struct(
            i.alias("place"), F.xxhash64(F.concat(F.substring("sensor_id", F.lit(1), i - 1), F.substring("sensor_id", i + 1, F.length("sensor_id")))).alias("rest")
        ),
    )
    rests = ids.select("sensor_id", F.inline(places))
    whole = ids.select(F.col("sensor_id").alias("other"), F.xxhash64("sensor_id").alias("rest"))
    replaced = rests.join(rests.withColumnRenamed("sensor_id", "other"), ["place", "rest"]).where("sensor_id < other")
    missing = rests.join(whole, "rest").where("sensor_id != other")
    pairs = replaced.select("sensor_id", "other").unionByName(missing.select("sensor_id", "other"))
    pairs = pairs.where(F.levenshtein("sensor_id", "other", 1) == 1)
    pairs = pairs.select(F.least("sensor_id", "other").alias("a"), F.greatest("sensor_id", "other").alias("b")).distinct()

    def side(name: str) -> DataFrame:
        return ids.select(F.col("sensor_id").alias(name), F.struct("messages", F.col("sensor_id").alias("id"), "days").alias(f"{name}_info"))

    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    rare, common = F.least("a_info", "b_info"), F.greatest("a_info", "b_info")
    pairs = pairs.select(rare.alias("rare"), common.alias("common"))
    shared = F.size(F.array_intersect("rare.days", "common.days")).cast("long")
    return pairs.select(
        F.col("rare.id").alias("rare_id"),
        F.col("common.id").alias("common_id"),
        F.col("rare.messages").alias("rare_messages"),
        F.col("common.messages").alias("common_messages"),
        shared.alias("shared_days"),
    )


# Orders in which the sensors are laid side by side, and sensors compared with
# each other in one place of an order.
ORDERS, BLOCK = 32, 512


def companions(readings: DataFrame, min_days: int = 14, orders: int = ORDERS, block: int = BLOCK) -> DataFrame:
    """For each sensor the one found whose daily PM2.5 rises and falls most alike.

    Sensors are put in order by which side of random planes their series lie
    on, so similar series come to stand near each other, and each is compared
    with those of its block. Many orders with other planes find what one misses.
    The work grows with the sensors, not with their pairs; up to ``block``
    sensors are all compared.
    """
    timed = readings.where("event_time IS NOT NULL")
    daily = timed.groupBy("sensor_id", event_day().alias("day")).agg(F.avg(finite("pm25")).alias("mean")).where("mean IS NOT NULL")
    days = F.array_sort(F.collect_list(F.struct(F.unix_date("day").alias("day"), "mean")))
    series = daily.groupBy("sensor_id").agg(days.alias("days"), F.min("mean").alias("lo"), F.max("mean").alias("hi"))
    series = series.where((F.size("days") >= min_days) & (F.col("lo") < F.col("hi"))).select("sensor_id", "days")
    series = series.checkpoint(eager=True)  # one row per sensor
    sensors, first, last = series.agg(F.count(F.lit(1)), F.min(F.col("days")[0]["day"]), F.max(F.element_at("days", -1)["day"])).first()
    if not sensors:
        return series.select("sensor_id", F.col("sensor_id").alias("companion"), F.lit(0.0).alias("similarity"), F.lit(0).alias("shared_days"))
    width, orders = last - first + 1, orders if sensors > block else 1

    def dense(days) -> tuple[np.ndarray, np.ndarray]:
        """The series of all dates, of length 1, and which dates have a mean."""
        values, known = np.zeros((len(days), width)), np.zeros((len(days), width))
        for row, entries in enumerate(days):
            at = np.array([entry["day"] for entry in entries]) - first
            means = np.array([entry["mean"] for entry in entries])
            values[row, at], known[row, at] = means - means.mean(), 1
        return values / np.linalg.norm(values, axis=1, keepdims=True), known

    def lay_out(batches):
        planes = np.random.default_rng(1).normal(size=(width, orders * 32))
        weights = 2.0 ** np.arange(31, -1, -1)
        for batch in batches:
            values, _ = dense(batch["days"])
            sides = ((values @ planes) > 0).reshape(len(batch), orders, 32) @ weights
            yield pd.DataFrame({"sensor_id": batch["sensor_id"], "side": list(sides.astype(np.int64))})

    sides = series.select("sensor_id", "days").mapInPandas(lay_out, "sensor_id string, side array<long>")
    placed = sides.join(series, "sensor_id").select("sensor_id", "days", F.posexplode("side").alias("order", "side"))
    tasks = 1 + sensors * orders // (8 * block)
    placed = placed.repartitionByRange(tasks, "order", "side", "sensor_id").sortWithinPartitions("order", "side", "sensor_id")

    def compare(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            rows = pd.concat(waiting, ignore_index=True)
            whole = len(rows) // block * block
            for low in range(0, max(whole - block, 0), block):  # the last block may grow
                yield nearest(rows[low : low + block])
            waiting = [rows[max(whole - block, 0) :]]
        rows = pd.concat(waiting, ignore_index=True) if waiting else []
        if len(rows) > 1:
            yield nearest(rows)

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        values, known = dense(rows["days"])
        alike = values @ values.T
        ids = rows["sensor_id"].to_numpy()
        alike[ids[:, None] == ids[None, :]] = -2  # a sensor may stand in a block once for each order
        best = alike.argmax(axis=1)
        every = np.arange(len(rows))
        shared = (known * known[best]).sum(axis=1).astype(np.int32)
        found = pd.DataFrame({"sensor_id": ids, "companion": ids[best], "similarity": alike[every, best], "shared_days": shared})
        return found[found["similarity"] > -2]

    found = placed.select("sensor_id", "days").mapInPandas(compare, "sensor_id string, companion string, similarity double, shared_days int")
    best = F.max(F.struct("similarity", "companion", "shared_days")).alias("best")
    return found.groupBy("sensor_id").agg(best).select("sensor_id", "best.companion", "best.similarity", "best.shared_days")
