"""Models over decoded readings: sensor profile clusters and next-hour forecasts.

Both work on aggregates, never on one sensor's raw history in one task:
profiles are per (sensor, hour of day) means, and the forecast's training
pairs come from equi-joins of per (sensor, hour) means on shifted hours.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.operators.stats import two_predictor_fit
from aerolog.operators.timeseries import event_hour, finite
from aerolog.session import fresh_folder

PROFILE_METRICS = ("pm25", "co2", "nox")


def daily_profiles(readings: DataFrame) -> DataFrame:
    """One row per sensor: mean of each pollutant in each hour of the day (72 columns).

    Hours without readings take the sensor's overall mean of that pollutant.
    """
    timed = readings.where(F.col("event_time").isNotNull()).select(
        "sensor_id", F.hour("event_time").alias("hod"), *[finite(m).alias(m) for m in PROFILE_METRICS]
    )
    by_hour = timed.groupBy("sensor_id", "hod").agg(*[F.avg(m).alias(m) for m in PROFILE_METRICS])
    wide = by_hour.groupBy("sensor_id").pivot("hod", list(range(24))).agg(
        *[F.first(m).alias(m) for m in PROFILE_METRICS]
    )
    overall = timed.groupBy("sensor_id").agg(*[F.avg(m).alias(f"_all_{m}") for m in PROFILE_METRICS])
    joined = wide.join(overall, "sensor_id")
    cols = []
    for h in range(24):
        for m in PROFILE_METRICS:
            cols.append(F.coalesce(F.col(f"{h}_{m}"), F.col(f"_all_{m}")).alias(f"{m}_h{h:02d}"))
    return joined.select("sensor_id", *cols).na.drop()


def sensor_profile_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Groups of sensors with similar daily pollutant profiles (k-means on standardized profiles).

    Columns: sensor_id, cluster, distance (to the cluster centre, in
    standardized units) and the sensor's mean PM2.5, CO2 and NOx.
    """
    # Written once: scaling and every step of the clustering read the profiles, not the topic.
    folder = fresh_folder(readings.sparkSession, "profiles")
    daily_profiles(readings).write.parquet(folder)
    profiles = readings.sparkSession.read.parquet(folder)
    features = [c for c in profiles.columns if c != "sensor_id"]
    assembled = VectorAssembler(inputCols=features, outputCol="_raw").transform(profiles)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(assembled).transform(
        assembled
    )
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    centres = model.clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    x = vector_to_array(F.col("_x"))
    assigned = model.transform(scaled)
    centre = F.element_at(centre_col, F.col("cluster") + 1)
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(x, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    means = [
        F.aggregate(
            F.array(*[F.col(f"{m}_h{h:02d}") for h in range(24)]), F.lit(0.0), lambda acc, v: acc + v
        ) / 24
        for m in PROFILE_METRICS
    ]
    return assigned.select(
        "sensor_id",
        F.col("cluster").cast("int").alias("cluster"),
        distance.alias("distance"),
        *[mean.alias(f"profile_{m}") for mean, m in zip(means, PROFILE_METRICS)],
    )


def hourly_pm25(readings: DataFrame) -> DataFrame:
    """Per (sensor, event hour): mean PM2.5 over its non-null, non-NaN values."""
    valid = readings.where(F.col("event_time").isNotNull()).select(
        "sensor_id", event_hour().alias("hour"), finite("pm25").alias("pm25")
    ).where(F.col("pm25").isNotNull())
    return valid.groupBy("sensor_id", "hour").agg(F.avg("pm25").alias("y"))


def _shifted(hourly: DataFrame, hours: int, name: str) -> DataFrame:
    """The hourly means re-keyed ``hours`` later, as column ``name``."""
    shift = F.expr(f"INTERVAL {hours} HOURS")
    return hourly.select("sensor_id", (F.col("hour") + shift).alias("hour"), F.col("y").alias(name))


def pm25_next_hour_forecast(readings: DataFrame) -> DataFrame:
    """Each sensor's forecast mean PM2.5 for the hour after its last hour with data.

    Model, fitted by least squares over the whole fleet:
    y(h+1) = b0 + b1 * y(h) + b2 * y(h-23), the previous hour and the same
    hour a day earlier. Training pairs and forecast inputs come from equi-joins
    on shifted hours. A sensor without a reading a day before its last hour
    uses its own mean PM2.5 for that term.
    """
    hourly = hourly_pm25(readings)
    training = (
        hourly.withColumnRenamed("y", "target")
        .join(_shifted(hourly, 1, "last"), ["sensor_id", "hour"])
        .join(_shifted(hourly, 24, "seasonal"), ["sensor_id", "hour"])
    )
    fit = two_predictor_fit(training.select("target", "last", "seasonal"), "target", "last", "seasonal")
    latest = hourly.groupBy("sensor_id").agg(
        F.max_by("y", "hour").alias("last"), F.max("hour").alias("last_hour"), F.avg("y").alias("_mean")
    )
    day_before = hourly.select(
        "sensor_id", (F.col("hour") + F.expr("INTERVAL 23 HOURS")).alias("last_hour"), F.col("y").alias("_seasonal")
    )
    inputs = latest.join(day_before, ["sensor_id", "last_hour"], "left")
    coef = fit.select("b0", "b1", "b2", F.col("n").alias("training_pairs"))
    forecast = F.col("b0") + F.col("b1") * F.col("last") + F.col("b2") * F.coalesce("_seasonal", "_mean")
    # One fitted row, joined to every sensor: a broadcast of a single row.
    return inputs.crossJoin(F.broadcast(coef)).select(
        "sensor_id",
        "last_hour",
        (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        F.col("last").alias("last_pm25"),
        F.coalesce(forecast, F.col("last")).alias("forecast_pm25"),
        "training_pairs",
    )
