"""Daily statistics per device, kept up to date from one day of arrivals at a time.

Each run stores partial results of its own arrivals: counts, sums and extremes per device
and reading day. They add up, so a late reading only adds a row for its day, and history is
never read again. A run replaces what it stored before, so running it twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.payload import utc_date
from quayside.operators.readings import readings, sensor_rows

MEASURES = {"temp": "temperature", "hum": "humidity"}


def add_arrivals(messages: DataFrame, arrival_day: dt.date, path: str) -> None:
    """Store the partial results of the messages that reached the broker on ``arrival_day`` (UTC)."""
    start = dt.datetime.combine(arrival_day, dt.time(), dt.timezone.utc)
    arrived = messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1))))
    rows = readings(sensor_rows(arrived.withColumn("broker_time", F.col("timestamp")), "broker_time"))
    partial = rows.groupBy("device_id", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[f(c).alias(f"{short}_{name}") for short, c in MEASURES.items() for name, f in (("n", F.count), ("sum", F.sum), ("min", F.min), ("max", F.max))],
        F.max("broker_time").alias("last_arrival"),
    )
    stored = partial.withColumn("arrival_day", F.lit(arrival_day)).coalesce(1)  # one row per device and day
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(path)


def device_days(spark: SparkSession, path: str) -> DataFrame:
    """One row per device and UTC day over everything stored so far."""
    measures = [
        column
        for m in MEASURES
        for column in (
            F.min(f"{m}_min").alias(f"{m}_min"),
            F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(f"{m}_avg"),
            F.max(f"{m}_max").alias(f"{m}_max"),
        )
    ]
    return spark.read.parquet(path).groupBy("device_id", "day").agg(
        F.sum("readings").alias("readings"),
        F.sum(F.when(F.col("arrival_day") > F.col("day"), F.col("readings")).otherwise(F.lit(0))).alias("late"),
        *measures,
        F.max("last_arrival").alias("last_arrival"),
    )


def roll_up_all(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Take in every day of arrivals, oldest first, and return the daily statistics."""
    days = messages.select(utc_date(F.col("timestamp")).alias("day")).distinct().orderBy("day")
    for (day,) in days.collect():
        add_arrivals(messages, day, path)
    return device_days(spark, path)
