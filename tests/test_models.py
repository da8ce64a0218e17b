"""Models are checked by held-out accuracy and by properties a brute force can verify."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from quayside.jobs import orders as order_jobs
from quayside.jobs import sensors as sensor_jobs
from quayside.operators import models


def test_customer_clusters_cover_every_customer(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    clusters = order_jobs.customer_value_clusters(spark, d).collect()
    customers = order_jobs.customer_order_summary(spark, d).count()
    assert len(clusters) == customers
    assert {r.cluster for r in clusters} <= set(range(4))
    assert len({r.cluster for r in clusters}) >= 2


def test_customer_clusters_separate_spend(spark, data_root):
    clusters = order_jobs.customer_value_clusters(spark, os.path.join(data_root, "sf0.01")).collect()
    by_cluster = {}
    for r in clusters:
        by_cluster.setdefault(r.cluster, []).append(float(r.monetary))
    means = sorted(sum(v) / len(v) for v in by_cluster.values())
    assert means[-1] > 2 * means[0]


def _series(rows):
    return {r.orderdate: float(r.revenue) for r in rows}


def test_revenue_forecast_beats_the_overall_mean_on_held_out_weeks(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    lines = order_jobs._header_lines(spark, d)
    cutoff = dt.date(2024, 12, 3)
    train = lines.where(F.col("orderdate") <= F.lit(cutoff))
    actual = _series(models.daily_revenue_series(lines).where(F.col("orderdate") > F.lit(cutoff)).collect())
    forecast = {r.orderdate: r.revenue_forecast for r in models.daily_revenue_forecast(train, horizon_days=28).collect()}
    history = [float(r.revenue) for r in models.daily_revenue_series(train).collect()]
    naive = sum(history) / len(history)
    days = [day for day in forecast if day in actual]
    assert len(days) == 28
    model_error = sum(abs(forecast[day] - actual[day]) for day in days)
    naive_error = sum(abs(naive - actual[day]) for day in days)
    assert model_error < naive_error


def test_temperature_forecast_beats_the_device_mean_on_the_held_out_day(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    r = sensor_jobs.readings(spark, d)
    cutoff = dt.datetime(2024, 12, 30, tzinfo=dt.timezone.utc)
    train = r.where(F.col("timestamp") < F.lit(cutoff))
    test = r.where(F.col("timestamp") >= F.lit(cutoff))
    actual = {(x.device_id, x.hour_start): x.temp_mean for x in models.device_hourly_temperature(test).collect()}
    means = {x.device_id: x.m for x in train.groupBy("device_id").agg(F.avg("temperature").alias("m")).collect()}
    forecast = {(x.device_id, x.hour_start): x.temp_forecast for x in models.device_temperature_forecast(train).collect()}
    keys = [k for k in forecast if k in actual and forecast[k] is not None and means.get(k[0]) is not None]
    assert len(keys) > 100
    model_error = sum(abs(forecast[k] - actual[k]) for k in keys)
    mean_error = sum(abs(means[k[0]] - actual[k]) for k in keys)
    assert model_error < mean_error


def test_anomaly_scores_flag_injected_spikes(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    rows, spikes = [], set()
    # Made-up readings: a steady daily cycle with noise, and a few injected spikes at the end.
    for i in range(14 * 24 * 6):
        t = start + dt.timedelta(minutes=10 * i)
        temp = 22 + 3 * math.sin(2 * math.pi * t.hour / 24) + rng.gauss(0, 0.3)
        if i > 13 * 24 * 6 and i % 37 == 0:
            temp += 25
            spikes.add(t)
        rows.append(("dev", t, temp, 50 + rng.gauss(0, 1)))
    readings = spark.createDataFrame(rows, "device_id string, timestamp timestamp, temperature double, humidity double")
    scored = models.device_anomaly_model(readings, score_days=1).collect()
    flagged = {r.timestamp.replace(tzinfo=dt.timezone.utc) for r in scored if r.is_anomaly}
    assert spikes and spikes <= flagged
    assert len(flagged - spikes) <= 0.02 * len(scored)


def test_device_clusters_assign_each_device_once(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    clusters = sensor_jobs.device_behaviour_clusters(spark, d).collect()
    devices = sensor_jobs.device_reporting_health(spark, d).count()
    assert len(clusters) == devices == len({r.device_id for r in clusters})
