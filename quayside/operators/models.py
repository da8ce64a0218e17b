"""Learned and statistical models: customer and device clusters, forecasts, anomaly scores.

Everything is fitted with distributed aggregates or Spark ML estimators. Inputs
are first reduced to one row per customer, per device, per device-hour or per
day, so model fitting works on compact feature tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from quayside.functions.payload import utc_hour_start
from quayside.session import materialize

HOURS = list(range(24))


def _kmeans(features: DataFrame, inputs: list[str], k: int, seed: int) -> DataFrame:
    """Standardize ``inputs`` and assign each row a k-means cluster (column ``cluster``).

    The feature table is saved once first: scaling, k-means initialisation and
    every k-means iteration read it again.
    """
    features = materialize(features)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).drop("_raw", "_features")


def customer_value_clusters(header_lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of customers on recency, frequency and spend.

    Features: days since the customer's last order (relative to the day after the
    latest order), log of distinct orders, log of revenue; standardized so that
    each weighs alike. Cluster numbers are arbitrary labels.
    """
    per_customer = header_lines.where(F.col("customername").isNotNull()).groupBy("customername").agg(
        F.max("orderdate").alias("_last"),
        F.countDistinct("orderid").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
    )
    as_of = header_lines.agg(F.date_add(F.max("orderdate"), 1).alias("_d")).scalar()
    features = (
        per_customer.withColumn("_as_of", as_of)
        .withColumn("recency_days", F.datediff("_as_of", "_last"))
        .withColumn("_r", F.col("recency_days").cast("double"))
        .withColumn("_f", F.log1p(F.col("frequency").cast("double")))
        .withColumn("_m", F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))))
    )
    clustered = _kmeans(features, ["_r", "_f", "_m"], k, seed)
    return clustered.select("customername", "recency_days", "frequency", "monetary", F.col("cluster").cast("int"))


def daily_revenue_series(header_lines: DataFrame) -> DataFrame:
    """Revenue per order date, with 0 for days inside the history that had no orders."""
    daily = header_lines.groupBy("orderdate").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
    span = daily.agg(F.min("orderdate").alias("_first"), F.max("orderdate").alias("_last"))
    days = span.select(F.explode(F.sequence("_first", "_last")).alias("orderdate"))
    return days.join(daily, "orderdate", "left").select("orderdate", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _fading(age, half_life: float):
    """Weight of an observation by its age: halved every ``half_life``, and never quite zero."""
    return F.greatest(F.pow(F.lit(0.5), age.cast("double") / F.lit(float(half_life))), F.lit(1e-200))


def daily_revenue_forecast(header_lines: DataFrame, horizon_days: int = 28, half_life_days: float = 120) -> DataFrame:
    """Forecast daily revenue for ``horizon_days`` after the last order date.

    Model: a linear trend fitted by weighted least squares over the whole history,
    multiplied by a day-of-week factor (weighted mean ratio of actual to trend on that
    weekday). A day's weight halves every ``half_life_days``, so old days fade instead
    of being cut off. The daily series (one row per day) is saved once; the fit is one
    aggregate row.
    """
    series = materialize(daily_revenue_series(header_lines))
    last_day = series.agg(F.max("orderdate").alias("_l")).first()["_l"]
    history = series.withColumn("t", F.datediff("orderdate", F.lit(last_day)).cast("double")).withColumn(
        "w", _fading(-F.col("t"), half_life_days)
    )
    w, t, y = F.col("w"), F.col("t"), F.col("revenue")
    sums = history.agg(
        F.sum(w).alias("w"), F.sum(w * t).alias("t"), F.sum(w * y).alias("y"),
        F.sum(w * t * t).alias("tt"), F.sum(w * t * y).alias("ty"),
    ).first()
    total = sums["w"] or 1.0
    mean_t, mean_y = (sums["t"] or 0.0) / total, (sums["y"] or 0.0) / total
    spread = (sums["tt"] or 0.0) / total - mean_t**2
    slope = ((sums["ty"] or 0.0) / total - mean_t * mean_y) / spread if spread > 0 else 0.0
    trend = F.lit(mean_y - slope * mean_t) + F.lit(slope) * F.col("t")
    factors = (
        history.withColumn("trend", trend)
        .where(F.col("trend") > 0)
        .groupBy(F.weekday("orderdate").alias("_wd"))
        .agg((F.sum(w * y / F.col("trend")) / F.sum(w)).alias("weekday_factor"))
    )
    future = (
        series.sparkSession.range(1, horizon_days + 1)
        .select(F.date_add(F.lit(last_day), F.col("id").cast("int")).alias("orderdate"), F.col("id").cast("double").alias("t"))
        .withColumn("trend", F.greatest(trend, F.lit(0.0)))
        .withColumn("_wd", F.weekday("orderdate"))
    )
    # Seven weekday rows at most.
    forecast = future.join(F.broadcast(factors), "_wd", "left").withColumn(
        "weekday_factor", F.coalesce("weekday_factor", F.lit(1.0))
    )
    return forecast.select(
        "orderdate",
        (F.col("trend") * F.col("weekday_factor")).alias("revenue_forecast"),
        "trend",
        "weekday_factor",
    )


def _hour_of_day(ts: str = "timestamp"):
    return (F.floor(F.unix_seconds(ts) / 3600) % 24).cast("int")


MEASURES = ("temperature", "humidity")
QUARTILES = (0.25, 0.5, 0.75)
# The quartiles of a normal distribution lie this many standard deviations apart.
NORMAL_QUARTILE_SPAN = 1.349


def _centre_and_spread(sketch: str, count: str, prefix: str) -> list:
    """Median and a robust standard deviation (from the quartiles) of a quantile sketch."""
    quartiles = F.when(
        F.col(count) > 0, F.kll_sketch_get_quantile_double(F.col(sketch), F.array(*[F.lit(q) for q in QUARTILES]))
    )
    return [
        quartiles[1].alias(f"{prefix}_centre"),
        ((quartiles[2] - quartiles[0]) / F.lit(NORMAL_QUARTILE_SPAN)).alias(f"{prefix}_spread"),
    ]


def fit_reading_baselines(readings: DataFrame, prior_readings: float = 30, sketch_size: int = 400) -> DataFrame:
    """Robust centre and spread of both measures per device and UTC hour of the day.

    Readings are read once, into a quantile sketch of fixed size per device, hour and
    measure; the sketches of a device's hours merge into the device's own. An hour's
    baseline is the weighted mean of the hour's figures and the device's: with ``n``
    readings the hour weighs ``n / (n + prior_readings)``, so a sparse hour leans on
    the device and a full one on itself. Every device seen gets all 24 hours. A
    measure that a device never sent has a NULL baseline.
    """
    hours = readings.groupBy("device_id", _hour_of_day().alias("hour")).agg(
        *[F.count(m).alias(f"_n_{m}") for m in MEASURES],
        *[F.kll_sketch_agg_double(m, F.lit(sketch_size)).alias(f"_s_{m}") for m in MEASURES],
    )
    devices = hours.groupBy("device_id").agg(
        *[F.sum(f"_n_{m}").alias(f"_n_{m}") for m in MEASURES],
        *[F.kll_merge_agg_double(f"_s_{m}", F.lit(sketch_size)).alias(f"_s_{m}") for m in MEASURES],
    )
    by_hour = hours.select(
        "device_id", "hour", *[f"_n_{m}" for m in MEASURES],
        *[c for m in MEASURES for c in _centre_and_spread(f"_s_{m}", f"_n_{m}", f"_h_{m}")],
    )
    by_device = devices.select(
        "device_id", *[c for m in MEASURES for c in _centre_and_spread(f"_s_{m}", f"_n_{m}", f"_d_{m}")],
        F.explode(F.array(*[F.lit(h) for h in HOURS])).alias("hour"),
    )

    def blended(measure: str, figure: str):
        n = F.coalesce(F.col(f"_n_{measure}"), F.lit(0)).cast("double")
        weight = n / (n + F.lit(float(prior_readings)))
        device = F.col(f"_d_{measure}_{figure}")
        hour = F.coalesce(F.col(f"_h_{measure}_{figure}"), device)
        return (weight * hour + (1 - weight) * device).alias(f"{measure}_{figure}")

    return by_device.join(by_hour, ["device_id", "hour"], "left").select(
        "device_id", "hour", *[blended(m, f) for m in MEASURES for f in ("centre", "spread")]
    )


def score_readings(
    readings: DataFrame, baselines: DataFrame, threshold: float = 4.0, spread_floor: float = 0.075
) -> DataFrame:
    """Robust z-scores of each reading against its device's baseline for that hour of the day.

    ``score = |x - centre| / max(spread, spread_floor)`` per measure; the anomaly score
    is the larger of the two, and ``is_anomaly`` marks scores above ``threshold``.
    Readings of devices without a baseline get NULL scores.
    """
    joined = readings.withColumn("hour", _hour_of_day()).join(baselines, ["device_id", "hour"], "left")

    def z(measure: str):
        spread = F.greatest(F.col(f"{measure}_spread"), F.lit(spread_floor))
        return F.abs(F.col(measure) - F.col(f"{measure}_centre")) / spread

    scored = joined.withColumn("temp_score", z("temperature")).withColumn("hum_score", z("humidity"))
    score = F.greatest("temp_score", "hum_score")
    return scored.select(
        "device_id", "timestamp", "temperature", "humidity", "temp_score", "hum_score",
        score.alias("anomaly_score"), F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )


def device_anomaly_model(readings: DataFrame, score_days: int = 7, threshold: float = 4.0) -> DataFrame:
    """Fit baselines on all but the last ``score_days`` days and score the readings of those days."""
    newest_s = readings.agg(F.max(F.unix_seconds("timestamp")).alias("_s")).first()["_s"]
    cutoff = F.timestamp_seconds(F.lit(newest_s).cast("bigint") - score_days * 86400)
    history = readings.where(F.col("timestamp") < cutoff)
    recent = readings.where(F.col("timestamp") >= cutoff)
    return score_readings(recent, fit_reading_baselines(history), threshold)


def device_daily_profiles(readings: DataFrame) -> DataFrame:
    """Per device: mean temperature and humidity in each UTC hour of the day (48 features).

    Hours without readings take the device's overall mean.
    """
    tagged = readings.withColumn("hour", _hour_of_day())
    hourly = tagged.groupBy("device_id").pivot("hour", HOURS).agg(
        F.avg("temperature").alias("t"), F.avg("humidity").alias("h")
    )
    overall = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("temp_mean"), F.avg("humidity").alias("hum_mean")
    )
    joined = hourly.join(overall, "device_id")
    filled = [F.coalesce(F.col(f"{h}_t"), F.col("temp_mean"), F.lit(0.0)).alias(f"t{h}") for h in HOURS]
    filled += [F.coalesce(F.col(f"{h}_h"), F.col("hum_mean"), F.lit(0.0)).alias(f"h{h}") for h in HOURS]
    return joined.select("device_id", "readings", "temp_mean", "hum_mean", *filled)


def device_behaviour_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of devices on their standardized daily temperature and humidity profiles."""
    profiles = device_daily_profiles(readings)
    inputs = [f"t{h}" for h in HOURS] + [f"h{h}" for h in HOURS]
    clustered = _kmeans(profiles, inputs, k, seed)
    return clustered.select("device_id", F.col("cluster").cast("int"), "readings", "temp_mean", "hum_mean")


def device_hourly_temperature(readings: DataFrame) -> DataFrame:
    """Mean temperature per device and UTC hour."""
    return readings.where(F.col("temperature").isNotNull()).groupBy(
        "device_id", utc_hour_start(F.col("timestamp")).alias("hour_start")
    ).agg(F.avg("temperature").alias("temp_mean"))


def device_temperature_forecast(
    readings: DataFrame, horizon_hours: int = 24, cycle_half_life_h: float = 72, level_half_life_h: float = 12
) -> DataFrame:
    """Forecast each device's hourly mean temperature for the ``horizon_hours`` after its last hour.

    Model: the device's mean at each hour of the day (the daily cycle), shifted by how
    far it lately ran above or below that cycle (the current level). Both are weighted
    means over the whole history, with weights that halve every ``cycle_half_life_h``
    and ``level_half_life_h`` hours of age. An hour of the day never seen takes the
    device's mean.
    """
    # Device-hour means are read by several branches below: save them once.
    hourly = materialize(device_hourly_temperature(readings))
    last = hourly.groupBy("device_id").agg(F.max("hour_start").alias("_last"))
    age = (F.unix_seconds("_last") - F.unix_seconds("hour_start")) / F.lit(3600)
    aged = hourly.join(last, "device_id").select(
        "device_id", "temp_mean", _hour_of_day("hour_start").alias("hour"),
        _fading(age, cycle_half_life_h).alias("_w"), _fading(age, level_half_life_h).alias("_v"),
    )
    # At most 24 rows per device from here on.
    by_hour = aged.groupBy("device_id", "hour").agg(
        (F.sum(F.col("_w") * F.col("temp_mean")) / F.sum("_w")).alias("cycle"),
        F.sum("_w").alias("_w"),
        F.sum(F.col("_v") * F.col("temp_mean")).alias("_recent"),
        F.sum("_v").alias("_v"),
        F.count(F.lit(1)).alias("_hours"),
    )
    device = by_hour.groupBy("device_id").agg(
        (F.sum(F.col("_w") * F.col("cycle")) / F.sum("_w")).alias("_mean"),
        (F.sum(F.col("_recent") - F.col("_v") * F.col("cycle")) / F.sum("_v")).alias("_shift"),
        F.sum("_hours").alias("history_hours"),
    )
    steps = last.select(
        "device_id", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("_step")
    ).select("device_id", F.timestamp_seconds(F.unix_seconds("_last") + F.col("_step") * 3600).alias("hour_start"))
    out = steps.withColumn("hour", _hour_of_day("hour_start")).join(
        by_hour.select("device_id", "hour", "cycle"), ["device_id", "hour"], "left"
    ).join(device, "device_id")
    forecast = F.coalesce(F.col("cycle"), F.col("_mean")) + F.col("_shift")
    return out.select("device_id", "hour_start", forecast.alias("temp_forecast"), "history_hours")
