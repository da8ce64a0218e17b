"""Per-device and fleet reports over typed sensor readings.

Inputs are readings (non-NULL ``device_id`` and ``timestamp``, repeats included)
unless a function says otherwise. Time buckets are epoch-aligned in UTC whatever
the session time zone. Aggregations rely on Spark's partial (map-side)
aggregation, so a device sending a large share of all messages adds work to many
tasks rather than one; ordered per-device scans go through ``sequences``, which
partitions by device and day, and combine the readings of each second before their
windows: at most 86,400 rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quayside.functions.payload import utc_date, utc_hour_start
from quayside.operators.sequences import CHUNK, chunked, runs, trailing_window_mean, with_previous


def reading_stats(prefix_t: str = "temp", prefix_h: str = "hum") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias(f"{prefix_t}_min"),
        F.avg("temperature").alias(f"{prefix_t}_avg"),
        F.max("temperature").alias(f"{prefix_t}_max"),
        F.min("humidity").alias(f"{prefix_h}_min"),
        F.avg("humidity").alias(f"{prefix_h}_avg"),
        F.max("humidity").alias(f"{prefix_h}_max"),
    ]


def device_latest_reading(readings: DataFrame) -> DataFrame:
    """Newest reading per device; ties go to higher temperature, then higher humidity (NULL lowest)."""
    newest = readings.groupBy("device_id").agg(F.max(F.struct("timestamp", "temperature", "humidity")).alias("r"))
    return newest.select("device_id", "r.timestamp", "r.temperature", "r.humidity")


def device_time_buckets(readings: DataFrame, size_seconds: int = 3600) -> DataFrame:
    """Count and min/mean/max of both measures per device and half-open time bucket."""
    bucket = utc_hour_start(F.col("timestamp"), size_seconds).alias("bucket_start")
    return readings.groupBy("device_id", bucket).agg(*reading_stats())


def device_sliding_buckets(readings: DataFrame, size_seconds: int = 3600, slide_seconds: int = 900) -> DataFrame:
    """Statistics per device over overlapping windows of ``size_seconds`` every ``slide_seconds``."""
    window = F.window("timestamp", f"{size_seconds} seconds", f"{slide_seconds} seconds")
    grouped = readings.groupBy("device_id", window.alias("w")).agg(*reading_stats())
    return grouped.select("device_id", F.col("w.start").alias("window_start"), *[c for c in grouped.columns if c not in ("device_id", "w")])


def device_moving_average(readings: DataFrame, seconds: int = 3600) -> DataFrame:
    """Each reading with the mean of both measures over its device's trailing ``seconds``."""
    averaged = trailing_window_mean(readings, "device_id", "timestamp", ["temperature", "humidity"], seconds)
    return averaged.withColumnRenamed("temperature_trailing", "temp_avg_window").withColumnRenamed(
        "humidity_trailing", "hum_avg_window"
    )


def _distinct_times(readings: DataFrame) -> DataFrame:
    """One row per device and distinct timestamp, with the number of readings there.

    Readings are counted before they are gathered by device and day, so repeated
    times of a busy device never meet in one task.
    """
    counts = readings.groupBy("device_id", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    return chunked(counts, "device_id", "timestamp")


def _gap_seconds() -> Column:
    return F.unix_seconds(F.col("timestamp")) - F.unix_seconds(F.col("prev_timestamp"))


def device_reporting_health(readings: DataFrame, max_gap_s: int = 3600) -> DataFrame:
    """Readings, first and last seen, longest silence and silences over ``max_gap_s`` per device."""
    times = with_previous(_distinct_times(readings), "device_id", "timestamp", [])
    gap = _gap_seconds()
    return times.groupBy("device_id").agg(
        F.sum("n").cast("bigint").alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.coalesce(F.max(gap), F.lit(0)).cast("bigint").alias("longest_gap_s"),
        F.count_if(gap > max_gap_s).cast("bigint").alias("gaps"),
    )


def device_sessions(readings: DataFrame, gap_s: int = 600) -> DataFrame:
    """Reporting sessions per device: runs of readings at most ``gap_s`` seconds apart."""
    times = _distinct_times(readings).withColumn("_value", F.lit(0))
    sessions = runs(
        times, "device_id", "timestamp", "_value", lambda before, row: F.unix_seconds(row["t"]) - F.unix_seconds(before["t"]) <= gap_s
    )
    return sessions.select(
        "device_id", F.col("run_start").alias("session_start"), F.col("run_end").alias("session_end"), F.col("n").alias("readings"),
        (F.unix_seconds("run_end") - F.unix_seconds("run_start")).cast("bigint").alias("duration_s"),
    )


def stuck_sensor_runs(readings: DataFrame, min_duration_s: int = 3600) -> DataFrame:
    """Stretches where a device repeated exactly the same temperature and humidity.

    A timestamp is uniform when all its readings carry the same non-NULL pair; a
    run is a maximal stretch of neighbouring uniform timestamps with one pair.
    Readings are gathered by device and day before those of one second are combined:
    few share a second, so combining them first would only move nearly all of them twice.
    """
    gathered = chunked(readings.select("device_id", "timestamp", "temperature", "humidity"), "device_id", "timestamp")
    pair = F.when(F.col("temperature").isNotNull() & F.col("humidity").isNotNull(), F.struct("temperature", "humidity"))
    per_time = gathered.groupBy("device_id", CHUNK, "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.count(pair).alias("_pairs"), F.min(pair).alias("_least"), F.max(pair).alias("_most")
    )
    uniform = (F.col("_pairs") == F.col("n")) & (F.col("_least") == F.col("_most"))
    times = per_time.select("device_id", CHUNK, "timestamp", "n", F.when(uniform, F.col("_least")).alias("pair"))

    def long_enough(start: Column, end: Column, pair: Column) -> Column:
        return pair.isNotNull() & (F.unix_seconds(end) - F.unix_seconds(start) >= min_duration_s)

    stuck = runs(times, "device_id", "timestamp", "pair", lambda before, row: before["value"].eqNullSafe(row["value"]), long_enough)
    return stuck.select("device_id", "run_start", "run_end", F.col("n").alias("readings"), "pair.temperature", "pair.humidity")


def device_uptime_by_day(readings: DataFrame) -> DataFrame:
    """Per device and UTC day: readings and the number of distinct UTC hours with a reading."""
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    return readings.groupBy("device_id", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct(hour).cast("int").alias("hours_reporting")
    )


def fleet_daily_summary(sensor_rows: DataFrame) -> DataFrame:
    """Per UTC day over all typed rows with a timestamp: messages, readings, devices, means, incomplete."""
    timed = sensor_rows.where(F.col("timestamp").isNotNull())
    is_reading = F.col("device_id").isNotNull()
    return timed.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("device_id").alias("readings"),
        F.countDistinct("device_id").alias("devices"),
        F.avg(F.when(is_reading, F.col("temperature"))).alias("temp_avg"),
        F.avg(F.when(is_reading, F.col("humidity"))).alias("hum_avg"),
        F.count_if(is_reading & (F.col("temperature").isNull() | F.col("humidity").isNull())).alias("incomplete"),
    )


def device_reading_quantiles_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile temperature per device.

    ``percentile_approx`` merges fixed-size sketches, so a busy device costs no
    more memory than a quiet one; rank error is at most 1/``accuracy`` of n.
    """
    q = F.percentile_approx(F.col("temperature"), [0.5, 0.95, 0.99], accuracy)
    per_device = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("_n"), q.alias("_q")
    )
    return per_device.where(F.col("_n") > 0).select(
        "device_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def hourly_active_devices_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and an approximate distinct device count per UTC hour (HyperLogLog++)."""
    return readings.groupBy(utc_hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_est"),
    )


def device_top_k_by_messages(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most readings; ties by device id in code-point order."""
    counts = readings.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    top = counts.orderBy(F.col("readings").desc(), F.col("device_id").asc()).limit(k)
    order = Window.orderBy(F.col("readings").desc(), F.col("device_id").asc())
    return top.withColumn("rank", F.row_number().over(order))


def fleet_hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Readings, devices and mean measures per UTC hour of the day."""
    hour = (F.floor(F.unix_seconds("timestamp") / 3600) % 24).cast("int").alias("hour")
    return readings.groupBy(hour).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("device_id").alias("devices"),
        F.avg("temperature").alias("temp_avg"),
        F.avg("humidity").alias("hum_avg"),
    )


def device_temp_humidity_correlation(readings: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and humidity per device (NULL for a constant measure)."""
    pairs = readings.where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    per_device = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("temperature", "humidity").alias("_c"),
        F.var_pop("temperature").alias("_vt"),
        F.var_pop("humidity").alias("_vh"),
    )
    # Divide only when both variances are positive (built-in corr raises under ANSI otherwise).
    varying = (F.col("_vt") > 0) & (F.col("_vh") > 0)
    correlation = F.when(varying, F.col("_c") / F.sqrt(F.col("_vt") * F.col("_vh")))
    return per_device.where(F.col("pairs") >= 2).select("device_id", "pairs", correlation.alias("correlation"))


def reading_outliers(readings: DataFrame, z: float = 3.0) -> DataFrame:
    """Readings whose temperature is more than ``z`` population standard deviations from the device mean."""
    stats = readings.groupBy("device_id").agg(
        F.avg("temperature").alias("mean_temp"), F.stddev_pop("temperature").alias("_std")
    )
    scored = readings.join(stats, "device_id").withColumn(
        "zscore", (F.col("temperature") - F.col("mean_temp")) / F.col("_std")
    )
    outlying = (
        F.col("temperature").isNotNull()
        & (F.col("_std") > 0)
        & (F.abs(F.col("temperature") - F.col("mean_temp")) > F.lit(z) * F.col("_std"))
    )
    return scored.where(outlying).select("device_id", "timestamp", "temperature", "humidity", "mean_temp", "zscore")


def archive_partition_counts(rows: DataFrame) -> DataFrame:
    """Rows and distinct devices per (year, month, day) partition, the NULL date included."""
    return rows.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("device_id").alias("devices")
    )



def device_calibration_drift(
    readings: DataFrame,
    min_devices: int = 3,
    min_hours: int = 24,
    drift_limit: float = 1.0,
    accuracy: int = 10000,
) -> DataFrame:
    """Per device: the trend of its hourly mean temperature against the fleet median of the same hour.

    A reading counts once per distinct (device, time, temperature, humidity), so a
    redelivered message does not weigh twice. Three aggregations, each with
    map-side partial results: the device's mean per UTC hour; per hour, the fleet
    median of those means (``percentile_approx``: fixed-size mergeable sketches, the
    lower median, rank error at most 1/``accuracy``, exact while an hour has fewer
    devices than ``accuracy``), kept for hours with at least ``min_devices``
    devices; per device, the mean deviation from that median and its least-squares
    slope in degrees per day (NULL for a device seen in one hour). The device
    hours feed both the medians and the join; adaptive execution reuses their
    shuffle for both. The per-hour table has one row per hour of the covered
    period, so it grows with the time span, not with the data; adaptive execution
    broadcasts it to the join only after measuring it.

    ``drift`` is the slope times the days between the first and last hour;
    ``drifting`` marks devices with at least ``min_hours`` hours whose drift is at
    least ``drift_limit`` degrees either way.
    """
    distinct = (
        readings.where(F.col("temperature").isNotNull())
        .select("device_id", "timestamp", "temperature", "humidity")
        .distinct()
    )
    hourly = distinct.groupBy("device_id", utc_hour_start(F.col("timestamp")).alias("hour_start")).agg(
        F.avg("temperature").alias("temp_avg")
    )
    fleet = (
        hourly.groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("_devices"),
            F.percentile_approx("temp_avg", 0.5, accuracy).alias("fleet_median"),
        )
        .where(F.col("_devices") >= min_devices)
    )
    days = F.unix_seconds("hour_start").cast("double") / F.lit(86400.0)
    deviations = hourly.join(fleet, "hour_start").select(
        "device_id", "hour_start", (F.col("temp_avg") - F.col("fleet_median")).alias("_dev"), days.alias("_x")
    )
    per_device = deviations.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.avg("_dev").alias("mean_deviation"),
        F.regr_slope("_dev", "_x").alias("drift_per_day"),
    )
    span_days = (F.unix_seconds("last_hour") - F.unix_seconds("first_hour")).cast("double") / F.lit(86400.0)
    drift = F.col("drift_per_day") * span_days
    drifting = F.coalesce((F.col("hours") >= min_hours) & (F.abs(F.col("drift")) >= drift_limit), F.lit(False))
    return (
        per_device.select(
            "device_id", "hours", "first_hour", "last_hour", "mean_deviation", "drift_per_day", drift.alias("drift"),
        )
        .withColumn("drifting", drifting)
    )


# Indoor comfort band: 18 to 24 degrees Celsius and 30 to 60 percent relative humidity, inclusive.
COMFORT_TEMPERATURE = (18.0, 24.0)
COMFORT_HUMIDITY = (30.0, 60.0)


def device_humidity_comfort_hours(
    readings: DataFrame,
    temperature: tuple[float, float] = COMFORT_TEMPERATURE,
    humidity: tuple[float, float] = COMFORT_HUMIDITY,
) -> DataFrame:
    """Per device and UTC day: hours whose mean temperature and humidity both lie in the comfort band.

    An hour is reported when the device sent any reading in it, measured when both
    hourly means exist (each mean skips NULL values), and comfortable when both lie
    within the inclusive bands. ``comfort_share`` is comfortable over measured
    hours (NULL without measured hours). Two aggregations with map-side partial
    results: per device and hour, then per device and day.
    """
    hour = utc_hour_start(F.col("timestamp")).alias("_hour")
    hourly = readings.groupBy("device_id", hour).agg(
        F.avg("temperature").alias("_t"), F.avg("humidity").alias("_h")
    )
    measured = F.col("_t").isNotNull() & F.col("_h").isNotNull()
    comfortable = measured & F.col("_t").between(*temperature) & F.col("_h").between(*humidity)
    daily = hourly.groupBy("device_id", utc_date(F.col("_hour")).alias("day")).agg(
        F.count(F.lit(1)).alias("hours_reported"),
        F.count_if(measured).alias("hours_measured"),
        F.count_if(comfortable).alias("comfort_hours"),
    )
    share = F.when(F.col("hours_measured") > 0, F.col("comfort_hours") / F.col("hours_measured"))
    return daily.withColumn("comfort_share", share)


def device_hourly_gapfill(readings: DataFrame, max_gap_h: int = 48) -> DataFrame:
    """Hourly mean temperature and humidity per device, with missing hours interpolated.

    Hours between two reported ones at most ``max_gap_h`` apart are added with 0 readings.
    An hour without a mean of a measure takes the straight line between the nearest hours
    that have one, if those are at most ``max_gap_h`` apart, else NULL. The windows run
    over one row per device and hour, so their size grows with the time covered and not
    with the readings.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    hours = readings.groupBy("device_id", hour.alias("_h")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity")
    )
    onward = Window.partitionBy("device_id").orderBy("_h")
    back = Window.partitionBy("device_id").orderBy(F.col("_h").desc())
    earlier, later = onward.rowsBetween(Window.unboundedPreceding, 0), back.rowsBetween(Window.unboundedPreceding, -1)
    measures = ("temperature", "humidity")

    def known(measure: str) -> Column:
        return F.when(F.col(measure).isNotNull(), F.struct(F.col("_h").alias("h"), F.col(measure).alias("v")))

    framed = hours.select(
        "*",
        F.lead("_h").over(onward).alias("_next"),
        *[F.last(known(m), ignorenulls=True).over(earlier).alias(f"_from_{m}") for m in measures],
        *[F.last(known(m), ignorenulls=True).over(later).alias(f"_to_{m}") for m in measures],
    )
    last_filled = F.when(F.col("_next") - F.col("_h") <= max_gap_h, F.col("_next") - 1).otherwise(F.col("_h"))
    filled = framed.withColumn("_at", F.explode(F.sequence("_h", last_filled)))
    reported = F.col("_at") == F.col("_h")

    def value(measure: str) -> Column:
        start, end = F.col(f"_from_{measure}"), F.col(f"_to_{measure}")
        line = start["v"] + (end["v"] - start["v"]) * (F.col("_at") - start["h"]) / (end["h"] - start["h"])
        own = F.when(reported, F.col(measure))
        return F.coalesce(own, F.when(end["h"] - start["h"] <= max_gap_h, line)).alias(measure)

    return filled.select(
        "device_id", F.timestamp_seconds(F.col("_at") * 3600).alias("hour_start"),
        F.when(reported, F.col("readings")).otherwise(0).alias("readings"), *[value(m) for m in measures],
    )


def device_maintenance_report(lagged: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """One row per device: silences, stuck time, temperature spikes, incomplete and late readings.

    ``lagged`` are readings with their broker lag ``lag_s``; several parts of the report
    read them, so pass rows that are stored. Faults a device doesn't have count 0.
    """
    health = device_reporting_health(lagged).select("device_id", "readings", "longest_gap_s", "gaps")
    duration = F.unix_seconds("run_end") - F.unix_seconds("run_start")
    stuck = stuck_sensor_runs(lagged).groupBy("device_id").agg(F.sum(duration).alias("stuck_s"))
    outliers = reading_outliers(lagged).groupBy("device_id").agg(F.count(F.lit(1)).alias("outliers"))
    counts = lagged.groupBy("device_id").agg(
        F.count_if(F.col("temperature").isNull() | F.col("humidity").isNull()).alias("incomplete"),
        F.count_if(F.col("lag_s") > late_after_s).alias("late"),
    )
    joined = health.join(stuck, "device_id", "left").join(outliers, "device_id", "left").join(counts, "device_id", "left")
    faults = ("stuck_s", "outliers", "incomplete", "late")
    return joined.select(*health.columns, *[F.coalesce(f, F.lit(0)).cast("bigint").alias(f) for f in faults])
