"""Sensor-side jobs over ``sensor_messages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import device_levels as levels
from quayside.operators import device_reports as dev
from quayside.operators import messages as msg
from quayside.operators import models
from quayside.operators import readings as rd
from quayside.operators.payload_fields import payload_field_report as report_fields
from quayside.plans.device_rollup import roll_up_all
from quayside.session import run_dir
from quayside.sources.tables import read_sensor_messages, read_topic_messages


def sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every reading-topic message (batch form of the ingest transform)."""
    return rd.sensor_rows(read_topic_messages(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings: typed rows with non-NULL device and timestamp, repeats included."""
    return rd.readings(sensor_rows(spark, data_dir))


def device_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_latest_reading(readings(spark, data_dir))


def device_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_time_buckets(readings(spark, data_dir))


def device_sliding_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_sliding_buckets(readings(spark, data_dir))


def device_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_moving_average(readings(spark, data_dir))


def device_reporting_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_reporting_health(readings(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_sessions(readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.stuck_sensor_runs(readings(spark, data_dir))


def device_uptime_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_uptime_by_day(readings(spark, data_dir))


def fleet_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.fleet_daily_summary(sensor_rows(spark, data_dir))


def device_reading_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_reading_quantiles_approx(readings(spark, data_dir))


def hourly_active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.hourly_active_devices_approx(readings(spark, data_dir))


def device_top_k_by_messages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return dev.device_top_k_by_messages(readings(spark, data_dir), k)


def fleet_hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.fleet_hour_of_day_profile(readings(spark, data_dir))


def device_temp_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_temp_humidity_correlation(readings(spark, data_dir))


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.reading_outliers(readings(spark, data_dir))


def ingest_lag_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.ingest_lag_by_device(read_topic_messages(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.late_readings(read_topic_messages(spark, data_dir))


def topic_throughput_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.topic_throughput_by_minute(read_sensor_messages(spark, data_dir))


def payload_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_fields(read_sensor_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.duplicate_messages(read_topic_messages(spark, data_dir))


def reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.reading_dedup(read_topic_messages(spark, data_dir))


def device_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.device_id_variants(sensor_rows(spark, data_dir))


def device_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.device_anomaly_model(readings(spark, data_dir))


def device_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.device_behaviour_clusters(readings(spark, data_dir))


def device_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.device_temperature_forecast(readings(spark, data_dir))


def device_calibration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_calibration_drift(readings(spark, data_dir))


def device_humidity_comfort_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_humidity_comfort_hours(readings(spark, data_dir))


def device_hourly_gapfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return dev.device_hourly_gapfill(readings(spark, data_dir))


def device_maintenance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults per device; the readings are parsed once and stored for the parts of the report."""
    path = os.path.join(run_dir(spark, "device_maintenance_report"), "readings")
    lagged = msg.readings_with_lag(read_topic_messages(spark, data_dir))
    lagged.select("device_id", "timestamp", "temperature", "humidity", "lag_s").write.parquet(path)
    return dev.device_maintenance_report(spark.read.parquet(path))


def device_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.device_change_points(readings(spark, data_dir))


def readings_beside_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.readings_beside_neighbour(readings(spark, data_dir))


def device_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per device after taking in every day of arrivals in turn."""
    return roll_up_all(spark, read_topic_messages(spark, data_dir), run_dir(spark, "device_daily_rollup"))
