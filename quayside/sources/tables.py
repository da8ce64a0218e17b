"""Reading the raw tables from a folder of Parquet files (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.schemas import ORDER_DETAILS, ORDER_HEADERS, SENSOR_MESSAGES

READING_TOPIC = "iot_data"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ORDER_HEADERS).parquet(table_path(folder, "order_headers"))


def read_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ORDER_DETAILS).parquet(table_path(folder, "order_details"))


def read_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of every topic, with the topic source's columns."""
    return spark.read.schema(SENSOR_MESSAGES).parquet(table_path(folder, "sensor_messages"))


def read_topic_messages(spark: SparkSession, folder: str, topic: str = READING_TOPIC) -> DataFrame:
    """Messages of one topic, as a subscription to that topic would deliver them."""
    from pyspark.sql import functions as F

    return read_sensor_messages(spark, folder).where(F.col("topic") == topic)
