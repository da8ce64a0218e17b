"""Message-level operators: validation, redelivery, ingest lag and topic volume.

These read raw topic messages (``key, value, topic, partition, offset,
timestamp, timestampType``) rather than typed readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.payload import (
    PAYLOAD_COLUMN,
    decode_value,
    epoch_to_timestamp,
    string_posing_as_number,
    structured_device,
    typed_readings,
    with_payload,
)
from quayside.functions.text import folded_identifier, folded_name
from quayside.schemas import READING_COLUMNS

EMPTY, MALFORMED, MISSING_DEVICE, BAD_TIMESTAMP = "empty", "malformed", "missing_device", "bad_timestamp"


def judge_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``reason``: why each cannot become a reading, or NULL when it can.

    The first reason applies. ``empty``: no bytes. ``malformed``: not a JSON object,
    ``device_id`` neither text nor number, or a timestamp or measure present as a
    non-number. ``missing_device``: ``device_id`` absent or null. ``bad_timestamp``:
    absent, null, NaN or outside years 1 to 9999. The body is parsed once; the
    parse marks bodies that are not objects and members that failed to convert.
    """
    staged = with_payload(messages)
    p, value = F.col(PAYLOAD_COLUMN), F.col("value")
    text = decode_value(value)
    device = p["device_id"]
    string_measure = (
        string_posing_as_number(p["timestamp"], text, "timestamp")
        | string_posing_as_number(p["temperature"], text, "temperature")
        | string_posing_as_number(p["humidity"], text, "humidity")
    )
    malformed = p.isNull() | p["_corrupt"].isNotNull() | structured_device(device, text) | string_measure
    reason = (
        F.when(value.isNull() | (F.length(value) == 0), F.lit(EMPTY))
        .when(malformed, F.lit(MALFORMED))
        .when(device.isNull(), F.lit(MISSING_DEVICE))
        .when(epoch_to_timestamp(p["timestamp"]).isNull(), F.lit(BAD_TIMESTAMP))
    )
    return staged.withColumn("reason", reason)


def split_payloads(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted readings and rejected messages (``partition, offset, value, reason``).

    The two outputs partition the input: every message is in exactly one of them.
    """
    judged = judge_messages(messages)
    accepted = typed_readings(judged.where(F.col("reason").isNull()))
    rejected = judged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", decode_value("value").alias("value"), "reason"
    )
    return accepted, rejected


def readings_with_lag(messages: DataFrame) -> DataFrame:
    """Reading messages with broker lag in seconds (broker time minus the JSON timestamp)."""
    staged = with_payload(messages).withColumn("_event_s", F.col(PAYLOAD_COLUMN)["timestamp"])
    typed = typed_readings(
        staged.withColumnRenamed("timestamp", "broker_time"), keep=("partition", "offset", "broker_time", "_event_s")
    )
    typed = typed.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
    broker_s = F.unix_micros("broker_time") / F.lit(1_000_000.0)
    return typed.withColumn("lag_s", broker_s - F.col("_event_s"))


def ingest_lag_by_device(messages: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per device: messages, mean and maximum broker lag, and late and early arrivals."""
    lagged = readings_with_lag(messages)
    return lagged.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("lag_s").alias("avg_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.count_if(F.col("lag_s") > late_after_s).alias("late"),
        F.count_if(F.col("lag_s") < 0).alias("ahead"),
    )


def late_readings(messages: DataFrame, max_lag_s: float = 3600.0) -> DataFrame:
    """Reading messages that reached the broker more than ``max_lag_s`` after they were taken."""
    lagged = readings_with_lag(messages)
    return lagged.where(F.col("lag_s") > max_lag_s).select(
        "partition", "offset", "device_id", "timestamp", "broker_time", "lag_s"
    )


def topic_throughput_by_minute(messages: DataFrame) -> DataFrame:
    """Messages, bytes and offset range per topic, partition and broker minute (UTC)."""
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 60) * 60).alias("minute")
    return messages.groupBy("topic", "partition", minute).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def _non_empty(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("value").isNotNull() & (F.length("value") > 0))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Message bodies delivered more than once, byte for byte, with copy count and broker time range.

    Grouping by the body uses partial aggregation, so even a body repeated in a
    large share of all messages is combined map-side before the shuffle.
    """
    per_body = _non_empty(messages).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_broker_time"),
        F.max("timestamp").alias("last_broker_time"),
    )
    return per_body.where(F.col("copies") >= 2).select(
        decode_value("value").alias("value"), "copies", "first_broker_time", "last_broker_time"
    )


def reading_dedup(messages: DataFrame) -> DataFrame:
    """One typed row per distinct body, with the earliest broker time among its copies.

    Bodies are parsed after deduplication, once each.
    """
    per_body = _non_empty(messages).groupBy("value").agg(F.min("timestamp").alias("first_broker_time"))
    with_text = per_body.withColumn("value_text", decode_value("value"))
    typed = typed_readings(with_text, keep=("value_text", "first_broker_time"))
    return typed.select(F.col("value_text").alias("value"), *READING_COLUMNS, "first_broker_time")


def _variants(values: DataFrame, raw: str, fold, count_name: str) -> DataFrame:
    per_spelling = values.where(F.col(raw).isNotNull()).groupBy(raw).agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_spelling.withColumn("normalized", fold(F.col(raw)))
    grouped = folded.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").cast("bigint").alias(count_name),
        F.sort_array(F.collect_list(raw)).alias("spellings"),
    )
    return grouped.where(F.col("variants") >= 2)


def device_id_variants(sensor_rows: DataFrame) -> DataFrame:
    """Device ids spelled several ways that differ only in case, blanks or invisible characters."""
    return _variants(sensor_rows, "device_id", folded_identifier, "messages")


def customer_name_variants(headers: DataFrame) -> DataFrame:
    """Customer names that differ only in case, spacing or Unicode normalization form."""
    return _variants(headers, "customername", folded_name, "header_rows")
