"""Typed sensor readings from raw messages.

The transform is stateless and works unchanged on a batch table of messages or a
stream. A reading is a row with non-NULL ``device_id`` and ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quayside.functions.payload import typed_readings


def sensor_rows(messages: DataFrame, *keep: str) -> DataFrame:
    """One typed row per message (repeated, late and defective messages included).

    ``keep`` names message columns to carry along, such as ``partition`` and ``offset``.
    """
    return typed_readings(messages, "value", keep)


def readings(rows: DataFrame) -> DataFrame:
    """Rows that are readings: non-NULL ``device_id`` and ``timestamp``."""
    return rows.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())


def sensor_readings(messages: DataFrame) -> DataFrame:
    """Readings of a message table, repeats included."""
    return readings(sensor_rows(messages))
