"""Schemas of the raw tables, the warehouse fact table and the typed sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

MONEY = T.DecimalType(38, 9)
REPORT_MONEY = T.DecimalType(38, 2)

ORDER_HEADERS = T.StructType([
    T.StructField("orderid", T.StringType()),
    T.StructField("orderdate", T.StringType()),
    T.StructField("customername", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
])

ORDER_DETAILS = T.StructType([
    T.StructField("orderid", T.StringType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("profit", T.DecimalType(12, 2)),
    T.StructField("quantity", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
])

# The warehouse fact table: one row per order line, in its declared column order.
ORDER_FACT = T.StructType([
    T.StructField("orderid", T.StringType()),
    T.StructField("orderdate", T.DateType()),
    T.StructField("customername", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("profit", MONEY),
    T.StructField("quantity", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("total_revenue", MONEY),
    T.StructField("total_profit", MONEY),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("month", T.LongType()),
    T.StructField("year", T.LongType()),
])

# Messages as a topic delivers them (the Kafka source's columns).
SENSOR_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON body of a reading message.
SENSOR_PAYLOAD = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

# Typed readings with their UTC calendar parts, as archived and loaded to the database.
SENSOR_READINGS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

READING_COLUMNS = [f.name for f in SENSOR_READINGS.fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name, in the schema's order.

    A missing column is an error rather than a silent NULL, and extra columns are
    dropped; matching by name keeps a reordered input from landing in wrong fields.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns for {schema.simpleString()}: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
