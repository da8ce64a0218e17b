"""Jobs that write: warehouse loads, validated tables, archives and published messages.

Each job writes under a new folder of the session's shared folder and returns
what it reads back, so its result shows what actually landed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.payload import encode_reading
from quayside.operators.device_reports import archive_partition_counts as count_partitions
from quayside.operators.messages import split_payloads
from quayside.operators.orders import fact_lines
from quayside.operators.readings import sensor_readings
from quayside.plans import archive, order_load
from quayside.plans.customer_expiry import expire_customers
from quayside.schemas import ORDER_FACT, SENSOR_READINGS
from quayside.session import run_dir
from quayside.sinks.tables import table_rows
from quayside.sources.tables import read_order_details, read_order_headers, read_topic_messages
from quayside.sources.topic import publish

# Demonstration parameters of the registered jobs: the daily load of 2024-02-29
# (run on 2024-03-01), a one-week reload around it, and one archive week.
RUN_DATE = "2024-03-01"
RELOAD_FIRST, RELOAD_LAST = "2024-02-26", "2024-03-03"
ARCHIVE_FIRST, ARCHIVE_LAST = "2024-12-10", "2024-12-16"


def _database() -> str:
    return f"warehouse_{uuid.uuid4().hex[:12]}"


def daily_order_fact(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Load the orders of the day before ``run_date`` into a new warehouse table; return its rows."""
    base = run_dir(spark, "daily_order_fact")
    table = f"{_database()}.order_fact"
    headers, details = read_order_headers(spark, data_dir), read_order_details(spark, data_dir)
    order_load.load_daily_order_fact(headers, details, run_date, table, location=os.path.join(base, "order_fact"))
    return table_rows(spark, table, ORDER_FACT)


def order_fact_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload one week twice into a day-partitioned table; return the week's rows."""
    base = run_dir(spark, "order_fact_reload")
    table = f"{_database()}.order_fact"
    headers, details = read_order_headers(spark, data_dir), read_order_details(spark, data_dir)
    for _ in range(2):
        order_load.reload_order_fact(
            headers, details, RELOAD_FIRST, RELOAD_LAST, table, location=os.path.join(base, "order_fact")
        )
    rows = table_rows(spark, table, ORDER_FACT)
    return rows.where(F.col("orderdate").between(F.lit(RELOAD_FIRST).cast("date"), F.lit(RELOAD_LAST).cast("date")))


def order_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole fact table partitioned by day; return it read back."""
    path = os.path.join(run_dir(spark, "order_fact_history"), "order_fact")
    order_load.write_order_fact_history(read_order_headers(spark, data_dir), read_order_details(spark, data_dir), path)
    return order_load.read_order_fact(spark, path)


def customer_data_expiry(spark: SparkSession, data_dir: str, keep_days: int = 730) -> DataFrame:
    """Write the whole fact table, blank out customers without orders for ``keep_days``, and return the table."""
    path = os.path.join(run_dir(spark, "customer_data_expiry"), "order_fact")
    order_load.write_order_fact_history(read_order_headers(spark, data_dir), read_order_details(spark, data_dir), path)
    expire_customers(spark, path, keep_days)
    return order_load.read_order_fact(spark, path)


def order_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every fact line as JSON text; return the files read back."""
    path = os.path.join(run_dir(spark, "order_fact_export"), "order_fact")
    order_load.export_order_fact(fact_lines(read_order_headers(spark, data_dir), read_order_details(spark, data_dir)), path)
    return order_load.read_exported_order_fact(spark, path)


def order_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split headers into clean and quarantined tables; return the quarantine."""
    base = run_dir(spark, "order_header_validation")
    clean, quarantine = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    order_load.write_validated_headers(read_order_headers(spark, data_dir), clean, quarantine)
    return spark.read.parquet(quarantine)


def order_detail_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split order lines into clean and quarantined tables; return the quarantine."""
    base = run_dir(spark, "order_detail_validation")
    clean, quarantine = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    order_load.write_validated_details(
        read_order_details(spark, data_dir), read_order_headers(spark, data_dir), clean, quarantine
    )
    return spark.read.parquet(quarantine)


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted readings and rejected messages to two tables; return the rejects."""
    base = run_dir(spark, "payload_quarantine")
    accepted, rejected = split_payloads(read_topic_messages(spark, data_dir))
    accepted.write.mode("overwrite").parquet(os.path.join(base, "readings"))
    rejected.write.mode("overwrite").parquet(os.path.join(base, "rejects"))
    return spark.read.parquet(os.path.join(base, "rejects"))


def readings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every reading as an unkeyed JSON message and publish it to a capture folder."""
    folder = os.path.join(run_dir(spark, "readings_publish"), "topic")
    r = sensor_readings(read_topic_messages(spark, data_dir))
    messages = r.select(
        F.lit(None).cast("binary").alias("key"),
        encode_reading(F.col("device_id"), F.col("timestamp"), F.col("temperature"), F.col("humidity")).alias("value"),
    )
    publish(messages, "iot_data", folder=folder)
    return spark.read.parquet(folder).select("key", "value")


def archive_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive from the topic, then count rows and devices per day partition."""
    base = run_dir(spark, "archive_partition_counts")
    table = f"{_database()}.sensor_archive"
    path = os.path.join(base, "archive")
    archive.backfill_archive(read_topic_messages(spark, data_dir), table, path)
    return count_partitions(archive.archive_rows(spark, path))


def sensor_archive_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive, then rebuild one week of it twice; return that week's rows."""
    base = run_dir(spark, "sensor_archive_reprocess")
    table = f"{_database()}.sensor_archive"
    path = os.path.join(base, "archive")
    messages = read_topic_messages(spark, data_dir)
    archive.backfill_archive(messages, table, path)
    for _ in range(2):
        archive.reprocess_archive_days(messages, table, ARCHIVE_FIRST, ARCHIVE_LAST, path)
    rows = table_rows(spark, table, SENSOR_READINGS)
    day = F.make_date("year", "month", "day")
    return rows.where(day.between(F.lit(ARCHIVE_FIRST).cast("date"), F.lit(ARCHIVE_LAST).cast("date")))





def sensor_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day-partitioned archive from the whole topic in one batch job; return it."""
    base = run_dir(spark, "sensor_archive_backfill")
    table = f"{_database()}.sensor_archive"
    path = os.path.join(base, "archive")
    archive.backfill_archive(read_topic_messages(spark, data_dir), table, path)
    return table_rows(spark, table, SENSOR_READINGS)
