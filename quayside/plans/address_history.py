"""The stored address history of all customers, one merged export at a time."""

from __future__ import annotations

import calendar
import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.functions.dates import parse_order_date
from quayside.operators.customer_history import ADDRESS_HISTORY, merge_addresses


def merge_month(spark: SparkSession, headers: DataFrame, month: dt.date, before: str | None, after: str) -> None:
    """Merge the orders of one calendar month into the history at ``before``; write the result to ``after``.

    The history is rewritten to a folder of its own, so a failed run leaves the last one whole.
    """
    first, last = month.replace(day=1), month.replace(day=calendar.monthrange(month.year, month.month)[1])
    history = spark.read.schema(ADDRESS_HISTORY).parquet(before) if before else spark.createDataFrame([], ADDRESS_HISTORY)
    export = headers.where(F.col("orderdate").contains(f"{first:%Y-%m}")).where(parse_order_date("orderdate").between(first, last))
    merge_addresses(history, export, first, last).write.parquet(after)


def build_address_history(spark: SparkSession, headers: DataFrame, path: str) -> DataFrame:
    """Merge every calendar month of ``headers``, oldest first, and return the stored history."""
    months = headers.select(F.trunc(parse_order_date("orderdate"), "month").alias("month")).where("month is not null").distinct()
    stored = None
    for (month,) in months.orderBy("month").collect():
        target = os.path.join(path, f"{month:%Y-%m}")
        merge_month(spark, headers, month, stored, target)
        stored = target
    return spark.read.schema(ADDRESS_HISTORY).parquet(stored) if stored else spark.createDataFrame([], ADDRESS_HISTORY)
