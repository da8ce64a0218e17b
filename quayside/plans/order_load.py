"""Loading the order fact table into the warehouse.

* ``load_daily_order_fact``: the daily job - build the day before ``run_date`` and
  append it (a rerun appends the day again, as a plain append does).
* ``reload_order_fact``: replace exactly the days of a date range, emptying days
  that now have no orders, so that rerunning changes nothing.
* ``repair_order_fact``: find the days that differ from the sources and replace only those.
* ``export_order_fact``: the fact rows as JSON lines with ISO dates, for other systems.
* ``write_order_fact_history``: the whole table in one job, partitioned by day.
* ``audit_order_fact``: compare each loaded day with a fresh rebuild from the sources.

Rows are matched to the table by column name, never by position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from quayside.functions.dates import iso_date_text, parse_order_date
from quayside.operators.order_quality import order_fact_day_audit, validate_details, validate_headers
from quayside.operators.orders import HIGH_VALUE_THRESHOLD, daily_order_fact, fact_lines, order_fact_for_dates
from quayside.schemas import ORDER_FACT, conform
from quayside.sinks.tables import (
    append_by_name,
    as_date,
    days_between,
    distinct_values,
    ensure_table,
    replace_partitions,
    table_rows,
)

FACT_PARTITIONS = ("orderdate",)


def load_daily_order_fact(
    headers: DataFrame,
    details: DataFrame,
    run_date: dt.date | str,
    table: str,
    location: str | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> None:
    """Create the warehouse table if missing and append the day before ``run_date``.

    The table is partitioned by order date, as ``reload_order_fact`` expects.

    An empty day appends nothing and raises no error.
    """
    ensure_table(headers.sparkSession, table, ORDER_FACT, FACT_PARTITIONS, location)
    append_by_name(daily_order_fact(headers, details, run_date, threshold), table, ORDER_FACT, FACT_PARTITIONS)


def reload_order_fact(
    headers: DataFrame,
    details: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    table: str,
    location: str | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> None:
    """Replace the fact rows dated ``first_day`` to ``last_day`` in a table partitioned by day.

    Days with orders are replaced by a dynamic partition overwrite; days of the
    range without orders are emptied; days outside the range are untouched.
    """
    first, last = as_date(first_day), as_date(last_day)
    ensure_table(headers.sparkSession, table, ORDER_FACT, FACT_PARTITIONS, location)
    rows = order_fact_for_dates(headers, details, first, last, threshold)
    # Every usable header yields at least one fact line, so the days with rows are
    # known from the headers alone, without building the lines twice.
    dates = parse_order_date("orderdate")
    loaded = headers.where(F.col("orderid").isNotNull() & dates.between(F.lit(first), F.lit(last)))
    with_rows = {d for (d,) in distinct_values(loaded.select(dates.alias("d")), "d")}
    emptied = [(d,) for d in days_between(first, last) if d not in with_rows]
    replace_partitions(rows, table, ORDER_FACT, FACT_PARTITIONS, emptied)


def audit_order_fact(
    headers: DataFrame,
    details: DataFrame,
    loaded: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Per order date from ``first_day`` to ``last_day``: the loaded fact rows against a rebuild.

    ``loaded`` is the warehouse table's rows (any source with the fact columns).
    The rebuild is the same range built from ``headers`` and ``details`` now, so a
    day that was never loaded, loaded twice or loaded before its sources changed
    shows up; days with no rows on either side are not listed.
    """
    first, last = as_date(first_day), as_date(last_day)
    in_range = conform(loaded, ORDER_FACT).where(F.col("orderdate").between(F.lit(first), F.lit(last)))
    rebuilt = order_fact_for_dates(headers, details, first, last, threshold)
    return order_fact_day_audit(in_range, rebuilt)


def repair_order_fact(
    headers: DataFrame,
    details: DataFrame,
    table: str,
    location: str | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> list[dt.date]:
    """Make the fact table equal to a rebuild from the sources; returns the days rewritten.

    Missing days are loaded, wrong ones replaced, and days without source rows emptied.
    Right days are not written, so a second run changes nothing. Only the list of
    wrong days, at most one entry per calendar day, comes to the driver.
    """
    spark = headers.sparkSession
    ensure_table(spark, table, ORDER_FACT, FACT_PARTITIONS, location)
    rebuilt = fact_lines(headers, details, threshold)
    audit = order_fact_day_audit(table_rows(spark, table, ORDER_FACT), rebuilt).where(F.col("status") != "ok")
    status = {r["orderdate"]: r["status"] for r in audit.select("orderdate", "status").collect()}
    if status:
        emptied = [(day,) for day, found in status.items() if found == "unexpected"]
        wrong = rebuilt.where(F.col("orderdate").isin(list(status)))
        replace_partitions(wrong, table, ORDER_FACT, FACT_PARTITIONS, emptied)
    return sorted(status)


EXPORTED_FACT = T.StructType(
    [T.StructField(f.name, T.StringType() if f.name == "orderdate" else f.dataType) for f in ORDER_FACT.fields]
)


def export_order_fact(fact: DataFrame, path: str) -> None:
    """Write fact rows as text, one JSON object a line, with order dates as ``YYYY-MM-DD``.

    JSON keeps what delimited text loses: NULL and empty text differ, line breaks and
    quotes are escaped, and decimals are written with all their digits.
    """
    dated = conform(fact, ORDER_FACT).withColumn("orderdate", iso_date_text("orderdate"))
    dated.write.option("ignoreNullFields", "false").json(path)


def read_exported_order_fact(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ``export_order_fact``, order dates left as text."""
    return spark.read.schema(EXPORTED_FACT).option("mode", "FAILFAST").json(path)


def write_order_fact_history(
    headers: DataFrame, details: DataFrame, path: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> None:
    """Write every fact line to Parquet partitioned by order date.

    The rebalance hint lets adaptive execution split busy days and merge quiet
    ones, so files stay near the advisory partition size.
    """
    lines = fact_lines(headers, details, threshold).hint("rebalance", "orderdate")
    lines.write.mode("overwrite").partitionBy(*FACT_PARTITIONS).parquet(path)


def read_order_fact(spark, path: str) -> DataFrame:
    """Fact rows stored by ``write_order_fact_history``, in the fact schema's column order."""
    return conform(spark.read.parquet(path), ORDER_FACT)


def write_validated_headers(headers: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write usable header rows and quarantined ones (with reason) to two tables."""
    clean, quarantined = validate_headers(headers)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def write_validated_details(details: DataFrame, headers: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write usable order lines and quarantined ones (with reason) to two tables."""
    clean, quarantined = validate_details(details, headers)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
