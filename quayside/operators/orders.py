"""Order lines, order totals and the denormalized order fact table.

Fact lines are every usable header row (non-NULL ``orderid``, valid order date)
left-joined to all detail rows of exactly the same ``orderid``; an order without
details gives one NULL-padded line. Nothing is deduplicated, so a repeated header
row repeats its lines. An order is identified by ``(orderid, orderdate)``; its totals
are the sums of the non-NULL line ``amount`` and ``profit`` over its fact lines, 0
when there are none, and its label is ``High Value`` strictly above the threshold.

Because every header row pairs with every detail row of its order, an order's total
equals (header rows of the order) x (sum over the order's detail rows). The totals
are therefore computed from two parts - detail sums per ``orderid`` and header rows per
order - instead of summing over expanded lines. Reports of whole orders aggregate the
details; fact lines carry the sums beside each detail row, so the details are read and
moved once. Either way an order's lines are never multiplied before they are summed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from quayside.functions.dates import month_of, parse_order_date, year_of
from quayside.schemas import ORDER_FACT, conform

HIGH_VALUE_THRESHOLD = 1000
HIGH_VALUE = "High Value"
LOW_VALUE = "Low Value"

HEADER_COLUMNS = ["orderid", "orderdate", "customername", "state", "city"]
DETAIL_COLUMNS = ["amount", "profit", "quantity", "category", "subcategory"]


def value_segment(total_revenue: Column, threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    """``High Value`` when the order's revenue is strictly above ``threshold``."""
    return F.when(total_revenue > F.lit(threshold), F.lit(HIGH_VALUE)).otherwise(F.lit(LOW_VALUE))


def parsed_headers(headers: DataFrame) -> DataFrame:
    """Every header row with its order date parsed (NULL when not a valid ISO date)."""
    return headers.select(
        "orderid",
        F.col("orderdate").alias("orderdate_text"),
        parse_order_date("orderdate").alias("orderdate"),
        "customername",
        "state",
        "city",
    )


def valid_headers(headers: DataFrame) -> DataFrame:
    """Header rows the loads can use: non-NULL ``orderid`` and a valid order date."""
    parsed = parsed_headers(headers)
    return parsed.where(F.col("orderid").isNotNull() & F.col("orderdate").isNotNull()).drop("orderdate_text")


def keyed_details(details: DataFrame) -> DataFrame:
    """Detail rows that can match a header (non-NULL ``orderid``), detail columns only."""
    return details.where(F.col("orderid").isNotNull()).select("orderid", *DETAIL_COLUMNS)


def detail_sums(details: DataFrame, *keys: str, each_line: bool = False) -> DataFrame:
    """Per ``orderid`` (and ``keys``): summed amount, profit and quantity, and line count.

    Sums are NULL when every input is NULL; ``lines`` counts the detail rows. With
    ``each_line`` they stand beside every detail row, whose columns are named ``line_*``.
    """
    rows = keyed_details(details)
    sums = {"amount": F.sum("amount"), "profit": F.sum("profit"), "units": F.sum("quantity"), "lines": F.count(F.lit(1))}
    if each_line:
        per_order = Window.partitionBy("orderid", *keys)
        summed = rows.select("*", *[v.over(per_order).alias(f"order_{name}") for name, v in sums.items()])
        line = [F.col(c).alias(f"line_{c}") for c in DETAIL_COLUMNS]
        return summed.select("orderid", *keys, *[F.col(f"order_{name}").alias(name) for name in sums], *line)
    return rows.groupBy("orderid", *keys).agg(*[v.alias(name) for name, v in sums.items()])


def header_lines(
    headers: DataFrame, details: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, each_line: bool = False
) -> DataFrame:
    """One row per usable header row, carrying the sums over its fact lines.

    ``amount``, ``profit`` and ``units`` sum the row's fact lines (NULL when all are
    NULL); ``lines`` counts them (1 for an order without details). ``total_revenue``,
    ``total_profit`` and ``customer_segment`` describe the whole order. Reports keyed
    by header columns aggregate this instead of the expanded fact lines. With
    ``each_line`` there is one row per fact line, its detail columns named ``line_*``.
    """
    h = valid_headers(headers)
    sums = detail_sums(details, each_line=each_line)
    header_rows = F.count(F.lit(1)).over(Window.partitionBy("orderid", "orderdate"))
    if each_line:  # counted before the lines repeat them, and moved once for both the count and the join
        rows = h.repartition("orderid").withColumn("header_rows", header_rows).join(sums, "orderid", "left")
    else:
        rows = h.join(sums, "orderid", "left").withColumn("header_rows", header_rows)
    total_revenue = F.coalesce(F.col("amount"), F.lit(0)) * F.col("header_rows")
    total_profit = F.coalesce(F.col("profit"), F.lit(0)) * F.col("header_rows")
    return rows.select(
        *HEADER_COLUMNS,
        "amount",
        "profit",
        "units",
        F.coalesce(F.col("lines"), F.lit(1)).alias("lines"),
        total_revenue.alias("total_revenue"),
        total_profit.alias("total_profit"),
        value_segment(total_revenue, threshold).alias("customer_segment"),
        *[c for c in rows.columns if c.startswith("line_")],
    )


def fact_lines(headers: DataFrame, details: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The fact table's rows for all usable headers, conformed to the fact schema."""
    rows = header_lines(headers, details, threshold, each_line=True).drop("amount", "profit", "units", "lines")
    lines = rows.withColumnsRenamed({f"line_{c}": c for c in DETAIL_COLUMNS})
    return conform(lines.withColumn("month", month_of("orderdate")).withColumn("year", year_of("orderdate")), ORDER_FACT)


def order_fact_for_dates(
    headers: DataFrame,
    details: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Fact rows of orders dated ``first_day`` to ``last_day`` inclusive."""
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    in_range = parse_order_date("orderdate").between(first, last)
    return fact_lines(headers.where(in_range), details, threshold)


def daily_order_fact(
    headers: DataFrame, details: DataFrame, run_date: dt.date | str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """One day's fact rows: orders dated the day before ``run_date``.

    A day without orders gives an empty table with the fact schema.
    """
    day = dt.date.fromisoformat(str(run_date)) - dt.timedelta(days=1)
    # Every valid date text contains the ISO day, so this cheap text test is a
    # superset of the real condition that the Parquet scan can apply.
    prefilter = F.col("orderdate").contains(day.isoformat())
    same_day = parse_order_date("orderdate") == F.lit(day)
    return fact_lines(headers.where(prefilter & same_day), details, threshold)


def order_totals(headers: DataFrame, details: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One row per order ``(orderid, orderdate)`` with its totals and label."""
    h = valid_headers(headers).groupBy("orderid", "orderdate").agg(F.count(F.lit(1)).alias("header_rows"))
    sums = detail_sums(details).select("orderid", "amount", "profit")
    totals = h.join(sums, "orderid", "left")
    revenue = (F.coalesce(F.col("amount"), F.lit(0)) * F.col("header_rows")).cast("decimal(38,2)")
    profit = (F.coalesce(F.col("profit"), F.lit(0)) * F.col("header_rows")).cast("decimal(38,2)")
    return totals.select(
        "orderid",
        "orderdate",
        revenue.alias("total_revenue"),
        profit.alias("total_profit"),
        value_segment(revenue, threshold).alias("customer_segment"),
    )
