"""What becomes of customers over time: reorder odds, misspelt names, delivery addresses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from quayside.functions.text import folded_name
from quayside.operators.orders import valid_headers


def customer_reorder_survival(headers: DataFrame) -> DataFrame:
    """How likely a customer is to have ordered again a number of days after its first order.

    The Kaplan-Meier estimate: customers who have not reordered yet count as long as they
    have been observed. One row per number of days after which someone reordered.
    """
    days = valid_headers(headers).where(F.col("customername").isNotNull()).select("customername", "orderdate").distinct()
    in_order = Window.partitionBy("customername").orderBy("orderdate")
    first_two = days.withColumn("_nth", F.row_number().over(in_order)).where("_nth <= 2")
    waits = first_two.groupBy("customername").agg(F.min("orderdate").alias("_first"), F.max(F.when(F.col("_nth") == 2, F.col("orderdate"))).alias("_second"))
    newest = days.agg(F.max("orderdate").alias("_newest"))
    observed = waits.crossJoin(F.broadcast(newest)).select(  # one row
        F.datediff(F.coalesce("_second", "_newest"), "_first").alias("days"), F.col("_second").isNotNull().cast("bigint").alias("_again")
    )
    per_day = observed.groupBy("days").agg(F.count(F.lit(1)).alias("_ended"), F.sum("_again").alias("reorders"))
    # One row per number of days from here on, so one task can hold them in order.
    later, sooner = Window.orderBy(F.desc("days")), Window.orderBy("days")
    at_risk = per_day.withColumn("at_risk", F.sum("_ended").over(later)).where("reorders > 0")
    waiting = F.product(1 - F.col("reorders") / F.col("at_risk")).over(sooner)
    return at_risk.select("days", "at_risk", "reorders", (1 - waiting).alias("reorder_probability"))


def _without_one_letter(names: DataFrame, prefix: str) -> DataFrame:
    """Each name whole (``at`` 0) and with every single character left out in turn."""
    name = F.col("normalized")
    whole = F.struct(name.alias("rest"), F.lit(0).alias("at"), F.lit("").alias("letter"))

    def cut(i):
        return F.struct(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))).alias("rest"), i.alias("at"), F.substring(name, i, F.lit(1)).alias("letter"))

    shortened = F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), cut)).otherwise(F.array().cast("array<struct<rest:string,at:int,letter:string>>"))
    cuts = names.select(F.col("normalized").alias(f"{prefix}name"), F.col("orders").alias(f"{prefix}orders"), F.inline(F.concat(F.array(whole), shortened)))
    return cuts.withColumnsRenamed({"at": f"{prefix}at", "letter": f"{prefix}letter"})


def customer_name_typos(headers: DataFrame, min_ratio: float = 5) -> DataFrame:
    """Names one slip away from a name with at least ``min_ratio`` times as many orders.

    A slip inserts, leaves out or replaces a character, or swaps two neighbours. Names one
    slip apart are equal once a character is left out of one or both, so they meet in an
    equi-join on what is left; where the characters stood tells real slips from others.
    Spellings that differ in case, spacing or Unicode form count as one name.
    """
    orders = headers.where(F.col("orderid").isNotNull() & F.col("customername").isNotNull()).select("customername", "orderid").distinct()
    folded = orders.groupBy("customername").agg(F.count(F.lit(1))).select("customername", folded_name(F.col("customername")).alias("normalized"))
    names = orders.join(folded, "customername").groupBy("normalized").agg(F.count_distinct("orderid").alias("orders"))
    rare, frequent = _without_one_letter(names, ""), _without_one_letter(names.where(F.col("orders") >= min_ratio), "likely_")
    at, likely_at = F.col("at"), F.col("likely_at")
    one_left_out = (at == 0) != (likely_at == 0)
    replaced = (at == likely_at) & (at > 0)
    swapped = (at > 0) & (likely_at > 0) & (F.abs(at - likely_at) == 1) & (F.col("letter") == F.col("likely_letter"))
    pairs = rare.join(frequent, "rest").where((one_left_out | replaced | swapped) & (F.col("name") != F.col("likely_name")))
    pairs = pairs.where(F.col("likely_orders") >= F.col("orders") * F.lit(min_ratio))
    return pairs.select("name", "likely_name", F.col("orders").alias("name_orders"), "likely_orders").distinct()


ADDRESS_HISTORY = "customername string, state string, city string, valid_from date, valid_to date, is_current boolean"


def daily_addresses(headers: DataFrame) -> DataFrame:
    """``customername, orderdate, address``: where each customer's last order of a day went.

    Orders whose rows disagree about the address are passed over.
    """
    known = valid_headers(headers).where(F.col("customername").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull())
    address = F.struct("state", "city")
    orders = known.groupBy("customername", "orderdate", "orderid").agg(F.min(address).alias("address"), F.max(address).alias("_other"))
    return orders.where("address = _other").groupBy("customername", "orderdate").agg(F.max_by("address", "orderid").alias("address"))


def merge_addresses(history: DataFrame, headers: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The address history after taking in all orders dated ``first_day`` to ``last_day``.

    Periods that began on those days are replaced by what the orders say, so merging the
    same export again changes nothing; a period ends where the customer's next one begins.
    """
    elsewhere = history.where(~F.col("valid_from").between(first_day, last_day))
    before = elsewhere.select("customername", F.col("valid_from").alias("orderdate"), F.struct("state", "city").alias("address"))
    in_order = Window.partitionBy("customername").orderBy("orderdate")  # at most one row per customer and day
    days = before.unionByName(daily_addresses(headers)).withColumn("_previous", F.lag("address").over(in_order))
    starts = days.where(F.col("_previous").isNull() | (F.col("address") != F.col("_previous")))
    ends = F.lead("orderdate").over(in_order)
    return starts.select("customername", "address.*", F.col("orderdate").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"))
