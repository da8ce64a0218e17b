"""Order lines for outside readers, in which month and place never single out a few customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from quayside.functions.dates import month_of, year_of
from quayside.functions.text import folded_name
from quayside.operators.orders import keyed_details, valid_headers
from quayside.schemas import MONEY
from quayside.session import materialize

PLACE = ["year", "month", "state", "city"]
# What a released line still tells of its place, from finest to coarsest.
LEVELS = {"city": PLACE, "state": PLACE[:3], "none": PLACE[:2]}


def release_levels(orders: DataFrame, k: int) -> DataFrame:
    """The finest level at which each month and city shares its group with ``k`` customers.

    Spellings of one name are one customer, and NULL is none. What a level releases no longer
    counts at the next. Months and cities that stay too small at every level are left out.
    NULL is a state and city like any other, so places are compared as structs, where NULLs
    are equal.
    """
    names = orders.select(*PLACE, "customername").distinct()
    rest = names.select(*PLACE, folded_name(F.col("customername")).alias("customer"))
    released = []
    for level, keys in LEVELS.items():
        grouped = rest.withColumn("group", F.struct(*keys))
        if level == "city":
            grouped = materialize(grouped)
        counts = grouped.groupBy("group").agg(F.count_distinct("customer").alias("customers"))
        judged = materialize(grouped.join(counts, "group"))
        released.append(judged.where(F.col("customers") >= k).select(F.struct(*PLACE).alias("place"), F.lit(level).alias("level")).distinct())
        rest = judged.where(F.col("customers") < k).select(*PLACE, "customer")
    return reduce(DataFrame.union, released)


def anonymized_lines(headers: DataFrame, details: DataFrame, k: int = 5) -> DataFrame:
    """Order lines without names, order numbers and days, at the finest place that hides each customer.

    A line keeps its city where at least ``k`` customers ordered in that city and month,
    otherwise its state or only its month by the same rule, and is withheld if none holds.
    Levels are settled on orders, before these are joined to their lines.
    """
    orders = valid_headers(headers).withColumn("year", year_of("orderdate")).withColumn("month", month_of("orderdate"))
    kept = orders.withColumn("place", F.struct(*PLACE)).join(release_levels(orders, k), "place")
    lines = kept.select("orderid", *PLACE, "level").join(keyed_details(details), "orderid", "left")
    return lines.select(
        "year",
        "month",
        F.when(F.col("level") != "none", F.col("state")).alias("state"),
        F.when(F.col("level") == "city", F.col("city")).alias("city"),
        "level",
        "category",
        "subcategory",
        "quantity",
        F.col("amount").cast(MONEY).alias("amount"),
        F.col("profit").cast(MONEY).alias("profit"),
    )
