"""Removing the personal data of customers who stopped ordering long ago."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.functions.text import folded_name
from quayside.plans.order_load import FACT_PARTITIONS, read_order_fact


def expired_names(fact: DataFrame, before: dt.date) -> DataFrame:
    """Every spelling of the names whose newest order, under any spelling, is older than ``before``."""
    newest = fact.where("customername is not null").groupBy("customername").agg(F.max("orderdate").alias("newest"))
    person = Window.partitionBy("folded")
    folded = newest.withColumn("folded", folded_name(F.col("customername"))).withColumn("newest", F.max("newest").over(person))
    return folded.where(F.col("newest") < F.lit(before)).select("customername")


def expire_customers(spark: SparkSession, path: str, keep_days: int = 730, as_of: dt.date | None = None) -> list[dt.date]:
    """Blank name and city on the fact lines of customers without an order for over ``keep_days``.

    ``path`` holds the fact table, partitioned by order date; the days rewritten are
    returned. Only days with such customers are rewritten, each replacing its old files, and
    all amounts stay, so sales totals do not change. A second run finds no name left to
    remove. ``as_of`` defaults to the table's newest order date. Names are worked out anew
    for each step instead of being saved, so that no copy of them outlives the run.
    """
    fact = read_order_fact(spark, path)
    as_of = as_of or fact.agg(F.max("orderdate")).first()[0]
    if as_of is None:
        return []
    names = expired_names(fact, as_of - dt.timedelta(days=keep_days))
    days = sorted(d for (d,) in fact.join(names, "customername", "left_semi").select("orderdate").distinct().collect())
    if days:
        old = fact.where(F.col("orderdate").isin(days))
        # Lines without a name, ever more of them over time, need no look at the names.
        named = old.where("customername is not null").join(names.withColumn("expired", F.lit(True)), "customername", "left")
        blanked = {c: F.when(F.col("expired").isNull(), F.col(c)).alias(c) for c in ("customername", "city")}
        rows = named.select(*[blanked.get(c, F.col(c)) for c in fact.columns]).union(old.where("customername is null"))
        writer = rows.hint("rebalance", *FACT_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*FACT_PARTITIONS).parquet(path)
    return days
