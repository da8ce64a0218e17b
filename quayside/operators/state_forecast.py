"""Weekly revenue per delivery state and in total, forecast so that states add up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from quayside.session import materialize

LEVEL_DAYS = 56  # days that give a series its present level
YEAR_DAYS = 364  # whole weeks, so weekdays match


def delivery_state_forecast(header_lines: DataFrame, as_of: dt.date | str | None = None, weeks: int = 8, own_weight: float = 0.2) -> DataFrame:
    """Expected revenue of the ``weeks`` weeks after ``as_of`` for every state and in total.

    A series goes on at its mean weekly revenue of the last eight weeks, times a seasonal
    factor: how revenue moved over the same weeks of earlier years, as three-week means. The
    total uses its own factor. A state mixes its own, by at most ``own_weight``, with the
    total's. State forecasts are then scaled to add up to the total's. Lines after
    ``as_of`` (default: the newest order date) change nothing.
    """
    daily = header_lines.groupBy("state", "orderdate").agg(F.sum("amount").cast("double").alias("amount"))
    daily = materialize(daily)
    as_of = F.lit(as_of).cast("date") if as_of else F.lit(daily.agg(F.max("orderdate")).first()[0]).cast("date")
    known = daily.where(F.col("orderdate") <= as_of).withColumn("ago", F.datediff(as_of, "orderdate"))
    amount, ahead = F.coalesce("amount", F.lit(0.0)), F.sequence(F.lit(1), F.lit(weeks))
    level = known.groupBy("state").agg((F.sum(F.when(F.col("ago") < LEVEL_DAYS, amount).otherwise(0.0)) * 7 / LEVEL_DAYS).alias("level"))

    # Earlier years count from when their eight weeks before are complete.
    years = F.floor((F.max("ago") - (LEVEL_DAYS - 1)) / YEAR_DAYS)
    reach = known.agg(F.greatest(years, F.lit(0)).cast("int").alias("years"))
    past = known.crossJoin(F.broadcast(reach)).where("years > 0").select("state", amount.alias("amount"), "ago", F.explode(F.sequence(F.lit(1), "years")).alias("year"))
    past = past.withColumn("day", F.col("year") * YEAR_DAYS - F.col("ago")).where(F.col("day").between(1 - LEVEL_DAYS, 7 * weeks + 7))
    around = F.col("day").between(7 * F.col("week") - 13, 7 * F.col("week") + 7)
    moved = past.select("*", F.explode(ahead).alias("week")).groupBy("state", "week").agg(
        (F.sum(F.when(F.col("day") <= 0, F.col("amount"))) * 7 / LEVEL_DAYS).alias("before"),
        (F.sum(F.when(around & (F.col("day") > 0), F.col("amount"))) / F.when(F.col("week") == 1, 2).otherwise(3)).alias("after"),
    ).na.fill(0.0, ["before", "after"])
    overall = moved.groupBy("week").agg(F.sum("before").alias("_before"), F.sum("after").alias("_after"))
    factor = F.when((F.col("_before") > 0) & (F.col("_after") > 0), F.col("_after") / F.col("_before")).otherwise(1.0)
    overall = overall.select("week", factor.alias("factor"))

    rows = level.select("*", F.explode(ahead).alias("week")).join(F.broadcast(overall), "week", "left").na.fill(1.0, ["factor"])  # one row per week
    own = moved.withColumnRenamed("state", "_state").withColumnRenamed("week", "_week")
    rows = rows.join(own, F.col("state").eqNullSafe(F.col("_state")) & (F.col("week") == F.col("_week")), "left")
    own_factor = F.when((F.col("before") > 0) & (F.col("after") > 0), F.least(F.col("after") / F.col("before"), 3 * F.col("factor"))).otherwise(F.col("factor"))
    mixed = F.greatest("level", F.lit(0.0)) * (own_weight * own_factor + (1 - own_weight) * F.col("factor"))
    states = materialize(rows.select("week", "state", mixed.alias("own"), "level", "factor"))

    totals = states.groupBy("week").agg(F.greatest(F.sum("level") * F.max("factor"), F.lit(0.0)).alias("total"), F.sum("own").alias("_sum"))
    scaled = states.join(F.broadcast(totals), "week").select(
        F.lit("state").alias("level"), "state", "week", F.coalesce(F.try_divide(F.col("own") * F.col("total"), F.col("_sum")), F.lit(0.0)).alias("revenue")
    )
    reached = F.when(F.col("_sum") > 0, F.col("total")).otherwise(0.0)
    total = totals.select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("state"), "week", reached.alias("revenue"))
    return scaled.union(total).select("level", "state", "week", F.date_add(as_of, 7 * F.col("week") - 6).alias("week_start"), "revenue")
