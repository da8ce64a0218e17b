"""Exact global ranks without moving a whole table into one task.

A global ordered window would rank all rows in a single partition. Here the distinct
values are dealt over tasks by ranges, ranked inside their range, and raised by the
number of rows in the ranges before. The only step that sees all ranges works on one
row per measure and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quayside.session import materialize


def count_strictly_below_each(df: DataFrame, key: str, measures: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """``df`` plus one column per measure: how many rows have a strictly smaller value.

    All measures are ranked in one pass over (measure, value) rows, in as many ranges as
    the session has shuffle partitions unless ``ranges`` is given. ``key`` must be unique
    per row. Rows with a NULL value get NULL and are not counted. Values are compared as
    ``decimal(38,6)``, exact for integer and decimal measures with up to six fractional
    digits.
    """
    names = list(measures)
    pairs = F.array(*[F.struct(F.lit(n).alias("m"), c.cast("decimal(38,6)").alias("v")) for n, c in measures.items()])
    long = df.select(key, F.inline(pairs)).where(F.col("v").isNotNull())
    vals = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("_n"))
    dealt = vals.repartitionByRange(ranges, "m", "v") if ranges else vals.repartitionByRange("m", "v")
    # Saved, so that both uses below see the same ranges.
    ranged = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    before_in_range = Window.partitionBy("m", "_range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before_in_range), F.lit(0)))
    earlier = Window.partitionBy("m").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("m", "_range").agg(F.sum("_n").alias("_rows")).select(
        "m", "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    # At most (measures + ranges) rows.
    counted = local.join(F.broadcast(offsets), ["m", "_range"]).select("m", "v", (F.col("_offset") + F.col("_before")).alias("_below"))
    per_key = long.join(counted, ["m", "v"]).groupBy(key).pivot("m", names).agg(F.first("_below"))
    return df.join(per_key, key, "left")
