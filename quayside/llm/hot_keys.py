"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000
PIECES = 100


def join_counted(rows: DataFrame, per_key: DataFrame, keys: list[str], total: int, how: str = "inner", distinct: bool = False) -> DataFrame:
    """``rows`` joined to ``per_key`` on ``keys``, with frequent keys dealt to ``PIECES`` tasks.

    ``per_key`` has one row per key, with the number ``n`` of its rows among ``total``.
    Keys with more than one in ``HOT_KEYS`` of all rows are fewer than ``HOT_KEYS``, so
    they can be broadcast to mark their rows, and repeated for each piece. ``how`` is
    ``inner`` or ``left_semi``; ``distinct`` drops repeated rows without another shuffle.
    Keys must not be null.
    """
    hot = F.col("n") > total // HOT_KEYS
    marked = rows.join(F.broadcast(per_key.where(hot).select(*keys, F.lit(True).alias("hot"))), keys, "left")
    piece = F.when(F.col("hot"), F.pmod(F.xxhash64(*rows.columns), F.lit(PIECES))).otherwise(F.lit(0))
    pieces = F.when(hot, F.sequence(F.lit(0).cast("long"), F.lit(PIECES - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    dealt = per_key.withColumn("piece", F.explode(pieces)).drop("n")
    joined = marked.select(*rows.columns, piece.cast("long").alias("piece")).join(dealt, [*keys, "piece"], how)
    return (joined.distinct() if distinct else joined).drop("piece")
