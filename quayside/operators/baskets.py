"""Market-basket analysis over product subcategories.

A basket is the set of distinct non-NULL subcategories among one order number's
fact lines. Baskets are built by a distinct and a per-order ``collect_set``, whose
partial aggregation keeps one entry per subcategory, so a basket is bounded by the
product catalogue rather than by the order's number of lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.operators.orders import keyed_details, valid_headers
from quayside.session import materialize


def basket_items(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct ``(orderid, item)`` over fact lines with a subcategory."""
    loaded = valid_headers(headers).select("orderid").distinct()
    items = keyed_details(details).where(F.col("subcategory").isNotNull()).select(
        "orderid", F.col("subcategory").alias("item")
    ).distinct()
    return items.join(loaded, "orderid", "left_semi")


def baskets(items: DataFrame) -> DataFrame:
    """One row per non-empty basket: ``orderid`` and the sorted array of its items."""
    return items.groupBy("orderid").agg(F.array_sort(F.collect_set("item")).alias("items"))


def subcategory_pair_affinity(items: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of subcategories bought together.

    Pair occurrences are generated per basket inside the JVM and immediately
    combined by partial aggregation, so the shuffle carries at most one row per
    distinct pair and task.
    """
    b = baskets(items)
    n_baskets = b.agg(F.count(F.lit(1)).alias("_b")).scalar()
    pairs = b.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("items") - 1),
                    lambda i: F.transform(
                        F.slice("items", i + 2, F.greatest(F.size("items") - i - 1, F.lit(0))),
                        lambda other: F.struct(F.col("items")[i].alias("a"), other.alias("b")),
                    ),
                )
            )
        ).alias("pair")
    ).groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("orders"))
    holding = items.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    na = holding.select(F.col("item").alias("a"), F.col("_n").alias("_na"))
    nb = holding.select(F.col("item").alias("b"), F.col("_n").alias("_nb"))
    joined = pairs.join(na, "a").join(nb, "b").withColumn("_B", n_baskets)
    orders, total = F.col("orders").cast("double"), F.col("_B").cast("double")
    support = orders / total
    share_a, share_b = F.col("_na").cast("double") / total, F.col("_nb").cast("double") / total
    return joined.select(
        "a", "b", "orders",
        support.alias("support"),
        (orders / F.col("_na").cast("double")).alias("confidence_ab"),
        (orders / F.col("_nb").cast("double")).alias("confidence_ba"),
        (support / (share_a * share_b)).alias("lift"),
    )


def frequent_subcategory_sets(items: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All item sets contained in at least ``min_support`` of the non-empty baskets (FP-growth)."""
    from pyspark.ml.fpm import FPGrowth

    b = baskets(items)
    n_baskets = b.agg(F.count(F.lit(1)).alias("_b")).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(b)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").alias("size"),
        F.col("freq").alias("orders"),
    ).withColumn("support", F.col("orders").cast("double") / n_baskets.cast("double"))


def subcategory_suggestions(lines: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` subcategories per customer that it has not bought yet, likeliest first.

    ``lines`` has ``customername`` and ``subcategory``; customers without either have no
    row. The score is the share of buyers that also bought the candidate, averaged over
    the subcategories that the customer has. Candidates without a common buyer score
    zero. Ties go to the subcategory with more buyers, then to the smaller name. Each
    customer is scored within one row, so nothing but the purchases is shuffled.
    """
    bought = materialize(lines.select("customername", "subcategory").where("subcategory is not null").distinct())
    named = bought.where("customername is not null").select(F.col("customername").alias("orderid"), F.col("subcategory").alias("item"))
    buyers = bought.groupBy("subcategory").agg(F.count("customername").alias("n"))
    popular = [r["subcategory"] for r in buyers.orderBy(F.desc("n"), "subcategory").collect()]
    place = {item: i for i, item in enumerate(popular)}
    # Per subcategory, the places of those with common buyers and the shares: bounded by the catalogue.
    shares: dict[str, dict[int, float]] = {item: {} for item in popular}
    for r in subcategory_pair_affinity(named).select("a", "b", "confidence_ab", "confidence_ba").collect():
        shares[r["a"]][place[r["b"]]] = r["confidence_ab"]
        shares[r["b"]][place[r["a"]]] = r["confidence_ba"]
    linked = {item: (np.array([*of], np.int64), np.array([*of.values()])) for item, of in shares.items()}

    def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            suggestions = []
            for items in batch.column("items").to_pylist():
                score = np.zeros(len(popular))
                for item in items:
                    others, share = linked[item]
                    score[others] += share
                score = np.round(score / len(items), 12)
                score[[place[item] for item in items]] = -1
                best = np.argsort(-score, kind="stable")[:k]
                suggestions.append([{"subcategory": popular[i], "score": score[i]} for i in best if score[i] >= 0])
            found = pa.array(suggestions, pa.list_(pa.struct([("subcategory", pa.string()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch.column("orderid"), found], ["customername", "found"])

    found = baskets(named).mapInArrow(suggest, "customername string, found array<struct<subcategory: string, score: double>>")
    ranked = found.select("customername", F.posexplode("found").alias("at", "s"))
    return ranked.select("customername", (F.col("at") + 1).alias("rank"), "s.subcategory", "s.score")
