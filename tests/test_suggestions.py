"""Subcategory suggestions against a plain computation and against held-out purchases."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from quayside.operators.baskets import subcategory_suggestions
from quayside.operators.orders import fact_lines
from quayside.sources.tables import read_order_details, read_order_headers


def _plain(rows, k):
    buyers, own = defaultdict(set), defaultdict(set)
    for customer, item in rows:
        if item is not None:
            buyers[item] |= {customer} - {None}
            if customer is not None:
                own[customer].add(item)
    for customer, items in own.items():
        scores = {
            s: round(sum(len(buyers[o] & buyers[s]) / len(buyers[o]) for o in items) / len(items), 9) for s in buyers.keys() - items
        }
        for rank, s in enumerate(sorted(scores, key=lambda s: (-scores[s], -len(buyers[s]), s))[:k], 1):
            yield customer, rank, s, scores[s]


def test_suggestions_equal_plain_computation(spark):
    rows = [
        ("ann", "pens"), ("ann", "pens"), ("ann", "ink"), ("bo", "pens"), ("bo", "paper"), ("cy", "ink"), ("cy", "pens"), ("cy", "glue"),
        ("di", "lamps"), ("ed", None), (None, "desks"), (None, None), ("all", "pens"), ("fay", "lamps"), ("", "paper"),
    ]
    lines = spark.createDataFrame(rows, "customername string, subcategory string")
    for k in (1, 3, 10):
        got = [(r[0], r[1], r[2], round(r[3], 9)) for r in subcategory_suggestions(lines, k).collect()]
        assert sorted(got) == sorted(_plain(rows, k))
    assert subcategory_suggestions(lines.limit(0)).collect() == []
    assert subcategory_suggestions(lines.where("subcategory = 'pens'")).collect() == []  # nothing left to suggest


def test_customers_are_not_joined_to_their_candidates(spark):
    lines = spark.createDataFrame([("ann", "pens"), ("bo", "pens"), ("bo", "ink")], "customername string, subcategory string")
    assert "Join" not in subcategory_suggestions(lines)._jdf.queryExecution().toString()


def test_suggestions_foresee_purchases_better_than_chance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = fact_lines(read_order_headers(spark, folder), read_order_details(spark, folder)).select("customername", "orderdate", "subcategory")
    rows = lines.where("customername is not null and subcategory is not null and orderdate is not null").distinct().toPandas()
    latest = rows["orderdate"] == rows.groupby("customername")["orderdate"].transform("max")
    before, after = rows[~latest], rows[latest].groupby("customername")["subcategory"].agg(set)
    past = before.groupby("customername")["subcategory"].agg(set)
    found = subcategory_suggestions(spark.createDataFrame(before[["customername", "subcategory"]])).groupBy("customername").agg(F.collect_set("subcategory")).collect()
    hits, chance, known = 0, 0.0, before["subcategory"].nunique()
    for customer, suggested in found:
        new = after[customer] - past[customer]
        hits += len(new & set(suggested))
        chance += len(new) * len(suggested) / (known - len(past[customer]))
    assert hits > 1.5 * chance
