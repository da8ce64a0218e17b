"""Customer data that expires or leaves the company, against plain Python on made-up orders."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import fold_name
from quayside.operators.anonymized_extract import anonymized_lines
from quayside.operators.orders import fact_lines
from quayside.plans.customer_expiry import expire_customers
from quayside.plans.order_load import read_order_fact, write_order_fact_history

HEADERS = "orderid string, orderdate string, customername string, state string, city string"
DETAILS = "orderid string, amount decimal(12,2), profit decimal(12,2), quantity long, category string, subcategory string"


@pytest.fixture(scope="module")
def orders(spark):
    """Made-up orders: names in several spellings, NULL names and places, repeated headers, orders without lines."""
    pick = random.Random(4)
    names = ["Ann Lee", "ann  lee", "Bo", "BO ", "Cy", "Di", "É. Fox", "é. fox", "Gus", None]
    headers = []
    for i in range(160):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=pick.choice((0, 1, 40, 400, 800, 801)))
        headers.append((f"SO{i}", day.isoformat(), pick.choice(names[: 4 if day.year == 2021 else None]), pick.choice("ST") if i % 9 else None, pick.choice("xyz") if i % 7 else None))
    headers += headers[:5] + [("SO900", "junk", "Bo", "S", "x"), (None, "2021-01-01", "Bo", "S", "x"), ("SO901", "2021-01-01", "Old Customer", "S", "x")]
    details = [(f"SO{i}", Decimal(pick.randint(1, 2000)), Decimal(i), i % 5, "Toys", "Cars") for i in range(0, 160, 2) for _ in range(1 + i % 3)]
    return spark.createDataFrame(headers, HEADERS), spark.createDataFrame(details, DETAILS)


def _files(spark, path):
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return {r["path"] for r in listed.select("path").collect()}


def test_names_without_recent_orders_leave_the_table(spark, orders, tmp_path):
    path = str(tmp_path / "fact")
    write_order_fact_history(*orders, path)
    before, files = [r.asDict() for r in read_order_fact(spark, path).collect()], _files(spark, path)
    newest = defaultdict(lambda: dt.date.min)
    for r in before:
        if r["customername"]:
            newest[fold_name(r["customername"])] = max(newest[fold_name(r["customername"])], r["orderdate"])
    limit = max(r["orderdate"] for r in before) - dt.timedelta(days=390)
    gone = {name for name, last in newest.items() if last < limit}
    assert gone and len(gone) < len(newest)
    expected, days = Counter(), set()
    for r in before:
        if r["customername"] and fold_name(r["customername"]) in gone:
            days.add(r["orderdate"])
            r |= {"customername": None, "city": None}
        expected[tuple(r.values())] += 1
    assert expire_customers(spark, path, 390) == sorted(days)
    after = _files(spark, path)
    assert Counter(map(tuple, read_order_fact(spark, path).collect())) == expected
    # Other days keep their very files, the rewritten days none of their old ones.
    assert {f for f in files if not any(f"={d}/" in f for d in days)} == files & after
    assert expire_customers(spark, path, 390) == [] and _files(spark, path) == after


def test_an_empty_fact_table_has_nothing_to_expire(spark, orders, tmp_path):
    path = str(tmp_path / "fact")
    fact_lines(orders[0].limit(0), orders[1]).write.parquet(path)
    assert expire_customers(spark, path) == []


@pytest.mark.parametrize("k", [1, 3, 5, 9])
def test_released_places_hide_every_customer(orders, k):
    lines = [r.asDict() for r in fact_lines(*orders).collect()]
    expected = Counter()
    for level, n in (("city", 4), ("state", 3), ("none", 2)):
        groups = defaultdict(list)
        for r in lines:
            groups[(r["year"], r["month"], r["state"], r["city"])[:n]].append(r)
        lines = []
        for place, rows in groups.items():
            if len({fold_name(r["customername"]) for r in rows if r["customername"]}) < k:
                lines += rows
                continue
            for r in rows:
                values = (r["category"], r["subcategory"], r["quantity"], r["amount"], r["profit"])
                expected[(*place, *[None] * (4 - n), level, *values)] += 1
    got = anonymized_lines(*orders, k)
    assert Counter(map(tuple, got.collect())) == expected
    assert bool(expected) == (k < 9)  # there are fewer than nine customers
    assert got.columns == ["year", "month", "state", "city", "level", "category", "subcategory", "quantity", "amount", "profit"]
    assert anonymized_lines(orders[0].where(F.lit(False)), orders[1], k).count() == 0
