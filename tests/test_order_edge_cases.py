"""Hand-built orders exercising thresholds, NULLs, repeats and date handling."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions.dates import parse_order_date
from quayside.operators import order_quality, orders, sales_reports
from quayside.schemas import ORDER_DETAILS, ORDER_FACT, ORDER_HEADERS

LEAP_DAY = "2024-02-29"


def _headers(spark, rows):
    return spark.createDataFrame([(o, d, "Same Customer", "S", "C") for o, d in rows], ORDER_HEADERS)


def _details(spark, rows):
    def money(v):
        return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))

    return spark.createDataFrame([(o, money(a), money(p), 1, "Cat", "Sub") for o, a, p in rows], ORDER_DETAILS)


def edge_tables(spark):
    headers = _headers(
        spark,
        [
            ("A", LEAP_DAY), ("B", LEAP_DAY), ("C", LEAP_DAY), ("D", LEAP_DAY), ("E", LEAP_DAY), ("E", LEAP_DAY),
            ("F", LEAP_DAY), (None, LEAP_DAY), ("H", "2024-03-01"), ("I", "2024-02-28"), ("J", None),
        ],
    )
    details = _details(
        spark,
        [
            ("A", 600, 50), ("A", 400.01, -20), ("B", 1000, 10), ("D", None, 5), ("D", 20, None), ("E", 600, 1),
            ("F", 10, 1), ("F", 10, 1), (None, 5, 1), ("G", 5, 1), ("H", 5, 1), ("I", 5, 1), ("J", 5, 1),
        ],
    )
    return headers, details


def test_daily_fact_totals_labels_and_rows(spark):
    headers, details = edge_tables(spark)
    fact = orders.daily_order_fact(headers, details, "2024-03-01")
    assert fact.schema.simpleString() == ORDER_FACT.simpleString()
    rows = fact.collect()
    assert len(rows) == 10
    per_order = {}
    for r in rows:
        per_order.setdefault(r.orderid, set()).add((r.total_revenue, r.total_profit, r.customer_segment))
        assert (r.month, r.year) == (2, 2024)
    expected = {
        "A": (Decimal("1000.01"), Decimal("30"), "High Value"),
        "B": (Decimal("1000"), Decimal("10"), "Low Value"),
        "C": (Decimal("0"), Decimal("0"), "Low Value"),
        "D": (Decimal("20"), Decimal("5"), "Low Value"),
        "E": (Decimal("1200"), Decimal("2"), "High Value"),
        "F": (Decimal("20"), Decimal("2"), "Low Value"),
    }
    assert {k: next(iter(v)) for k, v in per_order.items()} == expected
    assert all(len(v) == 1 for v in per_order.values())
    counts = {}
    for r in rows:
        counts[r.orderid] = counts.get(r.orderid, 0) + 1
    assert counts == {"A": 2, "B": 1, "C": 1, "D": 2, "E": 2, "F": 2}
    c_row = [r for r in rows if r.orderid == "C"][0]
    assert c_row.amount is None and c_row.category is None


def test_empty_day_keeps_schema(spark):
    headers, details = edge_tables(spark)
    fact = orders.daily_order_fact(headers, details, "2020-01-01")
    assert fact.schema.simpleString() == ORDER_FACT.simpleString()
    assert fact.count() == 0


def test_window_form_equals_pre_aggregated_totals(spark):
    headers, details = edge_tables(spark)
    from pyspark.sql import Window

    lines = orders.valid_headers(headers).join(orders.keyed_details(details), "orderid", "left")
    w = Window.partitionBy("orderid", "orderdate")
    by_window = lines.select(
        "orderid", F.coalesce(F.sum("amount").over(w), F.lit(0)).cast("decimal(38,2)").alias("t")
    ).distinct()
    by_totals = orders.order_totals(headers, details).select("orderid", F.col("total_revenue").alias("t"))
    assert sorted(by_window.collect()) == sorted(by_totals.collect())


def test_order_date_parse_rules(spark):
    texts = [
        ("2024-02-29",), (" 2024-02-29 ",), ("2024-02-29 13:45:00",), ("2023-02-30",), ("2024-02-29T",),
        ("31/01/2023",), ("20230715",), ("N/A",), ("null",), ("",), ("   ",), (None,), ("junk",), ("01-04-2018",),
    ]
    df = spark.createDataFrame(texts, "t string")
    got = [r.d for r in df.select(parse_order_date("t").alias("d")).collect()]
    day = dt.date(2024, 2, 29)
    assert got == [day, day, day] + [None] * 11
    with_format = df.where(F.col("t") == "01-04-2018").select(parse_order_date("t", "dd-MM-yyyy").alias("d"))
    assert with_format.first().d == dt.date(2018, 4, 1)


def test_header_validation_reasons_and_repeats(spark):
    # Made-up header rows for the test.
    rows = [
        ("X1", "2024-01-01", "n", "s", "c"),
        ("X1", "2024-01-01", "n", "s", "c"),
        ("X1", "2024-01-01", "n", "s", "c"),
        (None, "2024-01-01", "n", "s", "c"),
        ("  ", "2024-01-01", "n", "s", "c"),
        ("X2", None, None, None, None),
        ("X2", None, None, None, None),
        ("X3", "2024-13-01", "n", "s", "c"),
        ("X4", "2024-01-02", None, None, None),
        ("X4", "2024-01-02", None, None, None),
    ]
    headers = spark.createDataFrame(rows, ORDER_HEADERS)
    clean, quarantined = order_quality.validate_headers(headers)
    reasons = sorted((r.orderid or "-", r.reason) for r in quarantined.collect())
    assert reasons == sorted(
        [
            ("X1", "repeated_row"), ("X1", "repeated_row"), ("-", "missing_orderid"), ("  ", "missing_orderid"),
            ("X2", "missing_date"), ("X2", "missing_date"), ("X3", "invalid_date"), ("X4", "repeated_row"),
        ]
    )
    assert clean.count() + quarantined.count() == headers.count()


def test_detail_validation_reasons(spark):
    headers, details = edge_tables(spark)
    clean, quarantined = order_quality.validate_details(details, headers)
    reasons = sorted((r.orderid or "-", r.reason) for r in quarantined.collect())
    assert reasons == [("-", "missing_orderid"), ("D", "missing_amount"), ("F", "repeated_row"), ("G", "orphan")]
    assert clean.count() + quarantined.count() == details.count()


def test_segment_summary_counts_each_order_once(spark):
    headers, details = edge_tables(spark)
    lines = orders.header_lines(headers, details)
    summary = {r.customer_segment: r for r in sales_reports.segment_summary(lines).collect()}
    assert summary["High Value"].orders == 2
    assert summary["High Value"].revenue == Decimal("2200.01")


def test_rfm_scores_match_brute_force(spark):
    import random

    rng = random.Random(3)
    # Made-up customers with many ties in every measure.
    rows = [(f"c{i}", rng.choice([1, 2, 2, 3]), Decimal(rng.choice([0, 5, 5, 10, 20]))) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, f bigint, m decimal(38,2)")
    from quayside.operators.ranking import count_strictly_below_each

    for ranges in (None, 1, 7):
        got = {r.name: r.below for r in count_strictly_below_each(df, "name", {"below": F.col("m")}, ranges).collect()}
        for name, _, m in rows:
            assert got[name] == sum(1 for _, _, other in rows if other < m)


def test_fused_ranks_match_brute_force(spark):
    import random

    from quayside.operators.ranking import count_strictly_below_each

    rng = random.Random(5)
    # Made-up rows with ties, a negative measure and decimals.
    rows = [(f"k{i}", rng.randint(-5, 5), Decimal(rng.choice(["0.10", "0.25", "1.00", "7.50"]))) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, a int, m decimal(38,2)")
    got = {r.k: (r.ba, r.bm) for r in count_strictly_below_each(df, "k", {"ba": F.col("a"), "bm": F.col("m")}, 5).collect()}
    for k, a, m in rows:
        assert got[k] == (sum(1 for _, x, _ in rows if x < a), sum(1 for _, _, y in rows if y < m))
