"""Whole tables after daily loads, reloads and reprocessing, and reports in odd settings."""

import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.payload import encode_reading, typed_readings
from quayside.operators import device_reports, sales_reports
from quayside.operators.messages import device_id_variants
from quayside.operators.orders import header_lines
from quayside.operators.spellings import standardize_spellings
from quayside.plans import order_load
from quayside.schemas import ORDER_FACT
from quayside.sinks.tables import table_rows


@pytest.fixture
def orders(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-05"]
    headers = spark.createDataFrame(
        [(f"SO{i}", d, "Ann", "S", "C") for i, d in enumerate(days)], "orderid string, orderdate string, customername string, state string, city string"
    )
    details = spark.createDataFrame(
        [(f"SO{i}", Decimal(10 + i), Decimal(1), 1, "Toys", "Cars") for i in range(4)],
        "orderid string, amount decimal(12,2), profit decimal(12,2), quantity long, category string, subcategory string",
    )
    return headers, details


def _days(spark, table):
    return Counter(str(r["orderdate"]) for r in table_rows(spark, table, ORDER_FACT).select("orderdate").collect())


def test_daily_loads_and_a_reload_share_one_table(spark, orders):
    headers, details = orders
    table = f"loads_{uuid.uuid4().hex[:8]}.fact"
    for run_date in ("2024-01-02", "2024-01-03", "2024-01-04", "2024-01-06"):
        order_load.load_daily_order_fact(headers, details, run_date, table)
    assert _days(spark, table) == {"2024-01-01": 1, "2024-01-02": 1, "2024-01-03": 1, "2024-01-05": 1}
    kept = headers.where("orderdate <> '2024-01-03'")  # the source has lost a day since
    for _ in range(2):
        order_load.reload_order_fact(kept, details, "2024-01-02", "2024-01-04", table)
        assert _days(spark, table) == {"2024-01-01": 1, "2024-01-02": 1, "2024-01-05": 1}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_repair_rewrites_exactly_the_days_that_differ(spark, orders):
    headers, details = orders
    table = f"repair_{uuid.uuid4().hex[:8]}.fact"
    for run_date in ("2024-01-02", "2024-01-03", "2024-01-03", "2024-01-04"):
        order_load.load_daily_order_fact(headers, details, run_date, table)
    # Since then one order has left the source, and another has lost its state.
    moved = F.when(F.col("orderid") != "SO0", F.col("state"))
    present = headers.where("orderid <> 'SO2'").withColumn("state", moved)
    wrong = [dt.date(2024, 1, d) for d in (1, 2, 3, 5)]
    assert order_load.repair_order_fact(present, details, table) == wrong
    assert _days(spark, table) == {"2024-01-01": 1, "2024-01-02": 1, "2024-01-05": 1}
    assert order_load.repair_order_fact(present, details, table) == []
    order_load.load_daily_order_fact(headers, details, "2024-01-04", table)
    assert order_load.repair_order_fact(headers, details, table) == [dt.date(2024, 1, 1)]


def test_each_name_takes_its_commonest_spelling(spark):
    # Made-up names: case, inner blanks and a decomposed accent tell the spellings apart.
    names = ["Zo\u00eb  Lee", "Zoe\u0308 lee", "Zoe\u0308 lee", "ann", "Ann", None, "", "Bo"]
    rows = spark.createDataFrame([(i, n, "X") for i, n in enumerate(names)], "id int, state string, city string")
    once = standardize_spellings(rows, ("state", "city"))
    assert once.columns == rows.columns
    expected = ["Zoe\u0308 lee"] * 3 + ["Ann", "Ann", None, "", "Bo"]
    assert [r["state"] for r in once.orderBy("id").collect()] == expected
    again = standardize_spellings(once, ("state", "city"))
    assert again.orderBy("id").collect() == once.orderBy("id").collect()


def test_recency_counts_from_the_newest_order_even_without_a_name(spark, orders):
    headers, details = orders
    newer = spark.createDataFrame([("SO9", "2024-01-14", None, "S", "C")], headers.schema)
    scores = sales_reports.customer_rfm_scores(header_lines(headers.union(newer), details)).collect()
    assert [r["recency_days"] for r in scores] == [10]


def test_change_on_the_previous_month_skips_gaps(spark, orders):
    headers, details = orders
    months = headers.withColumn("orderdate", F.element_at(F.array(*map(F.lit, ("2023-12-05", "2024-01-05", "2024-03-05", "2024-04-05"))), F.substring("orderid", 3, 1).cast("int") + 1))
    trend = sales_reports.monthly_sales_trend(header_lines(months, details)).orderBy("year", "month").collect()
    assert [r["revenue_change"] for r in trend] == [None, 1, None, 1]


def test_comfort_days_are_utc_days_in_any_session(spark):
    readings = spark.sql("SELECT 'd' AS device_id, timestamp_seconds(1704067200) AS timestamp, 20.0D AS temperature, 40.0D AS humidity")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert device_reports.device_humidity_comfort_hours(readings).first()["day"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_published_nan_measure_reads_back_as_nan(spark):
    row = spark.sql("SELECT 'd' AS id, timestamp_seconds(1704067200) AS ts, double('NaN') AS t, 40.0D AS h")
    message = row.select(encode_reading(F.col("id"), F.col("ts"), F.col("t"), F.col("h")).alias("value"))
    back = typed_readings(message).first()
    assert b'"temperature":NaN' in bytes(message.first()["value"])
    assert back["temperature"] != back["temperature"] and back["humidity"] == 40.0


def test_device_id_variants_fold_case_blanks_and_invisible_characters(spark):
    # Made-up spellings: a zero-width space and blanks hide in the first device's ids.
    ids = ["dev_1", "DEV_1", "de\u200bv_1", " dev_1", "dev_1", "dev_2", None]
    found = device_id_variants(spark.createDataFrame([(i,) for i in ids], "device_id string")).collect()
    assert [(r["normalized"], r["variants"], r["messages"]) for r in found] == [("dev_1", 4, 5)]
