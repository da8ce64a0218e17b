"""Hand-built sensor messages: parsing, rejection reasons, publishing and approximations."""

import datetime as dt
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import fold_identifier, fold_name
from quayside.jobs import orders as order_jobs
from quayside.jobs import sensors as sensor_jobs
from quayside.operators import messages, readings
from quayside.schemas import SENSOR_MESSAGES

UTC = dt.timezone.utc

# Made-up message bodies covering the payload rules; expected typed row and reason.
CASES = [
    ('{"device_id":"d","timestamp":1704067199.999,"temperature":20,"humidity":40.5,"x":1}',
     ("d", dt.datetime(2023, 12, 31, 23, 59, 59), 20.0, 40.5, 2023, 12, 31), None),
    ('{"device_id":"d","timestamp":1704067200}', ("d", dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), None),
    ('{"device_id":7,"timestamp":1704067200}', ("7", dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), None),
    ('{"device_id":"d","timestamp":-0.5}', ("d", dt.datetime(1970, 1, 1), None, None, 1970, 1, 1), None),
    ('{"device_id":"d","timestamp":1704067200,"temperature":"21.5","humidity":50}',
     ("d", dt.datetime(2024, 1, 1), None, 50.0, 2024, 1, 1), "malformed"),
    ('{"device_id":"d","timestamp":1704067200,"temperature":"NaN"}',
     ("d", dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), "malformed"),
    ('{"device_id":"d","timestamp":NaN}', ("d", None, None, None, None, None, None), "bad_timestamp"),
    ('{"device_id":"d","timestamp":1704067199000}', ("d", None, None, None, None, None, None), "bad_timestamp"),
    ('{"device_id":true,"timestamp":1704067200}', (None, dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), "malformed"),
    ('{"device_id":{"a":1},"timestamp":1704067200}', (None, dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), "malformed"),
    ('{"device_id":["x"],"timestamp":1704067200}', (None, dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), "malformed"),
    ('{"device_id":"d","timestamp":1704067200} trailing', (None,) * 7, "malformed"),
    ('{"device_id":"d","timestamp":1704067200}{"device_id":"e"}', (None,) * 7, "malformed"),
    ('{"device_id":"d","timestamp":1704067200}]', (None,) * 7, "malformed"),
    ('{"device_id":"d","timestamp":1704067200}] x', (None,) * 7, "malformed"),
    ('{"device_id":"d","timestamp":1704067200},"x":1', (None,) * 7, "malformed"),
    ('{"device_id":"d","timestamp":1704067200,"x":{"y":[1]}} \n', ("d", dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), None),
    ("{'device_id':'d','timestamp':1704067200}", (None,) * 7, "malformed"),
    ('{"device_id":"} x","timestamp":1704067200}', ("} x", dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), None),
    ('{"timestamp":1704067200}', (None, dt.datetime(2024, 1, 1), None, None, 2024, 1, 1), "missing_device"),
    ("{}", (None,) * 7, "missing_device"),
    ('[{"device_id":"d"}]', (None,) * 7, "malformed"),
    ("not json", (None,) * 7, "malformed"),
    ('{"device_id":"d","timestamp":17040', (None,) * 7, "malformed"),
    ("", (None,) * 7, "empty"),
    (None, (None,) * 7, "empty"),
]


@pytest.fixture(scope="module")
def message_frame(spark):
    rows = [
        (None, None if body is None else body.encode("utf-8"), "iot_data", 0, i, dt.datetime(2024, 1, 1, tzinfo=UTC), 0)
        for i, (body, _, _) in enumerate(CASES)
    ]
    return spark.createDataFrame(rows, SENSOR_MESSAGES)


def _local(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_every_message_gives_one_typed_row(spark, message_frame):
    got = readings.sensor_rows(message_frame.orderBy("offset")).collect()
    assert len(got) == len(CASES)
    for row, (_, expected, _) in zip(got, CASES):
        assert (row.device_id, _local(row.timestamp), row.temperature, row.humidity, row.year, row.month, row.day) == expected


def test_rejection_reasons(spark, message_frame):
    accepted, rejected = messages.split_payloads(message_frame)
    got = {r.offset: r.reason for r in rejected.collect()}
    expected = {i: reason for i, (_, _, reason) in enumerate(CASES) if reason is not None}
    assert got == expected
    assert accepted.count() + rejected.count() == len(CASES)


def test_new_year_rows_land_in_different_years(spark, message_frame):
    years = {r.year for r in readings.sensor_rows(message_frame).where(F.col("offset") < 2).collect()}
    assert years == {2023, 2024}


def test_date_parts_do_not_follow_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        body = b'{"device_id":"d","timestamp":1730615400.5}'
        df = spark.createDataFrame([(None, body, "iot_data", 0, 0, dt.datetime(2024, 1, 1, tzinfo=UTC), 0)], SENSOR_MESSAGES)
        row = readings.sensor_rows(df).select(F.unix_seconds("timestamp").alias("s"), "year", "month", "day").first()
        assert (row.s, row.year, row.month, row.day) == (1730615400, 2024, 11, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_published_messages_read_back_as_the_same_readings(spark, small_dir):
    from quayside.jobs.loads import readings_publish

    published = readings_publish(spark, small_dir)
    assert published.where(F.col("key").isNotNull()).count() == 0
    as_topic = published.select(
        "key", "value", F.lit("iot_data").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = readings.sensor_rows(as_topic)
    original = sensor_jobs.readings(spark, small_dir)
    assert sorted(decoded.collect()) == sorted(original.collect())


def test_identifier_and_name_folding():
    # Made-up spellings of one device id and one customer name.
    assert fold_identifier("De​vice_1 ") == "device_1"
    assert fold_identifier("\tdevice_1") == "device_1"
    assert fold_name("  Straße   Müller ") == "strasse müller"
    assert fold_name(unicodedata.normalize("NFD", "José")) == fold_name("josé")
    assert fold_name("ΟΔΥΣΣΕΑΣ") == fold_name("οδυσσεας")


def test_variant_reports_match_python(spark, small_dir, data_root):
    odd = os.path.join(data_root, "odd")
    headers = spark.read.parquet(os.path.join(odd, "order_headers.parquet")).collect()
    groups = {}
    for r in headers:
        if r.customername is not None:
            groups.setdefault(fold_name(r.customername), {}).setdefault(r.customername, 0)
            groups[fold_name(r.customername)][r.customername] += 1
    expected = {k: (len(v), sum(v.values()), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized: (r.variants, r.header_rows, list(r.spellings)) for r in order_jobs.customer_name_variants(spark, odd).collect()}
    assert got == expected


def _rank_ok(values, v, p, slack=0.01):
    n = len(values)
    return sum(1 for x in values if x <= v) >= (p - slack) * n and sum(1 for x in values if x >= v) >= (1 - p - slack) * n


def test_approximate_quantiles_are_within_one_percent_rank(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    totals = [r.total_revenue for r in order_jobs.order_totals(spark, d).collect()]
    for r in order_jobs.order_value_quantiles_approx(spark, d).collect():
        assert r.value in totals and _rank_ok(totals, r.value, r.p)
    temps = {}
    for r in sensor_jobs.readings(spark, d).where(F.col("temperature").isNotNull()).collect():
        temps.setdefault(r.device_id, []).append(r.temperature)
    for r in sensor_jobs.device_reading_quantiles_approx(spark, d).collect():
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in temps[r.device_id] and _rank_ok(temps[r.device_id], v, p)


def test_approximate_distinct_counts_are_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {}
    for r in sensor_jobs.readings(spark, d).select("device_id", "timestamp").collect():
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        exact.setdefault(hour, set()).add(r.device_id)
    for r in sensor_jobs.hourly_active_devices_approx(spark, d).collect():
        n = len(exact[r.hour_start.replace(tzinfo=None)])
        assert abs(r.devices_est - n) <= 0.05 * n
    lines = order_jobs._header_lines(spark, d).where(F.col("customername").isNotNull()).collect()
    per_month = {}
    for r in lines:
        per_month.setdefault((r.orderdate.year, r.orderdate.month), set()).add(r.customername)
    for r in order_jobs.monthly_customers_approx(spark, d).collect():
        n = len(per_month.get((r.year, r.month), ()))
        assert abs(r.customers_est - n) <= 0.05 * n
