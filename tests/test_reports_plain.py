"""Sales and device reports against plain Python over made-up rows with NULLs, ties and repeats."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from quayside.operators import device_reports as dev
from quayside.operators import sales_reports as sales
from quayside.operators.orders import fact_lines, header_lines
from quayside.plans.order_load import export_order_fact, read_exported_order_fact

HEADERS = "orderid string, orderdate string, customername string, state string, city string"
DETAILS = "orderid string, amount decimal(12,2), profit decimal(12,2), quantity bigint, category string, subcategory string"
START = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark):
    """Headers with repeats, bad dates and NULL names; lines with NULL amounts, orphans and NULL categories."""
    pick = random.Random(12)
    headers = [
        (pick.choice([None, *(f"o{n}" for n in range(40))]), pick.choice(["2024-01-05", "2024-02-01 10:00:00", " 2024-02-02", "N/A", None]),
         pick.choice(["ann", "bo", "cy", None]), pick.choice(["N", "S", None]), pick.choice(["x", "y", None]))
        for _ in range(70)
    ]
    details = [
        (pick.choice([None, *(f"o{n}" for n in range(45))]), pick.choice([None, Decimal("10.50"), Decimal("99.99"), Decimal("-5.00")]),
         pick.choice([None, Decimal("1.25"), Decimal("-2.00")]), pick.choice([None, 0, 1, 3]), pick.choice(["A", "a", None]), pick.choice(["p", "q", None]))
        for _ in range(150)
    ]
    return headers + headers[:5], details + details[:5]


def _fact(tables):
    """Every usable header row beside each line of its order, or beside an empty one."""
    headers, details = tables
    for orderid, date, name, state, city in headers:
        if orderid is None or date in (None, "N/A"):
            continue
        day = dt.date.fromisoformat(date.strip()[:10])
        for line in [d[1:] for d in details if d[0] == orderid] or [(None,) * 5]:
            yield orderid, day, name, state, city, *line


def _sum(values):
    return sum((v for v in values if v is not None), Decimal(0))


def _frames(spark, tables):
    return spark.createDataFrame(tables[0], HEADERS), spark.createDataFrame(tables[1], DETAILS)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_category_profitability(spark, tables):
    groups = defaultdict(list)
    for row in _fact(tables):
        category, subcategory = row[8:]
        for key in ((category, subcategory, "subcategory"), (category, None, "category"), (None, None, "total")):
            groups[key].append(row)
    expected = []
    for key, rows in groups.items():
        revenue, profit = _sum(r[5] for r in rows), _sum(r[6] for r in rows)
        expected.append((*key, revenue, profit, int(_sum(r[7] for r in rows)), float(profit) / float(revenue) if revenue else None))
    got = sales.category_profitability(sales.product_lines(*_frames(spark, tables), "category", "subcategory")).collect()
    assert _sorted(got) == _sorted(expected)


def test_regional_sales_and_top_customers(spark, tables):
    lines = header_lines(*_frames(spark, tables))
    places, names = defaultdict(list), defaultdict(list)
    for row in _fact(tables):
        places[row[3], row[4]].append(row)
        if row[2] is not None:
            names[row[2]].append(row)
    expected = [
        (*place, _sum(r[5] for r in rows), _sum(r[6] for r in rows), len({r[0] for r in rows}), len({r[2] for r in rows} - {None})) for place, rows in places.items()
    ]
    assert _sorted(sales.regional_sales(lines).collect()) == _sorted(expected)
    ranked = sorted(names.items(), key=lambda item: (-_sum(r[5] for r in item[1]), item[0]))[:2]
    top = [(n, _sum(r[5] for r in rows), len({r[0] for r in rows}), min(r[1] for r in rows), max(r[1] for r in rows)) for n, rows in ranked]
    assert [tuple(r) for r in sales.top_customers(lines, 2).collect()] == top


def test_ties_among_top_customers_go_by_name(spark):
    headers = spark.createDataFrame([(f"o{i}", "2024-01-01", n, "N", "x") for i, n in enumerate(["Zoe", "ann", "Éva", "Bo"])], HEADERS)
    details = spark.createDataFrame([(f"o{i}", Decimal("5.00"), None, 1, "A", "p") for i in range(4)], DETAILS)
    assert [r[0] for r in sales.top_customers(header_lines(headers, details), 3).collect()] == ["Bo", "Zoe", "ann"]


def test_fact_lines_of_odd_orders(spark):
    headers = [("A", "2024-01-01"), ("A", "2024-01-01"), ("A", "2024-01-02"), ("B", "2024-01-01"), ("C", "2024-01-01"), ("", "2024-01-01"), (None, "2024-01-01"), ("D", "soon"), ("D", None)]
    lines = [("A", 300, 1), ("A", 300, 1), ("A", None, None), ("C", None, None), ("", 1001, -5), (None, 9, 9), ("D", 9, 9), ("E", 9, 9)]
    h = spark.createDataFrame([(*row, "n", None, "c") for row in headers], HEADERS)
    d = spark.createDataFrame([(o, a and Decimal(a), p and Decimal(p), 1, "x", None) for o, a, p in lines], DETAILS)
    fact = fact_lines(h, d).selectExpr("orderid", "day(orderdate)", "int(amount)", "quantity", "int(total_revenue)", "int(total_profit)", "customer_segment")
    twice = [("A", 1, a, 1, 1200, 4, "High Value") for a in (300, 300, None)] * 2
    once = [("A", 2, a, 1, 600, 2, "Low Value") for a in (300, 300, None)]
    others = [("B", 1, None, None, 0, 0, "Low Value"), ("C", 1, None, 1, 0, 0, "Low Value"), ("", 1, 1001, 1, 1001, -5, "High Value")]
    assert sorted(map(str, map(tuple, fact.collect()))) == sorted(map(str, twice + once + others))
    assert fact_lines(h, d.limit(0)).count() == 6 and fact_lines(h.limit(0), d).count() == 0


def test_exported_dates_are_iso_text(spark, tables, tmp_path):
    export_order_fact(fact_lines(*_frames(spark, tables)), str(tmp_path / "export"))
    got = read_exported_order_fact(spark, str(tmp_path / "export")).select("orderid", "orderdate", "customername", "quantity", "subcategory").collect()
    assert _sorted(got) == _sorted((r[0], r[1].isoformat(), r[2], r[7], r[9]) for r in _fact(tables))


@pytest.fixture(scope="module")
def sensor_values():
    """Readings on few distinct seconds, so times tie and windows end exactly on a reading."""
    pick = random.Random(13)
    rows = [
        (f"d{pick.randint(0, 3)}", START + dt.timedelta(seconds=1800 * pick.randint(0, 200) + pick.choice([0, 0, 1])), pick.choice([None, 20.0, 21.0, 35.5]), pick.choice([None, 40.0, 60.0]))
        for _ in range(300)
    ]
    return rows + rows[:20] + [("once", START, None, None)]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "device_id string, timestamp timestamp, temperature double, humidity double")


def test_latest_readings_and_reporting_health(spark, sensor_values):
    own = defaultdict(list)
    for device, *row in sensor_values:
        own[device].append(row)
    readings = _readings(spark, sensor_values)
    latest, health = [], []
    for device, rows in own.items():
        newest = max(rows, key=lambda r: (r[0], *((x is not None, x or 0) for x in r[1:])))
        latest.append((device, int(newest[0].timestamp()), *newest[1:]))
        times = sorted(int(r[0].timestamp()) for r in rows)
        gaps = [b - a for a, b in zip(times, times[1:])]
        health.append((device, len(rows), times[0], times[-1], max(gaps, default=0), sum(g > 3600 for g in gaps)))
    got = dev.device_latest_reading(readings).selectExpr("device_id", "unix_seconds(timestamp)", "temperature", "humidity")
    assert _sorted(got.collect()) == _sorted(latest)
    got = dev.device_reporting_health(readings).selectExpr("device_id", "readings", "unix_seconds(first_seen)", "unix_seconds(last_seen)", "longest_gap_s", "gaps")
    assert _sorted(got.collect()) == _sorted(health)


def test_moving_averages(spark, sensor_values):
    expected = []
    for device, time, temp, hum in sensor_values:
        near = [r for r in sensor_values if r[0] == device and 0 <= (time - r[1]).total_seconds() <= 3600]
        means = []
        for k in (2, 3):
            known = [r[k] for r in near if r[k] is not None]
            means.append(round(sum(known) / len(known), 9) if known else None)
        expected.append((device, int(time.timestamp()), temp, hum, *means))
    got = dev.device_moving_average(_readings(spark, sensor_values)).selectExpr(
        "device_id", "unix_seconds(timestamp)", "temperature", "humidity", "round(temp_avg_window, 9)", "round(hum_avg_window, 9)"
    )
    assert _sorted(got.collect()) == _sorted(expected)


def test_stuck_runs_of_odd_readings(spark):
    start, nan = dt.datetime(2024, 12, 1, 22, 30, tzinfo=dt.timezone.utc), float("nan")
    rows = []
    for device, readings in {
        "repeats": [(0, 20.0, 50.0), (0, 20.0, 50.0), (60, 20.0, 50.0), (120, 20.0, 50.0)],  # over midnight
        "nan": [(0, nan, 50.0), (60, nan, 50.0)],
        "differs": [(0, 20.0, 50.0), (30, 20.0, 50.0), (30, 20.0, 51.0), (60, 20.0, 50.0)],
        "swapped": [(0, 20.0, 50.0), (60, 50.0, 20.0)],
        "partly": [(0, 20.0, 50.0), (30, 20.0, 50.0), (30, None, 50.0), (60, 20.0, 50.0)],
        "empty": [(0, None, None), (60, None, None)],
        "short": [(0, 20.0, 50.0), (59, 20.0, 50.0)],
        "once": [(0, 20.0, 50.0)],
    }.items():
        rows += [(device, start + dt.timedelta(minutes=m), t, h) for m, t, h in readings]
    stuck = dev.stuck_sensor_runs(spark.createDataFrame(rows, "device_id string, timestamp timestamp, temperature double, humidity double"))
    got = stuck.selectExpr("device_id", "unix_seconds(run_end) - unix_seconds(run_start)", "readings", "cast(temperature as string)", "humidity")
    assert sorted(map(tuple, got.collect())) == [("nan", 3600, 2, "NaN", 50.0), ("repeats", 7200, 4, "20.0", 50.0)]
