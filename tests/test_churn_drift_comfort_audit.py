"""Customer reorder gaps and sensor calibration drift on hand-built rows, checked by brute force."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.operators import device_reports, sales_reports

UTC = dt.timezone.utc
HEADER_SCHEMA = "orderid string, orderdate string, customername string, state string, city string"
READING_SCHEMA = "device_id string, timestamp timestamp, temperature double, humidity double"


def test_churn_risk_from_reorder_gaps(spark):
    # Made-up order headers: a repeated row, a junk date, a NULL name and a one-day customer.
    rows = [
        ("SO-1", "2024-01-01", "Ann", "s", "c"),
        ("SO-2", "2024-01-11", "Ann", "s", "c"),
        ("SO-3", "2024-01-31 10:00:00", "Ann", "s", "c"),
        ("SO-3", "2024-01-31 10:00:00", "Ann", "s", "c"),
        ("SO-4", "2024-01-31", "Ann", "s", "c"),
        ("SO-5", "N/A", "Ann", "s", "c"),
        ("SO-6", " 2024-02-20 ", "Bob", "s", "c"),
        ("SO-7", "2024-02-21", "Bob", "s", "c"),
        ("SO-8", "2024-03-01", "Cy", "s", "c"),
        ("SO-9", "2024-03-01", "Cy", "s", "c"),
        ("SO-10", "2024-03-09", None, "s", "c"),
        (None, "2024-03-10", "Dee", "s", "c"),
    ]
    got = {r.customername: r for r in sales_reports.customer_churn_risk(spark.createDataFrame(rows, HEADER_SCHEMA)).collect()}
    assert set(got) == {"Ann", "Bob", "Cy"}
    # The latest named order is 2024-03-01, so days are counted from 2024-03-02.
    ann, bob, cy = got["Ann"], got["Bob"], got["Cy"]
    assert (ann.orders, ann.order_days, ann.days_since_last) == (4, 3, 31)
    assert ann.avg_reorder_days == pytest.approx(15.0)
    assert ann.overdue_ratio == pytest.approx(31 / 15) and ann.risk == "at_risk"
    assert (bob.order_days, bob.days_since_last, bob.avg_reorder_days, bob.risk) == (2, 10, 1.0, "at_risk")
    assert (cy.orders, cy.order_days, cy.days_since_last, cy.avg_reorder_days, cy.overdue_ratio, cy.risk) == (
        2, 1, 1, None, None, "one_time",
    )


def _drift_by_brute_force(rows, min_devices=3):
    df = pd.DataFrame(rows, columns=["device_id", "timestamp", "temperature", "humidity"])
    df = df[df.temperature.notna()].drop_duplicates()
    df["hour"] = df.timestamp.dt.floor("h")
    hourly = df.groupby(["device_id", "hour"], as_index=False).temperature.mean()
    medians = {}
    for hour, g in hourly.groupby("hour"):
        values = sorted(g.temperature)
        if len(values) >= min_devices:
            medians[hour] = values[math.ceil(len(values) / 2) - 1]
    hourly = hourly[hourly.hour.isin(list(medians))]
    out = {}
    for device, g in hourly.groupby("device_id"):
        dev = g.temperature.to_numpy() - np.array([medians[h] for h in g.hour])
        x = np.array([h.timestamp() / 86400.0 for h in g.hour])
        slope = np.polyfit(x - x.min(), dev, 1)[0] if len(set(x)) >= 2 else None
        out[device] = (len(g), float(dev.mean()), slope)
    return out


def test_calibration_drift_against_brute_force(spark):
    # Made-up readings: device "a" warms 0.05 degrees per hour against four steady devices.
    start = dt.datetime(2024, 12, 1)
    rows = []
    for h in range(30):
        for i, device in enumerate(["a", "b", "c", "d", "e"]):
            if h == 29 and device not in ("a", "b"):
                continue  # an hour with two devices has no fleet median
            base = 20.0 + i * 0.3 + ((h * 7 + i * 3) % 5) * 0.1
            temp = base + (0.05 * h if device == "a" else 0.0)
            rows.append((device, start + dt.timedelta(hours=h, minutes=10 + i), temp, 40.0))
            rows.append((device, start + dt.timedelta(hours=h, minutes=40 + i), temp + 0.2, 41.0))
    rows.append(rows[0])  # a redelivered reading counts once
    rows.append(("a", start + dt.timedelta(minutes=50), None, 42.0))  # no temperature
    rows.append(("solo", start + dt.timedelta(hours=3), 25.0, 40.0))  # one hour only
    frame = spark.createDataFrame(rows, READING_SCHEMA)
    got = {r.device_id: r for r in device_reports.device_calibration_drift(frame).collect()}
    expected = _drift_by_brute_force(rows)
    assert set(got) == set(expected)
    for device, (hours, mean_dev, slope) in expected.items():
        row = got[device]
        assert row.hours == hours
        assert row.mean_deviation == pytest.approx(mean_dev, abs=1e-9)
        if slope is None:
            assert row.drift_per_day is None and row.drifting is False
        else:
            assert row.drift_per_day == pytest.approx(slope, abs=1e-6)
    assert got["a"].drifting and got["a"].drift == pytest.approx(got["a"].drift_per_day * 28 / 24)
    assert not any(got[d].drifting for d in "bcde")


def test_calibration_drift_on_the_smallest_table_matches_brute_force(spark, small_dir):
    from quayside.jobs import sensors

    typed = sensors.readings(spark, small_dir).select("device_id", "timestamp", "temperature", "humidity")
    rows = [(r.device_id, pd.Timestamp(r.timestamp), r.temperature, r.humidity) for r in typed.collect()]
    expected = _drift_by_brute_force(rows)
    got = {r.device_id: r for r in sensors.device_calibration_drift(spark, small_dir).collect()}
    assert set(got) == set(expected) and expected
    for device, (hours, mean_dev, slope) in expected.items():
        assert got[device].hours == hours
        assert got[device].mean_deviation == pytest.approx(mean_dev, abs=1e-9)
        if slope is None:
            assert got[device].drift_per_day is None
        else:
            assert got[device].drift_per_day == pytest.approx(slope, rel=1e-6, abs=1e-6)


def _fact_row(orderid, day, city="c", amount="10.00"):
    from decimal import Decimal

    d = dt.date.fromisoformat(day)
    a = Decimal(amount)
    return (orderid, d, "Ann", "s", city, a, Decimal("1.00"), 1, "k", "sk", a, Decimal("1.00"), "Low Value", d.month, d.year)


def test_fact_day_audit_statuses(spark):
    from quayside.operators.order_quality import order_fact_day_audit
    from quayside.schemas import ORDER_FACT

    # Made-up fact lines: day 1 matches, day 2 was never loaded, day 3 exists only in the
    # table, day 4 was loaded twice and day 5 was loaded before a city was corrected.
    rebuilt = [_fact_row("o1", "2024-01-01"), _fact_row("o2", "2024-01-02"), _fact_row("o4", "2024-01-04"),
               _fact_row("o5", "2024-01-05", city="new")]
    loaded = [_fact_row("o1", "2024-01-01"), _fact_row("o3", "2024-01-03"), _fact_row("o4", "2024-01-04"),
              _fact_row("o4", "2024-01-04"), _fact_row("o5", "2024-01-05", city="old")]
    audit = order_fact_day_audit(spark.createDataFrame(loaded, ORDER_FACT), spark.createDataFrame(rebuilt, ORDER_FACT))
    got = {r.orderdate.day: (r.status, r.loaded_lines, r.rebuilt_lines, r.loaded_orders, r.rebuilt_orders) for r in audit.collect()}
    assert got == {
        1: ("ok", 1, 1, 1, 1),
        2: ("missing", 0, 1, 0, 1),
        3: ("unexpected", 1, 0, 1, 0),
        4: ("mismatch", 2, 1, 1, 1),
        5: ("mismatch", 1, 1, 1, 1),
    }


def test_comfort_hours_use_hourly_means_and_inclusive_bands(spark):
    # Made-up readings for one device over two UTC days.
    t0 = dt.datetime(2024, 12, 1, 10)
    rows = [
        ("d", t0, 18.0, 60.0),  # both on the band's edge: comfortable
        ("d", t0 + dt.timedelta(hours=1), 15.0, 45.0),  # mean 19.5 from readings outside the band
        ("d", t0 + dt.timedelta(hours=1, minutes=30), 24.0, 45.0),
        ("d", t0 + dt.timedelta(hours=2), 21.0, None),  # no humidity: reported, not measured
        ("d", t0 + dt.timedelta(hours=3), 24.01, 50.0),  # just too warm
        ("d", t0 + dt.timedelta(days=1), 20.0, 29.99),  # next day, too dry
    ]
    got = device_reports.device_humidity_comfort_hours(spark.createDataFrame(rows, READING_SCHEMA)).collect()
    by_day = {r.day.day: (r.hours_reported, r.hours_measured, r.comfort_hours, r.comfort_share) for r in got}
    assert by_day == {1: (4, 3, 2, 2 / 3), 2: (1, 1, 0, 0.0)}


def _physical_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_per_customer_and_per_device_reports_use_no_window(spark, small_dir):
    from quayside.jobs import orders, sensors

    # A window over a customer or device would put a hot key's rows into one task;
    # these reports use partial aggregations only.
    for job in (orders.customer_churn_risk, sensors.device_calibration_drift, sensors.device_humidity_comfort_hours):
        plan = _physical_plan(job(spark, small_dir))
        assert "Window" not in plan and "HashAggregate" in plan
