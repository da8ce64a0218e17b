"""Customer histories and state forecasts against plain computations on made-up orders."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.operators.customer_history import customer_name_typos, customer_reorder_survival
from quayside.operators.orders import header_lines
from quayside.operators.state_forecast import delivery_state_forecast
from quayside.plans.address_history import build_address_history, merge_month
from quayside.sources.tables import read_order_details, read_order_headers

HEADERS = "orderid string, orderdate string, customername string, state string, city string"
START = dt.date(2024, 1, 20)


@pytest.fixture(scope="module")
def orders():
    """Made-up headers: repeats, conflicting addresses, several orders a day, NULLs and bad dates."""
    pick = random.Random(3)
    rows = []
    for i in range(400):
        day = START + dt.timedelta(days=int(pick.triangular(0, 100, 20)))
        rows.append((f"o{pick.randint(0, 350)}", str(day), pick.choice(["ann", "bo", "cy", "dé", None, f"c{i % 60}"]), pick.choice(["N", "S", None]), pick.choice(["x", "y"])))
    return rows + rows[:20] + [(None, str(START), "ann", "N", "x"), ("o1", "2024-02-30", "ann", "N", "x"), ("zz", " 2024-03-01 ", "ann", "N", "x")]


def _dated(rows):
    for orderid, day, name, state, city in rows:
        try:
            if orderid is not None and name is not None:
                yield orderid, dt.date.fromisoformat(day.strip()), name, state, city
        except ValueError:
            pass


def test_reorder_odds_equal_plain_estimate(spark, orders):
    days = defaultdict(set)
    for _, day, name, _, _ in _dated(orders):
        days[name].add(day)
    newest = max(d for own in days.values() for d in own)
    spans = [((sorted(own)[1] if len(own) > 1 else newest) - min(own)).days for own in days.values()]
    again = [len(own) > 1 for own in days.values()]
    waiting, expected = 1.0, []
    for n in sorted({s for s, a in zip(spans, again) if a}):
        at_risk, reorders = sum(s >= n for s in spans), sum(s == n and a for s, a in zip(spans, again))
        waiting *= 1 - reorders / at_risk
        expected.append((n, at_risk, reorders, pytest.approx(1 - waiting)))
    got = customer_reorder_survival(spark.createDataFrame(orders, HEADERS)).orderBy("days").collect()
    assert [tuple(r) for r in got] == expected


def _one_slip(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return a[at + 1 :] == b[at + 1 :] or (a[at : at + 2] == b[at : at + 2][::-1] and a[at + 2 :] == b[at + 2 :])
    longer, shorter = (a, b) if len(a) > len(b) else (b, a)
    return longer[at + 1 :] == shorter[at:]


def test_misspelt_names_equal_all_pairs(spark):
    pick = random.Random(9)
    names = {"".join(pick.choices("abé ", k=pick.randint(1, 5))).strip() or "a" for _ in range(90)} | {"anna lee", "anan lee", "ana lee", "annalee", "anna leé", "x" * 300, "x" * 299}
    names = {" ".join(n.split()) for n in names}
    counts = {n: pick.choice([1, 1, 2, 5, 10, 31]) for n in sorted(names)}
    rows = [(f"{n}-{i}", "2024-01-01", pick.choice([n, n.upper(), f" {n}"]), "N", "x") for n, c in counts.items() for i in range(c)]
    expected = {(a, b, counts[a], counts[b]) for a in counts for b in counts if counts[b] >= 5 * counts[a] and _one_slip(a, b)}
    got = customer_name_typos(spark.createDataFrame(rows + rows[:30] + [(None, None, "anna lee", None, None)], HEADERS)).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def _plain_addresses(rows):
    places, last = defaultdict(set), defaultdict(dict)
    for orderid, day, name, state, city in _dated(rows):
        if state is not None and city is not None:
            places[name, day, orderid].add((state, city))
    for (name, day, orderid), own in places.items():
        if len(own) == 1 and orderid >= last[name].get(day, ("",))[0]:
            last[name][day] = (orderid, *own)
    for name, days in last.items():
        runs = []
        for day in sorted(days):
            if not runs or runs[-1][0] != days[day][1]:
                runs.append((days[day][1], day))
        for (address, start), end in zip(runs, [*(r[1] for r in runs[1:]), None]):
            yield name, *address, start, end, end is None


def test_address_periods_equal_those_of_all_orders_at_once(spark, orders, tmp_path):
    headers = spark.createDataFrame(orders, HEADERS)
    history = build_address_history(spark, headers, str(tmp_path / "history"))
    expected = sorted(_plain_addresses(orders), key=str)
    assert sorted((tuple(r) for r in history.collect()), key=str) == expected
    merge_month(spark, headers, dt.date(2024, 2, 1), str(tmp_path / "history" / "2024-04"), str(tmp_path / "again"))
    assert sorted((tuple(r) for r in spark.read.parquet(str(tmp_path / "again")).collect()), key=str) == expected


def test_state_forecasts_add_up_and_beat_the_recent_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    lines = header_lines(read_order_headers(spark, folder), read_order_details(spark, folder)).select("state", "orderdate", F.col("amount").cast("double").alias("amount"))
    real = lines.groupBy("state", "orderdate").agg(F.sum("amount").alias("amount")).toPandas()
    as_of = real["orderdate"].max() - dt.timedelta(days=56)
    got = delivery_state_forecast(lines, as_of).toPandas()
    assert (got["revenue"] >= 0).all() and set(got["week"]) == set(range(1, 9))
    real = real.dropna(subset=["state"])
    real["week"] = [math.ceil((d - as_of).days / 7) for d in real["orderdate"]]
    weekly = real[real["week"] > 0].groupby(["state", "week"])["amount"].sum()
    recent = real[(real["week"] > -8) & (real["week"] <= 0)].groupby("state")["amount"].sum() / 8
    states = got[(got["level"] == "state") & got["state"].notna()].set_index(["state", "week"])["revenue"]
    total = got[got["level"] == "total"].set_index("week")["revenue"]
    assert got[got["level"] == "state"].groupby("week")["revenue"].sum().to_dict() == pytest.approx(total.to_dict())
    error = sum(abs(weekly.get(k, 0) - v) for k, v in states.items())
    plain = sum(abs(weekly.get(k, 0) - recent.get(k[0], 0)) for k in states.index)
    sums = weekly.groupby("week").sum()
    total_error, total_plain = sum(abs(sums[w] - v) for w, v in total.items()), sum(abs(s - recent.sum()) for s in sums)
    print("errors", error / plain, total_error / total_plain)
    assert error < plain and total_error < total_plain


def test_state_forecast_ignores_later_lines_and_needs_no_history(spark):
    rows = [("N", dt.date(2024, 1, d), 70.0) for d in range(1, 29)] + [(None, dt.date(2024, 1, 5), None), ("S", dt.date(2024, 1, 9), -10.0)]
    lines = spark.createDataFrame(rows, "state string, orderdate date, amount double")
    later = lines.union(spark.createDataFrame([("W", dt.date(2024, 3, 1), 1e6)], lines.schema))
    got = {tuple(r) for r in delivery_state_forecast(later, "2024-01-28", weeks=2).collect()}
    assert got == {tuple(r) for r in delivery_state_forecast(lines, weeks=2).collect()}
    assert {(r[1], r[3]) for r in got if r[2] == 1} == {(s, dt.date(2024, 1, 29)) for s in ("N", "S", None)}
