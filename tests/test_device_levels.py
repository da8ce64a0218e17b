"""Level shifts, neighbours, daily rollups and unresolved alerts against plain computations."""

import datetime as dt
import random
import re
from collections import defaultdict

import pandas as pd
import pytest
from quayside.plans.device_rollup import add_arrivals, device_days, roll_up_all
from quayside.schemas import SENSOR_MESSAGES

UTC = dt.timezone.utc
START = dt.datetime(2024, 12, 1, tzinfo=UTC)
READINGS = "device_id string, timestamp timestamp, temperature double, humidity double"


def _cost(values, bounds, penalty):
    parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
    return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)


def _least_cost(values, penalty, min_days):
    n = len(values)
    if n < min_days:
        return penalty + _cost(values, [0, n], 0)

    def splits(start):
        yield [n]
        for cut in range(start + min_days, n - min_days + 1):
            yield from ([cut, *rest] for rest in splits(cut))

    return min(_cost(values, [0, *s], penalty) for s in splits(0))


def _messages(spark, rows):
    """Made-up topic messages of (device, time taken, temperature, time arrived)."""
    values = []
    for i, (device, taken, temp, arrived) in enumerate(rows):
        body = f'{{"device_id":"{device}","timestamp":{taken.timestamp()},"temperature":{"null" if temp is None else temp},"humidity":50}}'
        values.append((None, bytearray(body.encode()), "iot_data", 0, i, arrived, 0))
    return spark.createDataFrame(values, SENSOR_MESSAGES)


@pytest.fixture(scope="module")
def arrivals():
    pick = random.Random(6)
    rows = []
    for _ in range(600):
        arrived = START + dt.timedelta(seconds=pick.randint(0, 5 * 86400))
        late = pick.choice([1, 2, 5, 5000, 200_000])
        rows.append((f"d{pick.randint(0, 5)}", arrived - dt.timedelta(seconds=late), pick.choice([None, 5.0, 20.0, 22.5, 40.0]), arrived))
    return rows


def test_rollup_of_daily_arrivals_equals_one_pass(spark, arrivals, tmp_path):
    groups = defaultdict(list)
    for device, taken, temp, arrived in arrivals:
        groups[device, taken.date()].append((temp, arrived))
    expected = {}
    for key, own in groups.items():
        temps = [t for t, _ in own if t is not None]
        stats = (min(temps), pytest.approx(sum(temps) / len(temps)), max(temps)) if temps else (None,) * 3
        expected[key] = (len(own), sum(a.date() > key[1] for _, a in own), *stats, 50.0, 50.0, 50.0, max(a for _, a in own).timestamp())
    messages, path = _messages(spark, arrivals), str(tmp_path / "rollup")

    def rows(df):
        return {tuple(r)[:2]: tuple(r)[2:] for r in df.selectExpr("* except (last_arrival)", "cast(unix_seconds(last_arrival) as double)").collect()}

    assert rows(roll_up_all(spark, messages, path)) == expected
    add_arrivals(messages, (START + dt.timedelta(days=2)).date(), path)
    assert rows(device_days(spark, path)) == expected
