"""Fields of message bodies, on bodies made up for the test, some deliberately corrupted."""

import datetime as dt

from quayside.operators.payload_fields import payload_field_report

BODIES = [
    b'{"device_id":"d1","temperature":21.5,"up":true,"fw":null,"at":{"x":1},"tags":[1,"a"]}',
    b' {"temperature":"21.5","device_id":"d2"} ',
    b'{"temperature":NaN,"device\\u005fid":"d{}3","":1}',
    b'{"temperature":1,"temperature":2}',  # a repeated name counts once
    b'{"at":{"x":1,"x":2},"temperature":-3e2,"up":false,"fw":null,"tags":[],"device_id":"d4"}',
    b"{}",
    None,
    b"",
    b"plain",
    b'[{"temperature":1}]',
    b'{"temperature":1',
    b'{"temperature":1}]',
    b'{"temperature":1} {"temperature":2}',
    b'{"temperature":"\xff"}',
    b"{'temperature':1}",
]


def test_fields_and_types_are_found_in_the_bodies(spark):
    start = dt.datetime(2024, 12, 1)
    rows = [(body, "iot_data", start + dt.timedelta(hours=i)) for i, body in enumerate(BODIES)] + [(BODIES[1], "iot_diag", start)]
    report = payload_field_report(spark.createDataFrame(rows, "value binary, topic string, timestamp timestamp"))
    assert report.columns == ["topic", "field", "type", "messages", "first_seen", "last_seen"]
    got = {(r[0], r[1], r[2]): (r[3], (r[4] - start).seconds // 3600, (r[5] - start).seconds // 3600) for r in report.collect()}
    assert got == {
        ("iot_data", "device_id", "string"): (4, 0, 4),
        ("iot_data", "temperature", "number"): (4, 0, 4),
        ("iot_data", "temperature", "string"): (1, 1, 1),
        ("iot_data", "up", "boolean"): (2, 0, 4),
        ("iot_data", "fw", "null"): (2, 0, 4),
        ("iot_data", "at", "object"): (2, 0, 4),
        ("iot_data", "tags", "array"): (2, 0, 4),
        ("iot_data", "", "number"): (1, 2, 2),
        ("iot_diag", "device_id", "string"): (1, 0, 0),
        ("iot_diag", "temperature", "string"): (1, 0, 0),
    }
