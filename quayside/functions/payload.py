"""Decoding sensor message bodies into typed readings, and encoding readings back.

Everything here is a native column expression, so the same functions serve a batch
table of messages and a live stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from quayside.schemas import SENSOR_PAYLOAD

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: whole-second
# instants outside this range give no timestamp.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400

# Raw token text of the members whose JSON type matters. A JSON string such as
# "NaN" and the bare literal NaN both parse to a NaN double; only the raw text tells
# them apart (the bare literal renders quoted, the string's content does not).
CHECKED_PAYLOAD = T.StructType([*SENSOR_PAYLOAD.fields, T.StructField("_corrupt", T.StringType())])

_MEASURE_TEXT = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("humidity", T.StringType()),
])


def decode_value(value: Column | str) -> Column:
    """Message bytes as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def parse_payload(text: Column) -> Column:
    """Parse a JSON body permissively into ``device_id, timestamp, temperature, humidity``.

    A body that is not a JSON object gives all fields NULL; a member that is absent,
    null or of the wrong type gives NULL for itself only; extra members are ignored.
    A numeric ``device_id`` keeps its text (``7`` gives ``'7'``). ``_corrupt`` holds
    the text when the body is not an object or a member failed to convert.
    """
    return F.from_json(text, CHECKED_PAYLOAD, {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})


def is_one_value(text: Column) -> Column:
    """False when anything but blanks follows a JSON object, which the parser itself would ignore.

    A body that ends at its first closing brace needs no second look. Others are read
    again as the first element of a list whose second is a hash of the body, so that
    brackets inside the body cannot end the list unnoticed.
    """
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    alone = F.coalesce((F.size(listed) == 2) & (F.get(listed, F.lit(1)) == mark), F.lit(False))
    return F.when(F.instr(text, "}") == F.length(text), F.lit(True)).otherwise(alone)


def structured_device(device: Column, text: Column) -> Column:
    """True when ``device_id`` was a JSON boolean, object or array, known here by its text.

    The body is parsed again only for ids that look like one.
    """

    def is_a(kind: str) -> Column:
        return F.from_json(text, f"device_id {kind}")["device_id"].isNotNull()

    looks = device.isin("true", "false") | device.startswith("{") | device.startswith("[")
    return F.when(looks, is_a("boolean") | is_a("map<string,string>") | is_a("array<string>")).otherwise(F.lit(False))


def measure_text(text: Column) -> Column:
    """Raw token text of ``timestamp``, ``temperature`` and ``humidity``."""
    return F.from_json(text, _MEASURE_TEXT)


def non_finite(v: Column) -> Column:
    return F.isnan(v) | (F.abs(v) == F.lit(float("inf")))


def string_posing_as_number(parsed: Column, text: Column, name: str) -> Column:
    """True when member ``name`` parsed to NaN or infinity from a JSON string.

    The raw text is parsed only for such non-finite values, which are rare.
    """
    return F.when(non_finite(parsed), ~measure_text(text)[name].startswith('"')).otherwise(F.lit(False))


def numeric_member(parsed: Column, text: Column, name: str) -> Column:
    """``parsed`` when the member was a JSON number (the bare literal NaN included), else NULL."""
    return F.when(~string_posing_as_number(parsed, text, name), parsed)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (with fraction) to an instant, truncated toward zero to whole seconds.

    NULL for NULL, NaN, infinities and anything outside years 1 to 9999, so no
    input raises under ANSI mode.
    """
    in_range = (seconds > F.lit(MIN_EPOCH_SECONDS - 1)) & (seconds < F.lit(MAX_EPOCH_SECONDS + 1))
    return F.when(in_range, F.timestamp_seconds(seconds.cast("long")))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date_parts(ts: Column) -> list[Column]:
    """``year, month, day`` of an instant in UTC, as integers."""
    d = utc_date(ts)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def utc_hour_start(ts: Column, seconds: int = 3600) -> Column:
    """Start of the epoch-aligned UTC interval of ``seconds`` holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


PAYLOAD_COLUMN = "_payload"


def with_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed body as one struct column.

    Parsing is the costly step, so it is staged as the output of a one-row
    generator: Spark evaluates it once per message however many derived columns
    read it, and does not push later filters (on device, timestamp or rejection
    reason) below it, which would copy the parse into each filter condition.
    """
    text = decode_value(value)
    parsed = F.struct(F.when(is_one_value(text), parse_payload(text)).alias(PAYLOAD_COLUMN))
    return df.select("*", F.inline(F.array(parsed)))


def typed_readings(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven typed reading columns for each message of ``df``, plus ``keep`` columns.

    ``timestamp`` must be a JSON number; ``temperature`` and ``humidity`` are kept
    only when numeric (the bare literal NaN counts as a number, the string "NaN"
    does not).
    """
    p = F.col(PAYLOAD_COLUMN)
    text = decode_value(value)
    staged = df if PAYLOAD_COLUMN in df.columns else with_payload(df, value)
    timed = staged.withColumn("_ts", epoch_to_timestamp(p["timestamp"]))
    ts = F.col("_ts")
    return timed.select(
        F.when(~structured_device(p["device_id"], text), p["device_id"]).alias("device_id"),
        ts.alias("timestamp"),
        numeric_member(p["temperature"], text, "temperature").alias("temperature"),
        numeric_member(p["humidity"], text, "humidity").alias("humidity"),
        *utc_date_parts(ts),
        *keep,
    )


def encode_reading(device_id: Column, ts: Column, temperature: Column, humidity: Column) -> Column:
    """A reading as UTF-8 JSON bytes with exactly four members.

    ``timestamp`` is epoch seconds; NULL measures are written as JSON null so that
    the member set never changes.
    """
    body = F.to_json(
        F.struct(
            device_id.cast("string").alias("device_id"),
            F.unix_seconds(ts).alias("timestamp"),
            temperature.alias("temperature"),
            humidity.alias("humidity"),
        ),
        {"ignoreNullFields": "false"},
    )
    # The writer quotes NaN and infinities, which would read back as text.
    bare = F.regexp_replace(body, r'"(temperature|humidity)":"(NaN|-?Infinity)"', '"$1":$2')
    return bare.cast("binary")
