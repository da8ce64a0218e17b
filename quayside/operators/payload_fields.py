"""Which members the message bodies carry, found in the data rather than taken from a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.payload import decode_value, is_one_value

STRICT = {"allowSingleQuotes": "false"}


def _typed(value: Column) -> Column:
    """The JSON type of a parsed value."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = F.when(kind == "VOID", F.lit("null")).when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
    return named.otherwise(F.lit("number"))


def _guessed(text: Column) -> Column:
    """The JSON type of a value known only by its text."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.startswith("{"), F.lit("object"))
        .when(text.startswith("["), F.lit("array"))
        .when(text.isin("true", "false"), F.lit("boolean"))
        .when(text.rlike(r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"), F.lit("number"))
        .otherwise(F.lit("string"))
    )


def members(text: Column) -> Column:
    """Name and type of each top-level member of a JSON object, NULL for anything else.

    An object with a repeated name further inside cannot be read as typed values; its
    members' types are told from their text, where quoted numbers look like numbers.
    """

    def listed(value_type: str, kind) -> Column:
        parsed = F.map_entries(F.from_json(text, f"map<string,{value_type}>", STRICT))
        return F.transform(parsed, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("type")))

    found = F.coalesce(listed("variant", _typed), listed("string", _guessed))
    return F.when(F.is_valid_utf8(text) & is_one_value(text), found)


def payload_field_report(messages: DataFrame) -> DataFrame:
    """Per topic, field and JSON type: messages that carry it, and their first and last broker time.

    A new type or field, or one no longer seen, shows that the devices changed their
    messages. Bodies that are not one JSON object are skipped. Of several members with one
    name the first counts.
    """
    # The one-row generator keeps the parse from being repeated for every member.
    parsed = messages.select("topic", "timestamp", F.inline(F.array(F.struct(members(decode_value("value")).alias("found")))))
    names = F.col("found")["field"]
    first = F.filter("found", lambda e, i: F.array_position(names, e["field"]) == i + 1)
    fields = parsed.select("topic", "timestamp", F.inline(first))
    return fields.groupBy("topic", "field", "type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
