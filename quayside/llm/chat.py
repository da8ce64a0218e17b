"""Conversations rebuilt from event logs and rendered as training text.

An event log holds what a chat service recorded: streamed pieces of a message
(``delta``), replacements of a message (``edit``) and new attempts at one
(``regenerate``). Replaying a conversation's events in order of ``seq`` leaves its
final messages, which are rendered under a template with a loss mask. Everything is
DataFrame work inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|turn|>"
TEXT_START = "<|text|>"
TURN_END = "<|end|>"
# A control string is recognised by its first two characters, so those are what a
# text must not contain: a backslash is put between them, and before any backslash.
_OPEN, _OPEN_ESCAPED = "<|", "<\\|"


def escape(text: Column) -> Column:
    """The text without any control string in it; ``unescape`` restores it."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit(_OPEN), F.lit(_OPEN_ESCAPED))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Replay event logs: ``conv_id``, ``turn``, ``role``, ``text`` of what remains.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation), ``turn`` (the
    message it belongs to), ``op``, ``role`` and ``text``. A ``delta`` appends to its
    message. An ``edit`` or ``regenerate`` discards what its message held and every
    later message, as the conversation goes on from there, and starts the message
    again with its own text.

    Null texts append nothing, a null or unknown ``op`` counts as ``delta``, and a
    message's role is that of its first remaining event (null: empty). Events with
    equal ``seq`` are ordered by turn and text; a repeated event counts again. Other
    columns are ignored; an empty log gives no messages.
    """
    restarts = F.col("op").isin("edit", "regenerate")
    newest_first = Window.partitionBy("conv_id").orderBy(F.desc("seq"), F.desc("turn"), F.desc("text"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    kept = events.withColumn("restarted", F.min(F.when(restarts, F.col("turn"))).over(later)).where(
        "restarted is null or turn < restarted"
    )
    event = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    parts = F.sort_array(F.collect_list(event))
    return kept.groupBy("conv_id", "turn").agg(parts.alias("parts")).select(
        "conv_id", "turn", F.col("parts")[0]["role"].alias("role"), F.array_join("parts.text", "").alias("text")
    )


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``segments`` lists struct(text, loss) in order; ``formatted`` is their texts
    joined. A message is the turn mark, its role, the text mark, its text and the end
    mark, role and text escaped. Loss falls on the texts of ``loss_role`` alone.
    """

    def segments(m: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(TURN_START), escape(m["role"]), F.lit(TEXT_START)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(m["text"]).alias("text"), (m["role"] == loss_role).alias("loss")),
            F.struct(F.lit(TURN_END + "\n").alias("text"), F.lit(False).alias("loss")),
        )

    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (
        messages.groupBy("conv_id")
        .agg(ordered.alias("messages"))
        .select("conv_id", F.flatten(F.transform("messages", segments)).alias("segments"))
        .select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"))
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Recover ``turns`` (role, text) and ``loss_text`` from rendered conversations."""

    def turn(part: Column) -> Column:
        body = F.substring_index(part, TURN_END, 1)
        role, text = F.substring_index(body, TEXT_START, 1), F.substring_index(body, TEXT_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.split("formatted", TURN_START.replace("|", r"\|"))
    learnt = F.filter("segments", lambda s: s["loss"])
    return rendered.select(
        "*",
        F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn).alias("turns"),
        F.array_join(F.transform(learnt, lambda s: unescape(s["text"])), "").alias("loss_text"),
    )


def chat_digest(events: DataFrame) -> DataFrame:
    """Digests of rendered conversations, read back from the rendered text.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text, line break of
    each turn), ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(render(final_messages(events))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
