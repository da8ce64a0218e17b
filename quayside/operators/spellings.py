"""One standard spelling for names and categories that differ only in case, spacing or Unicode form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quayside.functions.text import folded_name
from quayside.session import materialize

NAME_COLUMNS = ("customername", "state", "city", "category", "subcategory")


def respellings(rows: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """Spellings to replace, as (``field``, ``spelling``, ``standard``).

    Within a column, values that fold to the same name belong together. Their standard
    is the spelling found in most rows, ties going to the smallest in code-point order.
    Rows are counted per spelling first, so only distinct spellings are folded.
    """
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in columns])
    counts = (
        rows.select(F.inline(values))
        .where(F.col("spelling").isNotNull())
        .groupBy("field", "spelling")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_folded", folded_name(F.col("spelling")))
    )
    commonest = Window.partitionBy("field", "_folded").orderBy(F.col("_rows").desc(), "spelling")
    ranked = counts.select("field", "spelling", F.first("spelling").over(commonest).alias("standard"))
    return ranked.where(F.col("spelling") != F.col("standard"))


def standardize_spellings(rows: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """``rows`` with every value of ``columns`` in its standard spelling; NULL stays NULL.

    Only spellings that change are joined, one column after the other. They are few, and
    adaptive execution decides by their measured size whether to broadcast them.
    """
    changes = materialize(respellings(rows, columns))
    for c in columns:
        change = changes.where(F.col("field") == c).select(F.col("spelling").alias(c), F.col("standard").alias("_standard"))
        rows = rows.join(change, c, "left").select(
            *[F.coalesce("_standard", c).alias(c) if name == c else F.col(name) for name in rows.columns]
        )
    return rows
