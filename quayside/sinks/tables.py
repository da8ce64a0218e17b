"""Catalog tables on Parquet: create if missing, append by name, replace whole days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, types as T

from quayside.schemas import conform


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _literal(value: object, data_type: T.DataType) -> str:
    if isinstance(data_type, T.DateType):
        return f"DATE '{value}'"
    if isinstance(data_type, T.StringType):
        return "'" + str(value).replace("'", "''") + "'"
    return str(value)


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
    location: str | None = None,
) -> None:
    """Create the table's database and the Parquet table itself when they do not exist yet."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    located = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{partitioned}{located}")


def append_by_name(rows: DataFrame, table: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows matched to the table's columns by name (never by position)."""
    writer = conform(rows, schema).write.mode("append")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(table)


def table_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's rows in ``schema``'s column order (partition columns are stored last)."""
    return conform(spark.table(table), schema)


@contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Let ``insertInto`` overwrite only partitions that get rows; it reads no writer option."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def replace_partitions(
    rows: DataFrame,
    table: str,
    schema: T.StructType,
    partition_by: tuple[str, ...],
    emptied: list[tuple],
) -> None:
    """Replace every partition present in ``rows``, and empty each partition in ``emptied``.

    Partitions with rows are replaced atomically by a dynamic partition overwrite;
    partitions of ``emptied`` (values for ``partition_by``) that the table has are
    overwritten with nothing. Other partitions are untouched, so running it twice equals once.
    """
    spark = rows.sparkSession
    stored = [f for f in schema.fields if f.name not in partition_by] + [
        schema[name] for name in partition_by
    ]
    ordered = conform(rows, T.StructType(stored))
    balanced = ordered.hint("rebalance", *partition_by)
    held = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    with _dynamic_overwrite(spark):
        balanced.write.mode("overwrite").insertInto(table)
    data_columns = [f for f in stored if f.name not in partition_by]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_columns)
    for values in emptied:
        if "/".join(f"{name}={value}" for name, value in zip(partition_by, values)) not in held:
            continue
        spec = ", ".join(
            f"{name} = {_literal(value, schema[name].dataType)}" for name, value in zip(partition_by, values)
        )
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nothing} WHERE 1 = 0")


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every calendar day from ``first`` to ``last`` inclusive."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def distinct_values(rows: DataFrame, *cols: str) -> set[tuple]:
    """Distinct values of a few low-cardinality columns (for example, days of a reload range)."""
    return {tuple(r) for r in rows.select(*cols).distinct().collect()}
