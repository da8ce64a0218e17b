"""Checks on the exported order tables before they are loaded.

Validation assigns each failing row the first reason that applies. Exact repeats
are found without gathering a group of identical rows in one task: every row gets
a row id, one keeper id per distinct row is chosen by a (partially aggregated)
``min``, and the repeats are the remaining ids - an anti-join on a unique key, so a
value repeated in a third of all rows is spread over all tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quayside.functions.dates import parse_order_date, strip_blanks
from quayside.operators.orders import keyed_details, valid_headers
from quayside.schemas import ORDER_FACT
from quayside.session import materialize

HEADER_FIELDS = ["orderid", "orderdate", "customername", "state", "city"]
DETAIL_FIELDS = ["orderid", "amount", "profit", "quantity", "category", "subcategory"]
REPEATED_ROW = "repeated_row"


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_blanks(c) == "")


def _split_repeats(checked: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Among rows without a reason, keep one per distinct row and flag the rest as repeats."""
    # Saved once: numbered anew for each branch, rows of a database could change places.
    checked = materialize(checked)
    passing = checked.where(F.col("reason").isNull())
    keepers = passing.groupBy(*fields).agg(F.min("_rid").alias("_rid")).select("_rid")
    clean = passing.join(keepers, "_rid", "left_semi").select(*fields)
    repeats = passing.join(keepers, "_rid", "left_anti").select(*fields, F.lit(REPEATED_ROW).alias("reason"))
    failing = checked.where(F.col("reason").isNotNull()).select(*fields, "reason")
    return clean, failing.unionByName(repeats)


def validate_headers(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean header rows and quarantined ones with their reason.

    Reasons, first applicable: ``missing_orderid``, ``missing_date``,
    ``invalid_date``, ``repeated_row`` (of k identical rows, k - 1). The raw values
    are kept unchanged; clean plus quarantined rows equal the input.
    """
    reason = (
        F.when(_blank("orderid"), "missing_orderid")
        .when(_blank("orderdate"), "missing_date")
        .when(parse_order_date("orderdate").isNull(), "invalid_date")
    )
    checked = headers.select(*HEADER_FIELDS).withColumn("_rid", F.monotonically_increasing_id())
    return _split_repeats(checked.withColumn("reason", reason), HEADER_FIELDS)


def validate_details(details: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean order lines and quarantined ones with their reason.

    Reasons, first applicable: ``missing_orderid``, ``orphan`` (no header row has
    this exact orderid, whatever its date), ``missing_amount``, ``repeated_row``.
    """
    known = headers.where(F.col("orderid").isNotNull()).select("orderid").distinct().withColumn("_known", F.lit(True))
    rows = details.select(*DETAIL_FIELDS).withColumn("_rid", F.monotonically_increasing_id())
    rows = rows.join(known, "orderid", "left")
    reason = (
        F.when(_blank("orderid"), "missing_orderid")
        .when(F.col("_known").isNull(), "orphan")
        .when(F.col("amount").isNull(), "missing_amount")
    )
    checked = rows.withColumn("reason", reason).drop("_known")
    return _split_repeats(checked, DETAIL_FIELDS)


def orders_without_details(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Valid-dated orders with no line items, and how many header rows each has."""
    detail_ids = keyed_details(details).select("orderid")
    lonely = valid_headers(headers).join(detail_ids, "orderid", "left_anti")
    return lonely.groupBy("orderid", "orderdate").agg(F.count(F.lit(1)).alias("header_rows"))


def orphan_order_details(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Order numbers with line items but no header row at all, with line count and amount."""
    header_ids = headers.where(F.col("orderid").isNotNull()).select("orderid")
    orphans = keyed_details(details).join(header_ids, "orderid", "left_anti")
    return orphans.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )


def duplicate_order_headers(headers: DataFrame) -> DataFrame:
    """Order numbers on two or more header rows; ``versions`` counts distinct rows among them."""
    keyed = headers.where(F.col("orderid").isNotNull())
    per_id = keyed.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("header_rows"),
        F.countDistinct(F.struct(*HEADER_FIELDS)).alias("versions"),
    )
    return per_id.where(F.col("header_rows") >= 2)


def loss_making_orders(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Orders whose total profit is negative, with revenue and number of loss-making lines."""
    per_order = valid_headers(headers).groupBy("orderid", "orderdate").agg(F.count(F.lit(1)).alias("_hr"))
    sums = keyed_details(details).groupBy("orderid").agg(
        F.sum("amount").alias("_amount"),
        F.sum("profit").alias("_profit"),
        F.count_if(F.col("profit") < 0).alias("_loss_lines"),
    )
    totals = per_order.join(sums, "orderid", "left").select(
        "orderid",
        "orderdate",
        (F.coalesce(F.col("_amount"), F.lit(0)) * F.col("_hr")).cast("decimal(38,2)").alias("total_revenue"),
        (F.coalesce(F.col("_profit"), F.lit(0)) * F.col("_hr")).cast("decimal(38,2)").alias("total_profit"),
        (F.coalesce(F.col("_loss_lines"), F.lit(0)) * F.col("_hr")).cast("bigint").alias("loss_lines"),
    )
    return totals.where(F.col("total_profit") < 0)


def order_value_quantiles_approx(
    order_totals: DataFrame, probabilities: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of order value; each is one of the order totals."""
    q = order_totals.agg(F.percentile_approx("total_revenue", list(probabilities), accuracy).alias("q"))
    exploded = q.select(F.posexplode("q").alias("_i", "value"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return exploded.select(ps[F.col("_i")].alias("p"), F.col("value").cast("decimal(38,2)").alias("value"))


def monthly_customers_approx(header_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customer names per calendar month (HyperLogLog++)."""
    return header_lines.groupBy(
        F.year("orderdate").cast("bigint").alias("year"), F.month("orderdate").cast("bigint").alias("month")
    ).agg(F.approx_count_distinct("customername", rsd).cast("double").alias("customers_est"))


FACT_FIELDS = [f.name for f in ORDER_FACT.fields]


def _day_measures(fact: DataFrame, prefix: str) -> DataFrame:
    # The fingerprint sums a 64-bit hash of every line as an exact decimal: equal
    # per-day multisets of lines give equal sums, and the order of rows does not matter.
    # The hash passes over NULLs, so which fields are NULL is hashed as well.
    nulls = F.array(*[F.col(c).isNull() for c in FACT_FIELDS])
    fingerprint = F.sum(F.xxhash64(*FACT_FIELDS, nulls).cast("decimal(38,0)"))
    return fact.groupBy("orderdate").agg(
        F.count(F.lit(1)).alias(f"{prefix}_lines"),
        F.countDistinct("orderid").alias(f"{prefix}_orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias(f"{prefix}_revenue"),
        fingerprint.alias(f"_{prefix}_print"),
    )


def order_fact_day_audit(loaded: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per order date: fact lines, orders and revenue as loaded versus as rebuilt from the sources.

    ``status`` is ``missing`` when the day has rebuilt lines but none loaded,
    ``unexpected`` for loaded lines with none rebuilt, ``mismatch`` when the counts,
    revenue or line contents differ (a repeated or partial load, or sources that
    changed after loading) and ``ok`` otherwise. Both sides are aggregated per day
    before the join, so only one row per day on each side is joined.
    """
    joined = _day_measures(loaded, "loaded").join(_day_measures(rebuilt, "rebuilt"), "orderdate", "full")
    counts = ["lines", "orders"]
    filled = joined.select(
        "orderdate",
        *[F.coalesce(F.col(f"{s}_{m}"), F.lit(0)).cast("bigint").alias(f"{s}_{m}") for m in counts for s in ("loaded", "rebuilt")],
        *[F.coalesce(F.col(f"{s}_revenue"), F.lit(0)).cast("decimal(38,2)").alias(f"{s}_revenue") for s in ("loaded", "rebuilt")],
        "_loaded_print",
        "_rebuilt_print",
    )
    same = (
        (F.col("loaded_lines") == F.col("rebuilt_lines"))
        & (F.col("loaded_orders") == F.col("rebuilt_orders"))
        & (F.col("loaded_revenue") == F.col("rebuilt_revenue"))
        & F.col("_loaded_print").eqNullSafe(F.col("_rebuilt_print"))
    )
    status = (
        F.when((F.col("loaded_lines") == 0) & (F.col("rebuilt_lines") > 0), F.lit("missing"))
        .when((F.col("rebuilt_lines") == 0) & (F.col("loaded_lines") > 0), F.lit("unexpected"))
        .when(same, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return filled.select(
        "orderdate", "loaded_lines", "rebuilt_lines", "loaded_orders", "rebuilt_orders",
        "loaded_revenue", "rebuilt_revenue", status.alias("status"),
    )
