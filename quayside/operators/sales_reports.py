"""Sales reports over the order fact lines.

Every report is stated over fact lines, but none expands them: reports keyed by
header columns aggregate ``header_lines`` (one row per header row carrying the
sums over its lines), and reports keyed by product columns aggregate
``product_lines`` (one row per header row and product group of its order). Both
are built from detail sums pre-aggregated per order, so the shuffles move partial
aggregates, and distinct counts use Spark's two-phase distinct aggregation, which
stays balanced when one customer or one category holds a large share of rows.

Money sums are exact decimals, 0 when every input is NULL; ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quayside.functions.dates import month_of, year_of
from quayside.operators.orders import HIGH_VALUE, detail_sums, valid_headers
from quayside.operators.ranking import count_strictly_below_each
from quayside.operators.sequences import CHUNK, with_previous
from quayside.session import materialize

MONEY = "decimal(38,2)"


def _money(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _units() -> Column:
    return F.coalesce(F.sum("units"), F.lit(0)).cast("bigint")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def product_lines(headers: DataFrame, details: DataFrame, *keys: str) -> DataFrame:
    """One row per usable header row and distinct ``keys`` value among its order's lines.

    Carries the sums of ``amount``, ``profit`` and ``quantity`` (as ``units``) over
    those lines. An order without details gives one row with NULL keys and sums,
    as its NULL-padded fact line would.
    """
    h = valid_headers(headers)
    sums = detail_sums(details, *keys)
    return h.join(sums, "orderid", "left")


def monthly_sales_trend(header_lines: DataFrame) -> DataFrame:
    """Per calendar month: revenue, profit, units, orders and change on the previous month."""
    monthly = header_lines.groupBy(
        year_of("orderdate").alias("year"), month_of("orderdate").alias("month")
    ).agg(
        _money("amount").alias("revenue"),
        _money("profit").alias("profit"),
        _units().alias("units"),
        F.countDistinct("orderid").alias("orders"),
    )
    # One row per month, so ordering them all in one task is cheap.
    month_index = F.col("year") * 12 + F.col("month")
    by_month = Window.orderBy("year", "month")
    follows = F.lag(month_index).over(by_month) == month_index - 1
    change = F.when(follows, F.col("revenue") - F.lag("revenue").over(by_month))
    return monthly.select("year", "month", "revenue", "profit", "units", "orders", change.cast(MONEY).alias("revenue_change"))


def category_profitability(product_lines: DataFrame) -> DataFrame:
    """Revenue, profit, units and margin per subcategory, category subtotal and grand total."""
    rolled = product_lines.rollup("category", "subcategory").agg(
        _money("amount").alias("revenue"),
        _money("profit").alias("profit"),
        _units().alias("units"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category").otherwise("total")
    )
    return rolled.select(
        "category", "subcategory", level.alias("level"), "revenue", "profit", "units",
        _ratio(F.col("profit"), F.col("revenue")).alias("margin"),
    )


def regional_sales(header_lines: DataFrame) -> DataFrame:
    """Revenue, profit, orders and customers per delivery state and city."""
    return header_lines.groupBy("state", "city").agg(
        _money("amount").alias("revenue"),
        _money("profit").alias("profit"),
        F.countDistinct("orderid").alias("orders"),
        F.countDistinct("customername").alias("customers"),
    )


def _per_customer(header_lines: DataFrame) -> DataFrame:
    return header_lines.where(F.col("customername").isNotNull()).groupBy("customername")


def top_customers(header_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most revenue; ties by name in code-point order."""
    per_customer = _per_customer(header_lines).agg(
        _money("amount").alias("revenue"),
        F.countDistinct("orderid").alias("orders"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
    )
    return per_customer.orderBy(F.col("revenue").desc(), F.col("customername").asc()).limit(k)


def segment_summary(header_lines: DataFrame) -> DataFrame:
    """Orders, revenue, profit and mean order value per order value label."""
    per_label = header_lines.groupBy("customer_segment").agg(
        F.countDistinct("orderid").alias("orders"),
        _money("amount").alias("revenue"),
        _money("profit").alias("profit"),
    )
    return per_label.withColumn("avg_order_value", _ratio(F.col("revenue"), F.col("orders")))


def _high_value_orders() -> Column:
    return F.countDistinct(F.when(F.col("customer_segment") == HIGH_VALUE, F.col("orderid"))).alias(
        "high_value_orders"
    )


def daily_sales_summary(header_lines: DataFrame) -> DataFrame:
    """Per order date: orders, fact lines, revenue, profit, units and High Value orders."""
    return header_lines.groupBy("orderdate").agg(
        F.countDistinct("orderid").alias("orders"),
        F.sum("lines").cast("bigint").alias("lines"),
        _money("amount").alias("revenue"),
        _money("profit").alias("profit"),
        _units().alias("units"),
        _high_value_orders(),
    )


def customer_order_summary(header_lines: DataFrame) -> DataFrame:
    """Per customer name: orders, revenue, profit, first and last order, mean order value."""
    per_customer = _per_customer(header_lines).agg(
        F.countDistinct("orderid").alias("orders"),
        _money("amount").alias("revenue"),
        _money("profit").alias("profit"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
        _high_value_orders(),
    )
    return per_customer.select(
        "customername", "orders", "revenue", "profit", "first_order", "last_order",
        _ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        "high_value_orders",
    )


def category_monthly_revenue(product_lines: DataFrame) -> DataFrame:
    """Revenue, profit and units per category and month, with the category's share of the month."""
    monthly = product_lines.groupBy(
        year_of("orderdate").alias("year"), month_of("orderdate").alias("month"), "category"
    ).agg(_money("amount").alias("revenue"), _money("profit").alias("profit"), _units().alias("units"))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return monthly.withColumn("share", _ratio(F.col("revenue"), month_total))


def _top_k_within(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.col("revenue").desc(), F.col(item).asc())
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def subcategory_rank_in_category(product_lines: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` subcategories by revenue within each category."""
    known = product_lines.where(F.col("category").isNotNull() & F.col("subcategory").isNotNull())
    revenue = known.groupBy("category", "subcategory").agg(_money("amount").alias("revenue"))
    return _top_k_within(revenue, "category", "subcategory", k)


def top_cities_per_state(header_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cities with most revenue in each state."""
    known = header_lines.where(F.col("state").isNotNull() & F.col("city").isNotNull())
    revenue = known.groupBy("state", "city").agg(
        _money("amount").alias("revenue"), F.countDistinct("orderid").alias("orders")
    )
    return _top_k_within(revenue, "state", "city", k).select("state", "city", "revenue", "orders", "rank")


def state_category_cube(product_lines: DataFrame) -> DataFrame:
    """Revenue, profit and orders for every state and category combination and all subtotals."""
    cubed = product_lines.cube("state", "category").agg(
        _money("amount").alias("revenue"),
        _money("profit").alias("profit"),
        F.countDistinct("orderid").alias("orders"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "state_category")
        .when(F.col("_gid") == 1, "state")
        .when(F.col("_gid") == 2, "category")
        .otherwise("total")
    )
    return cubed.select("state", "category", level.alias("level"), "revenue", "profit", "orders")


def weekday_sales_profile(header_lines: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per ISO day of week (1 = Monday)."""
    weekday = (F.weekday("orderdate") + 1).alias("weekday")
    per_day = header_lines.groupBy(weekday).agg(
        F.countDistinct("orderid", "orderdate").alias("orders"), _money("amount").alias("revenue")
    )
    return per_day.withColumn("avg_order_value", _ratio(F.col("revenue"), F.col("orders")))


def running_revenue_by_day(header_lines: DataFrame) -> DataFrame:
    """Daily revenue with its calendar year-to-date running total."""
    daily = header_lines.groupBy("orderdate").agg(_money("amount").alias("revenue"))
    ytd = Window.partitionBy(F.year("orderdate")).orderBy("orderdate").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast(MONEY))


def customer_monthly_cohorts(header_lines: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again ``months_since`` months later.

    One pass: distinct (customer, month) rows - at most one per calendar month per
    customer, so even the busiest customer is a short group - get their cohort
    month from a window over the customer, then are counted per cohort and offset.
    """
    named = header_lines.where(F.col("customername").isNotNull())
    month_index = F.year("orderdate") * 12 + F.month("orderdate") - 1
    active = named.select("customername", month_index.alias("_m")).distinct()
    with_cohort = active.withColumn("_c", F.min("_m").over(Window.partitionBy("customername")))
    counts = with_cohort.groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    # Every cohort member is active in its first month, so month 0 holds the cohort size.
    sizes = counts.where(F.col("months_since") == 0).select("_c", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "_c").select(
        F.floor(F.col("_c") / 12).cast("bigint").alias("cohort_year"),
        (F.col("_c") % 12 + 1).cast("bigint").alias("cohort_month"),
        "months_since", "customers", "cohort_size",
    )


def customer_rfm_scores(header_lines: DataFrame, bands: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``bands`` per customer name.

    A score is ``1 + floor(bands * c / N)`` capped at ``bands``, where ``c`` counts the
    customers strictly worse on that measure and ``N`` all customers; equal values
    get equal scores. Ranks are exact and computed without a global sort.
    """
    per_customer = _per_customer(header_lines).agg(
        F.max("orderdate").alias("_last"),
        F.countDistinct("orderid").alias("frequency"),
        _money("amount").alias("monetary"),
    )
    # Read by the ranks and by a scalar: materialize it once.
    per_customer = materialize(per_customer)
    # The newest order counts even when it names no customer.
    as_of = header_lines.agg(F.date_add(F.max("orderdate"), 1).alias("_as_of")).scalar()
    scored = per_customer.withColumn("_as_of", as_of).withColumn(
        "recency_days", F.datediff("_as_of", "_last").cast("int")
    )
    measures = {"_r_below": -F.col("recency_days"), "_f_below": F.col("frequency"), "_m_below": F.col("monetary")}
    scored = count_strictly_below_each(scored, "customername", measures)
    n = per_customer.agg(F.count(F.lit(1)).alias("_n")).scalar()
    scored = scored.withColumn("_total", n)

    def score(below: str) -> Column:
        return F.least(F.lit(bands), F.floor(F.lit(bands) * F.col(below) / F.col("_total")) + 1).cast("int")

    return scored.select(
        "customername", "recency_days", "frequency", "monetary",
        score("_r_below").alias("r_score"), score("_f_below").alias("f_score"), score("_m_below").alias("m_score"),
    )


def customer_state_migration(headers: DataFrame) -> DataFrame:
    """Orders delivered to another state than the same customer's order before, with both states.

    An order is a distinct customer name, order number and date. Orders whose header rows
    name no state, or several, don't tell where they went and are passed over. Orders
    follow each other by date, then order number. The ordered scan runs per customer and
    day, so an account that places a large share of all orders is spread over tasks.
    """
    named = valid_headers(headers).where(F.col("customername").isNotNull())
    orders = named.groupBy("customername", "orderid", "orderdate").agg(
        F.min("state").alias("to_state"), F.max("state").alias("_other")
    )
    placed = orders.where(F.col("to_state") == F.col("_other")).select(
        "customername", F.struct("orderdate", "orderid").alias("at"), "to_state", F.col("orderdate").alias(CHUNK)
    )
    moves = with_previous(placed, "customername", "at", ["to_state"]).where(F.col("prev_to_state") != F.col("to_state"))
    return moves.select(
        "customername", "at.orderid", "at.orderdate", F.col("prev_to_state").alias("from_state"), "to_state",
        month_of("at.orderdate").alias("month"), year_of("at.orderdate").alias("year"),
    )


def customer_churn_risk(headers: DataFrame, lapsing: float = 1.0, at_risk: float = 2.0) -> DataFrame:
    """Per customer name: time since the last order relative to the usual reorder interval.

    ``avg_reorder_days`` is the mean gap between consecutive distinct order days.
    Those gaps telescope, so the mean is ``(last - first) / (order_days - 1)``: one
    aggregation with map-side partial results, no ordered scan over a customer
    (the shared walk-in account alone holds a large share of orders).
    ``days_since_last`` counts from the day after the latest order of any customer.
    ``overdue_ratio`` divides the two; ``risk`` is ``one_time`` for fewer than two
    order days, ``at_risk`` from ``at_risk`` reorder intervals, ``lapsing`` from
    ``lapsing`` and ``active`` below.
    """
    named = valid_headers(headers).where(F.col("customername").isNotNull())
    per_customer = named.groupBy("customername").agg(
        F.countDistinct("orderid").alias("orders"),
        F.countDistinct("orderdate").alias("order_days"),
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
    )
    # A global maximum over the rows (partial per task), not over the grouped customers.
    as_of = named.agg(F.date_add(F.max("orderdate"), 1)).scalar()
    since = F.datediff(as_of, F.col("last_order")).cast("int")
    interval = F.when(
        F.col("order_days") >= 2,
        F.datediff("last_order", "first_order").cast("double") / (F.col("order_days") - 1).cast("double"),
    )
    with_gaps = per_customer.select("*", since.alias("days_since_last"), interval.alias("avg_reorder_days"))
    ratio = F.col("days_since_last").cast("double") / F.col("avg_reorder_days")
    risk = (
        F.when(F.col("avg_reorder_days").isNull(), F.lit("one_time"))
        .when(F.col("overdue_ratio") >= at_risk, F.lit("at_risk"))
        .when(F.col("overdue_ratio") >= lapsing, F.lit("lapsing"))
        .otherwise(F.lit("active"))
    )
    return with_gaps.withColumn("overdue_ratio", ratio).withColumn("risk", risk).select(
        "customername", "orders", "order_days", "first_order", "last_order",
        "days_since_last", "avg_reorder_days", "overdue_ratio", "risk",
    )
