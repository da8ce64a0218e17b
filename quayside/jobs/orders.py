"""Order-side jobs over ``order_headers`` and ``order_details``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import month_of, year_of
from quayside.operators import baskets as bk
from quayside.operators.anonymized_extract import anonymized_lines
from quayside.operators import customer_history as history
from quayside.operators import messages as msg
from quayside.operators import order_quality as oq
from quayside.operators import models
from quayside.operators import orders as ops
from quayside.operators import sales_reports as sales
from quayside.operators.state_forecast import delivery_state_forecast as forecast_states
from quayside.operators.spellings import standardize_spellings
from quayside.plans.address_history import build_address_history
from quayside.session import materialize, run_dir
from quayside.sources.tables import read_order_details, read_order_headers


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_order_headers(spark, data_dir), read_order_details(spark, data_dir)


def order_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header row's date text with its lenient parse, month and year."""
    parsed = ops.parsed_headers(read_order_headers(spark, data_dir))
    return parsed.select(
        "orderid", "orderdate_text", "orderdate", month_of("orderdate").alias("month"), year_of("orderdate").alias("year")
    )


def order_fact_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fact lines, with one standard spelling per name and category."""
    return standardize_spellings(ops.fact_lines(*_tables(spark, data_dir)))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with its totals and value label."""
    return ops.order_totals(*_tables(spark, data_dir))


def _header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.header_lines(*_tables(spark, data_dir))


def _product_lines(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return sales.product_lines(*_tables(spark, data_dir), *keys)


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_trend(_header_lines(spark, data_dir))


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_profitability(_product_lines(spark, data_dir, "category", "subcategory"))


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.regional_sales(_header_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return sales.top_customers(_header_lines(spark, data_dir), k)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.segment_summary(_header_lines(spark, data_dir))


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales_summary(_header_lines(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_order_summary(_header_lines(spark, data_dir))


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_monthly_revenue(_product_lines(spark, data_dir, "category"))


def subcategory_rank_in_category(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return sales.subcategory_rank_in_category(_product_lines(spark, data_dir, "category", "subcategory"), k)


def top_cities_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return sales.top_cities_per_state(_header_lines(spark, data_dir), k)


def state_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.state_category_cube(_product_lines(spark, data_dir, "category"))


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_sales_profile(_header_lines(spark, data_dir))


def running_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.running_revenue_by_day(_header_lines(spark, data_dir))


def customer_monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_monthly_cohorts(_header_lines(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_rfm_scores(_header_lines(spark, data_dir))


def orders_without_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return oq.orders_without_details(*_tables(spark, data_dir))


def orphan_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return oq.orphan_order_details(*_tables(spark, data_dir))


def duplicate_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return oq.duplicate_order_headers(read_order_headers(spark, data_dir))


def loss_making_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return oq.loss_making_orders(*_tables(spark, data_dir))


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return oq.order_value_quantiles_approx(order_totals(spark, data_dir))


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return oq.monthly_customers_approx(_header_lines(spark, data_dir))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.customer_name_variants(read_order_headers(spark, data_dir))


def subcategory_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.subcategory_pair_affinity(materialize(bk.basket_items(*_tables(spark, data_dir))))


def frequent_subcategory_sets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    return bk.frequent_subcategory_sets(materialize(bk.basket_items(*_tables(spark, data_dir))), min_support)


def customer_subcategory_suggestions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The subcategories that each customer is likeliest to buy next, for personal offers."""
    return bk.subcategory_suggestions(_product_lines(spark, data_dir, "subcategory"), k)


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_value_clusters(_header_lines(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_revenue_forecast(_header_lines(spark, data_dir))


def customer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_churn_risk(read_order_headers(spark, data_dir))


def customer_state_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_state_migration(read_order_headers(spark, data_dir))


def delivery_state_forecast(spark: SparkSession, data_dir: str, as_of: str | None = None, weeks: int = 8) -> DataFrame:
    return forecast_states(_header_lines(spark, data_dir), as_of, weeks)


def order_extract_anonymized(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Write the order lines that may leave the company as files of their own; return them read back."""
    path = run_dir(spark, "order_extract_anonymized")
    anonymized_lines(*_tables(spark, data_dir), k).write.parquet(path)
    return spark.read.parquet(path)


def customer_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_name_typos(read_order_headers(spark, data_dir))


def customer_reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_reorder_survival(read_order_headers(spark, data_dir))


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored address history after merging every month of the order headers."""
    return build_address_history(spark, read_order_headers(spark, data_dir), run_dir(spark, "customer_address_history"))
