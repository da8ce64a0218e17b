"""Physical plans: filters reach the Parquet scan, columns are pruned, no Python in hot paths."""

from quayside.jobs import orders as order_jobs
from quayside.jobs import sensors as sensor_jobs
from quayside.operators import orders
from quayside.sources.tables import read_order_details, read_order_headers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_is_pushed_and_columns_pruned(spark, small_dir):
    plan = _plan(sensor_jobs.device_time_buckets(spark, small_dir))
    assert "EqualTo(topic,iot_data)" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_order_reports_stay_in_the_jvm(spark, small_dir):
    for job in (order_jobs.monthly_sales_trend, order_jobs.category_profitability, order_jobs.customer_rfm_scores):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan


def test_sensor_reports_stay_in_the_jvm(spark, small_dir):
    for job in (sensor_jobs.device_sessions, sensor_jobs.device_moving_average, sensor_jobs.reading_dedup):
        assert "EvalPython" not in _plan(job(spark, small_dir))


def test_daily_load_pushes_a_prefilter_to_the_header_scan(spark, small_dir):
    fact = orders.daily_order_fact(read_order_headers(spark, small_dir), read_order_details(spark, small_dir), "2024-03-01")
    plan = _plan(fact)
    assert "StringContains(orderdate,2024-02-29)" in plan


def test_fact_lines_read_each_table_once_per_branch(spark, small_dir):
    fact = orders.fact_lines(read_order_headers(spark, small_dir), read_order_details(spark, small_dir))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 3


def test_fact_lines_read_the_details_once(spark, small_dir):
    fact = orders.fact_lines(read_order_headers(spark, small_dir), read_order_details(spark, small_dir))
    plan = _plan(fact)
    assert plan.count("FileScan parquet") == 2 and plan.count("Join") == 1


def test_runs_of_readings_are_found_without_a_join(spark, small_dir):
    for job in (sensor_jobs.device_sessions, sensor_jobs.stuck_sensor_runs):
        assert "Join" not in job(spark, small_dir)._jdf.queryExecution().toString()


def test_stuck_runs_move_the_readings_once(spark, small_dir):
    plan = _plan(sensor_jobs.stuck_sensor_runs(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2  # the readings, then the ends of each day's runs
