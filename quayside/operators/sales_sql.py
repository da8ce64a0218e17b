"""Reference SQL (DuckDB dialect) stating what the sales reports return.

Each statement aggregates the expanded fact lines directly (see ``order_sql``), an
independent form of the pre-aggregated Spark operators in ``sales_reports``.
"""

from quayside.operators.order_sql import FACT_CTES, PARSED_HEADERS_CTE

_M = "DECIMAL(38,2)"

MONTHLY_SALES_TREND_SQL = f"""
WITH {FACT_CTES},
monthly AS (
  SELECT CAST(year(orderdate) AS BIGINT) AS year, CAST(month(orderdate) AS BIGINT) AS month,
         CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT orderid) AS orders
  FROM fact GROUP BY 1, 2
)
SELECT m.year, m.month, m.revenue, m.profit, m.units, m.orders,
       CAST(m.revenue - p.revenue AS {_M}) AS revenue_change
FROM monthly m
LEFT JOIN monthly p ON p.year * 12 + p.month = m.year * 12 + m.month - 1"""

CATEGORY_PROFITABILITY_SQL = f"""
WITH {FACT_CTES}
SELECT category, subcategory,
       CASE WHEN GROUPING(category, subcategory) = 0 THEN 'subcategory'
            WHEN GROUPING(category, subcategory) = 1 THEN 'category' ELSE 'total' END AS level,
       CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CASE WHEN coalesce(sum(amount), 0) <> 0
            THEN CAST(coalesce(sum(profit), 0) AS DOUBLE) / CAST(coalesce(sum(amount), 0) AS DOUBLE) END AS margin
FROM fact
GROUP BY ROLLUP (category, subcategory)"""

REGIONAL_SALES_SQL = f"""
WITH {FACT_CTES}
SELECT state, city, CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
       count(DISTINCT orderid) AS orders, count(DISTINCT customername) AS customers
FROM fact GROUP BY state, city"""


def top_customers_sql(k: int = 10) -> str:
    return f"""
WITH {FACT_CTES}
SELECT customername, CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, count(DISTINCT orderid) AS orders,
       min(orderdate) AS first_order, max(orderdate) AS last_order
FROM fact WHERE customername IS NOT NULL
GROUP BY customername
ORDER BY revenue DESC, customername ASC
LIMIT {k}"""


SEGMENT_SUMMARY_SQL = f"""
WITH {FACT_CTES}
SELECT customer_segment, count(DISTINCT orderid) AS orders,
       CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(DISTINCT orderid) AS avg_order_value
FROM fact GROUP BY customer_segment"""

DAILY_SALES_SUMMARY_SQL = f"""
WITH {FACT_CTES}
SELECT orderdate, count(DISTINCT orderid) AS orders, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT CASE WHEN customer_segment = 'High Value' THEN orderid END) AS high_value_orders
FROM fact GROUP BY orderdate"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {FACT_CTES}
SELECT customername, count(DISTINCT orderid) AS orders,
       CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
       min(orderdate) AS first_order, max(orderdate) AS last_order,
       CAST(CAST(coalesce(sum(amount), 0) AS {_M}) AS DOUBLE) / count(DISTINCT orderid) AS avg_order_value,
       count(DISTINCT CASE WHEN customer_segment = 'High Value' THEN orderid END) AS high_value_orders
FROM fact WHERE customername IS NOT NULL GROUP BY customername"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
WITH {FACT_CTES},
g AS (
  SELECT CAST(year(orderdate) AS BIGINT) AS year, CAST(month(orderdate) AS BIGINT) AS month, category,
         CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM fact GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY year, month) <> 0
               THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE) END AS share
FROM g"""


def subcategory_rank_in_category_sql(k: int = 3) -> str:
    return f"""
WITH {FACT_CTES},
g AS (
  SELECT category, subcategory, CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue
  FROM fact WHERE category IS NOT NULL AND subcategory IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, subcategory ASC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= {k}"""


def top_cities_per_state_sql(k: int = 3) -> str:
    return f"""
WITH {FACT_CTES},
g AS (
  SELECT state, city, CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, count(DISTINCT orderid) AS orders
  FROM fact WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY revenue DESC, city ASC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= {k}"""


STATE_CATEGORY_CUBE_SQL = f"""
WITH {FACT_CTES}
SELECT state, category,
       CASE GROUPING(state, category) WHEN 0 THEN 'state_category' WHEN 1 THEN 'state'
            WHEN 2 THEN 'category' ELSE 'total' END AS level,
       CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue, CAST(coalesce(sum(profit), 0) AS {_M}) AS profit,
       count(DISTINCT orderid) AS orders
FROM fact GROUP BY CUBE (state, category)"""

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH {FACT_CTES}
SELECT CAST(isodow(orderdate) AS INTEGER) AS weekday, count(DISTINCT (orderid, orderdate)) AS orders,
       CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue,
       CAST(CAST(coalesce(sum(amount), 0) AS {_M}) AS DOUBLE) / count(DISTINCT (orderid, orderdate)) AS avg_order_value
FROM fact GROUP BY 1"""

RUNNING_REVENUE_BY_DAY_SQL = f"""
WITH {FACT_CTES},
d AS (SELECT orderdate, CAST(coalesce(sum(amount), 0) AS {_M}) AS revenue FROM fact GROUP BY orderdate)
SELECT orderdate, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(orderdate) ORDER BY orderdate) AS {_M}) AS ytd_revenue
FROM d"""

CUSTOMER_MONTHLY_COHORTS_SQL = f"""
WITH {FACT_CTES},
active AS (SELECT DISTINCT customername, year(orderdate) * 12 + month(orderdate) - 1 AS m FROM fact WHERE customername IS NOT NULL),
cohort AS (SELECT customername, min(m) AS c FROM active GROUP BY customername),
sizes AS (SELECT c, count(*) AS cohort_size FROM cohort GROUP BY c)
SELECT CAST(a_c // 12 AS BIGINT) AS cohort_year, CAST(a_c % 12 + 1 AS BIGINT) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, customers, cohort_size
FROM (
  SELECT co.c AS a_c, a.m - co.c AS months_since, count(*) AS customers
  FROM active a JOIN cohort co USING (customername) GROUP BY 1, 2
) x JOIN sizes s ON s.c = x.a_c"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH {FACT_CTES},
reference_day AS (SELECT max(orderdate) + 1 AS as_of FROM fact),
c AS (
  SELECT customername, CAST((SELECT as_of FROM reference_day) - max(orderdate) AS INTEGER) AS recency_days,
         count(DISTINCT orderid) AS frequency, CAST(coalesce(sum(amount), 0) AS {_M}) AS monetary
  FROM fact WHERE customername IS NOT NULL GROUP BY customername
),
n AS (SELECT count(*) AS n FROM c)
SELECT customername, recency_days, frequency, monetary,
  CAST(least(5, 1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                               - count(*) OVER (PARTITION BY recency_days)) / (SELECT n FROM n))) AS INTEGER) AS r_score,
  CAST(least(5, 1 + floor(5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                               - count(*) OVER (PARTITION BY frequency)) / (SELECT n FROM n))) AS INTEGER) AS f_score,
  CAST(least(5, 1 + floor(5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                               - count(*) OVER (PARTITION BY monetary)) / (SELECT n FROM n))) AS INTEGER) AS m_score
FROM c"""

# Reorder gaps listed one by one with a window over each customer's distinct order days.
CUSTOMER_CHURN_RISK_SQL = f"""
WITH {PARSED_HEADERS_CTE},
named AS (
  SELECT * FROM parsed WHERE orderid IS NOT NULL AND orderdate IS NOT NULL AND customername IS NOT NULL
),
days AS (SELECT DISTINCT customername, orderdate FROM named),
gaps AS (
  SELECT customername, orderdate - lag(orderdate) OVER (PARTITION BY customername ORDER BY orderdate) AS gap
  FROM days
),
avg_gap AS (SELECT customername, avg(CAST(gap AS DOUBLE)) AS avg_reorder_days FROM gaps GROUP BY customername),
c AS (
  SELECT customername, count(DISTINCT orderid) AS orders, count(DISTINCT orderdate) AS order_days,
         min(orderdate) AS first_order, max(orderdate) AS last_order
  FROM named GROUP BY customername
),
as_of AS (SELECT max(last_order) + 1 AS d FROM c),
scored AS (
  SELECT c.*, CAST((SELECT d FROM as_of) - c.last_order AS INTEGER) AS days_since_last, g.avg_reorder_days
  FROM c JOIN avg_gap g USING (customername)
)
SELECT *, CAST(days_since_last AS DOUBLE) / avg_reorder_days AS overdue_ratio,
       CASE WHEN avg_reorder_days IS NULL THEN 'one_time'
            WHEN CAST(days_since_last AS DOUBLE) / avg_reorder_days >= 2.0 THEN 'at_risk'
            WHEN CAST(days_since_last AS DOUBLE) / avg_reorder_days >= 1.0 THEN 'lapsing'
            ELSE 'active' END AS risk
FROM scored"""

CUSTOMER_STATE_MIGRATION_SQL = f"""
WITH {PARSED_HEADERS_CTE},
placed AS (
  SELECT customername, orderid, orderdate, min(state) AS state
  FROM parsed WHERE orderid IS NOT NULL AND customername IS NOT NULL AND orderdate IS NOT NULL
  GROUP BY customername, orderid, orderdate HAVING count(DISTINCT state) = 1
),
steps AS (SELECT *, lag(state) OVER (PARTITION BY customername ORDER BY orderdate, orderid) AS from_state FROM placed)
SELECT customername, orderid, orderdate, from_state, state AS to_state,
       CAST(month(orderdate) AS BIGINT) AS month, CAST(year(orderdate) AS BIGINT) AS year
FROM steps WHERE from_state <> state"""
