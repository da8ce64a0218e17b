"""Reference SQL (DuckDB dialect) stating what the order queries return.

Each statement reads the raw tables ``order_headers`` and ``order_details`` as
views and is written in the plainest brute-force form - expanded fact lines and
window sums - so that tests can compare the Spark operators, which aggregate
before joining, against an independent statement of the result.
"""

# Surrounding white space removed; ISO day optionally followed by a time of day.
_TRIMMED = r"regexp_replace(orderdate, '^\s+|\s+$', '', 'g')"
_PARSED_DATE = (
    f"CASE WHEN regexp_matches({_TRIMMED}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
    f"THEN CAST(try_strptime(substr({_TRIMMED}, 1, 10), '%Y-%m-%d') AS DATE) END"
)

PARSED_HEADERS_CTE = f"""
parsed AS (
  SELECT orderid, orderdate AS orderdate_text, {_PARSED_DATE} AS orderdate, customername, state, city
  FROM order_headers
)"""

FACT_CTES = PARSED_HEADERS_CTE + """,
fact_base AS (
  SELECT p.orderid, p.orderdate, p.customername, p.state, p.city,
         d.amount, d.profit, d.quantity, d.category, d.subcategory
  FROM parsed p
  LEFT JOIN (SELECT * FROM order_details WHERE orderid IS NOT NULL) d ON p.orderid = d.orderid
  WHERE p.orderid IS NOT NULL AND p.orderdate IS NOT NULL
),
fact AS (
  SELECT *,
    coalesce(sum(amount) OVER (PARTITION BY orderid, orderdate), 0) AS total_revenue,
    coalesce(sum(profit) OVER (PARTITION BY orderid, orderdate), 0) AS total_profit,
    CASE WHEN coalesce(sum(amount) OVER (PARTITION BY orderid, orderdate), 0) > 1000
         THEN 'High Value' ELSE 'Low Value' END AS customer_segment
  FROM fact_base
)"""

_FACT_COLUMNS = """
  orderid, orderdate, customername, state, city,
  CAST(amount AS DECIMAL(38,9)) AS amount, CAST(profit AS DECIMAL(38,9)) AS profit,
  CAST(quantity AS BIGINT) AS quantity, category, subcategory,
  CAST(total_revenue AS DECIMAL(38,9)) AS total_revenue, CAST(total_profit AS DECIMAL(38,9)) AS total_profit,
  customer_segment, CAST(month(orderdate) AS BIGINT) AS month, CAST(year(orderdate) AS BIGINT) AS year"""

ORDER_DATE_PARSE_SQL = f"""
WITH {PARSED_HEADERS_CTE}
SELECT orderid, orderdate_text, orderdate,
       CAST(month(orderdate) AS BIGINT) AS month, CAST(year(orderdate) AS BIGINT) AS year
FROM parsed"""

ORDER_FACT_HISTORY_SQL = f"""
WITH {FACT_CTES}
SELECT {_FACT_COLUMNS}
FROM fact"""


ORDER_FACT_EXPORT_SQL = f"""
SELECT * REPLACE (strftime(orderdate, '%Y-%m-%d') AS orderdate) FROM ({ORDER_FACT_HISTORY_SQL})"""


def daily_order_fact_sql(run_date: str) -> str:
    """Fact rows of orders dated the day before ``run_date`` (ISO text)."""
    return f"""
WITH {FACT_CTES}
SELECT {_FACT_COLUMNS}
FROM fact
WHERE orderdate = DATE '{run_date}' - INTERVAL 1 DAY"""


def order_fact_range_sql(first_day: str, last_day: str) -> str:
    """Fact rows of orders dated ``first_day`` to ``last_day`` inclusive."""
    return f"""
WITH {FACT_CTES}
SELECT {_FACT_COLUMNS}
FROM fact
WHERE orderdate BETWEEN DATE '{first_day}' AND DATE '{last_day}'"""


ORDER_TOTALS_SQL = f"""
WITH {FACT_CTES}
SELECT orderid, orderdate,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS total_profit,
       CASE WHEN coalesce(sum(amount), 0) > 1000 THEN 'High Value' ELSE 'Low Value' END AS customer_segment
FROM fact
GROUP BY orderid, orderdate"""

_BLANK = r"regexp_matches({c}, '^\s*$')"

ORDER_HEADER_VALIDATION_SQL = f"""
WITH {PARSED_HEADERS_CTE},
checked AS (
  SELECT orderid, orderdate_text AS orderdate, customername, state, city,
    CASE WHEN orderid IS NULL OR {_BLANK.format(c='orderid')} THEN 'missing_orderid'
         WHEN orderdate_text IS NULL OR {_BLANK.format(c='orderdate_text')} THEN 'missing_date'
         WHEN orderdate IS NULL THEN 'invalid_date' END AS reason
  FROM parsed
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY orderid, orderdate, customername, state, city ORDER BY 1) AS rn
  FROM checked WHERE reason IS NULL
)
SELECT orderid, orderdate, customername, state, city, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT orderid, orderdate, customername, state, city, 'repeated_row' FROM numbered WHERE rn > 1"""

ORDER_DETAIL_VALIDATION_SQL = f"""
WITH checked AS (
  SELECT d.*,
    CASE WHEN d.orderid IS NULL OR {_BLANK.format(c='d.orderid')} THEN 'missing_orderid'
         WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.orderid = d.orderid) THEN 'orphan'
         WHEN d.amount IS NULL THEN 'missing_amount' END AS reason
  FROM order_details d
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY orderid, amount, profit, quantity, category, subcategory ORDER BY 1) AS rn
  FROM checked WHERE reason IS NULL
)
SELECT orderid, amount, profit, quantity, category, subcategory, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT orderid, amount, profit, quantity, category, subcategory, 'repeated_row' FROM numbered WHERE rn > 1"""

ORDERS_WITHOUT_DETAILS_SQL = f"""
WITH {PARSED_HEADERS_CTE}
SELECT orderid, orderdate, count(*) AS header_rows
FROM parsed p
WHERE orderid IS NOT NULL AND orderdate IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_details d WHERE d.orderid = p.orderid)
GROUP BY orderid, orderdate"""

ORPHAN_ORDER_DETAILS_SQL = """
SELECT orderid, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM order_details d
WHERE orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.orderid = d.orderid)
GROUP BY orderid"""

DUPLICATE_ORDER_HEADERS_SQL = """
SELECT orderid, count(*) AS header_rows,
       count(DISTINCT (orderid, orderdate, customername, state, city)) AS versions
FROM order_headers WHERE orderid IS NOT NULL
GROUP BY orderid HAVING count(*) >= 2"""

LOSS_MAKING_ORDERS_SQL = f"""
WITH {FACT_CTES}
SELECT orderid, orderdate,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS total_profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines
FROM fact GROUP BY orderid, orderdate
HAVING coalesce(sum(profit), 0) < 0"""

_BASKETS_CTE = f"""
{PARSED_HEADERS_CTE},
items AS (
  SELECT DISTINCT d.orderid, d.subcategory AS item
  FROM order_details d
  WHERE d.orderid IS NOT NULL AND d.subcategory IS NOT NULL
    AND EXISTS (SELECT 1 FROM parsed p WHERE p.orderid = d.orderid AND p.orderdate IS NOT NULL)
),
nb AS (SELECT count(DISTINCT orderid) AS b FROM items),
holding AS (SELECT item, count(*) AS n FROM items GROUP BY item)"""

SUBCATEGORY_PAIR_AFFINITY_SQL = f"""
WITH {_BASKETS_CTE},
pairs AS (
  SELECT x.item AS a, y.item AS b, count(*) AS orders
  FROM items x JOIN items y ON x.orderid = y.orderid AND x.item < y.item
  GROUP BY 1, 2
)
SELECT p.a, p.b, p.orders,
  CAST(p.orders AS DOUBLE) / (SELECT b FROM nb) AS support,
  CAST(p.orders AS DOUBLE) / ha.n AS confidence_ab,
  CAST(p.orders AS DOUBLE) / hb.n AS confidence_ba,
  (CAST(p.orders AS DOUBLE) / (SELECT b FROM nb))
    / ((CAST(ha.n AS DOUBLE) / (SELECT b FROM nb)) * (CAST(hb.n AS DOUBLE) / (SELECT b FROM nb))) AS lift
FROM pairs p JOIN holding ha ON ha.item = p.a JOIN holding hb ON hb.item = p.b"""


def frequent_subcategory_sets_sql(min_support: float = 0.01) -> str:
    """Level-wise (Apriori) enumeration of frequent item sets."""
    return f"""
WITH RECURSIVE {_BASKETS_CTE},
baskets AS (SELECT orderid, list(item) AS basket FROM items GROUP BY orderid),
frequent_items AS (SELECT item FROM holding WHERE n >= {min_support} * (SELECT b FROM nb)),
sets(itemset) AS (
  SELECT [item] FROM frequent_items
  UNION ALL
  SELECT list_append(s.itemset, f.item)
  FROM sets s JOIN frequent_items f ON f.item > s.itemset[len(s.itemset)]
  WHERE (SELECT count(*) FROM baskets bk WHERE list_has_all(bk.basket, list_append(s.itemset, f.item)))
        >= {min_support} * (SELECT b FROM nb)
)
SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, c AS orders, CAST(c AS DOUBLE) / (SELECT b FROM nb) AS support
FROM (SELECT itemset, (SELECT count(*) FROM baskets bk WHERE list_has_all(bk.basket, itemset)) AS c FROM sets)"""
