"""Reference SQL (DuckDB dialect) for order versions, the backlog and order lines."""

from __future__ import annotations

from marketlake.operators.analytics_sql import CURRENT_ORDER_STATUS_SQL
from marketlake.operators.cleaning_sql import silver_ctes
from marketlake.specs import ORDERS

_STATE = [c for c in ORDERS.column_names if c != "order_id"]
_GREATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in _STATE)
_ROW = "row(" + ", ".join(_STATE) + ")"

ORDER_HISTORY_SQL = f"""
WITH one AS (
  SELECT * FROM bronze_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, ingested_at ORDER BY {_GREATEST_FIRST}) = 1),
changed AS (
  SELECT * FROM one WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
  QUALIFY row_number() OVER w = 1 OR {_ROW} IS DISTINCT FROM lag({_ROW}) OVER w)
SELECT order_id, row_number() OVER w AS version, {", ".join(_STATE)}, ingested_at AS valid_from,
       lead(ingested_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
"""


def _day(c: str) -> str:
    return f"CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE)"


OPEN_ORDERS_BY_DAY_SQL = f"""
WITH o AS (
  SELECT {_day('order_purchase_timestamp')} AS bought, {_day('order_delivered_customer_date')} AS got,
         {_day('order_estimated_delivery_date')} AS due
  FROM ({CURRENT_ORDER_STATUS_SQL}) AS s
  WHERE {_day('order_purchase_timestamp')} IS NOT NULL
    AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')),
days AS (
  SELECT CAST(unnest(generate_series(least(min(bought), min(got)), greatest(max(bought), max(got)),
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(*) FILTER (bought = day) AS purchased, count(*) FILTER (got = day) AS delivered,
       count(*) FILTER (bought <= day AND (got IS NULL OR got > day)) AS open_orders,
       count(*) FILTER (bought <= day AND (got IS NULL OR got > day) AND due < day) AS overdue_orders
FROM days, o GROUP BY day
"""

ORDER_LINE_FACTS_SQL = silver_ctes(
    "order_items", "customers", "sellers", "products", "product_category_translation") + f"""
, o AS ({CURRENT_ORDER_STATUS_SQL}),
c AS (SELECT customer_id, max(customer_unique_id) AS customer_unique_id, max(customer_state) AS customer_state
      FROM customers GROUP BY 1),
s AS (SELECT seller_id, max(seller_state) AS seller_state FROM sellers GROUP BY 1),
p AS (SELECT product_id, max(product_category_name) AS product_category_name FROM products GROUP BY 1),
t AS (SELECT product_category_name, max(product_category_name_english) AS product_category_name_english
      FROM product_category_translation GROUP BY 1)
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, o.order_status,
       o.order_purchase_timestamp, o.order_delivered_customer_date, c.customer_unique_id, c.customer_state,
       s.seller_state, p.product_category_name, t.product_category_name_english
FROM order_items i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN s ON i.seller_id = s.seller_id LEFT JOIN p ON i.product_id = p.product_id
LEFT JOIN t ON p.product_category_name = t.product_category_name
"""
