"""Reference SQL (DuckDB dialect) for the revenue cube."""

from __future__ import annotations

from marketlake.operators.order_state_sql import ORDER_LINE_FACTS_SQL

REVENUE_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(product_category_name) = 0 THEN 'product_category_name' END,
                 CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                 CASE WHEN grouping(year_month) = 0 THEN 'year_month' END) AS level,
       product_category_name, customer_state, year_month, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS buyers, CAST(round(sum(CAST(price AS DECIMAL(38, 10))), 2) AS DOUBLE) AS revenue
FROM (SELECT *, substr(order_purchase_timestamp, 1, 7) AS year_month FROM ({ORDER_LINE_FACTS_SQL}) AS f
      WHERE order_status = 'delivered') AS l
GROUP BY CUBE (product_category_name, customer_state, year_month)
"""
