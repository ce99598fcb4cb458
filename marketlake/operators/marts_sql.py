"""Reference SQL (DuckDB dialect) for the gold tables and dashboard datasets."""

from __future__ import annotations

from marketlake.operators.cleaning_sql import silver_ctes

MONEY = "DECIMAL(24,6)"


def sql_money_sum(c: str) -> str:
    return f"CAST(ROUND(SUM(CAST({c} AS {MONEY})), 2) AS DOUBLE)"


def sql_round_ratio(total: str, count: str, places: int) -> str:
    """total / count rounded half away from zero, in exact integer arithmetic
    (total and count are integers)."""
    scale = 10 ** places
    return (
        f"CASE WHEN {count} = 0 THEN NULL ELSE CAST(sign({total}) * "
        f"((abs(CAST({total} AS HUGEINT)) * {2 * scale} + {count}) // (2 * {count})) "
        f"AS DOUBLE) / {scale} END"
    )


def sql_whole_days(start: str, end: str) -> str:
    return f"CAST(trunc((epoch({end}) - epoch({start})) / 86400) AS BIGINT)"


def sql_parse(c: str) -> str:
    return f"strptime({c}, '%Y-%m-%d %H:%M:%S')"


REVENUE_BY_CATEGORY_SQL = silver_ctes("orders", "order_items", "products") + f"""
SELECT p.product_category_name, COUNT(*) AS total_orders, {sql_money_sum('i.price')} AS total_revenue
FROM orders o JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
"""

MONTHLY_REVENUE_SQL = silver_ctes("orders", "order_items") + f"""
SELECT substr(o.order_purchase_timestamp, 1, 7) AS year_month, COUNT(*) AS total_orders,
       {sql_money_sum('i.price')} AS total_revenue
FROM orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY 1
"""

DELIVERY_DAYS_BODY = f"""
SELECT order_id, customer_id, {sql_parse('order_purchase_timestamp')} AS purchased_at,
       {sql_parse('order_delivered_customer_date')} AS delivered_at,
       {sql_whole_days(sql_parse('order_purchase_timestamp'), sql_parse('order_delivered_customer_date'))}
         AS delivery_days
FROM orders
WHERE order_status = 'delivered'
  AND order_purchase_timestamp <> '' AND order_delivered_customer_date <> ''
"""

ORDER_DELIVERY_DAYS_SQL = silver_ctes("orders") + DELIVERY_DAYS_BODY

AVG_DELIVERY_TIME_BY_STATE_SQL = silver_ctes("orders", "customers") + f"""
, days AS ({DELIVERY_DAYS_BODY})
SELECT c.customer_state, COUNT(*) AS total_orders,
       {sql_round_ratio('SUM(d.delivery_days)', 'COUNT(*)', 1)} AS avg_delivery_days
FROM days d JOIN customers c ON d.customer_id = c.customer_id
GROUP BY c.customer_state
"""

PAYMENT_METHOD_BREAKDOWN_SQL = silver_ctes("order_payments") + f"""
SELECT payment_type, COUNT(*) AS total_orders, {sql_money_sum('payment_value')} AS total_value,
       {sql_round_ratio('SUM(payment_installments)', 'COUNT(payment_installments)', 1)}
         AS avg_installments
FROM order_payments
GROUP BY payment_type
"""

TOP_SELLERS_BY_REVENUE_SQL = silver_ctes("order_items", "sellers") + f"""
SELECT s.seller_id, s.seller_city, s.seller_state, COUNT(*) AS total_orders,
       {sql_money_sum('i.price')} AS total_revenue
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2, 3
"""

HEADLINE_KPIS_SQL = silver_ctes("orders", "order_items", "customers", "sellers") + f"""
SELECT (SELECT COUNT(*) FROM orders) AS total_orders,
       (SELECT {sql_money_sum('price')} FROM order_items) AS total_revenue,
       (SELECT COUNT(DISTINCT customer_id) FROM customers) AS total_customers,
       (SELECT COUNT(DISTINCT seller_id) FROM sellers) AS total_sellers
"""

TOP_CATEGORIES_SQL = (
    f"SELECT * FROM ({REVENUE_BY_CATEGORY_SQL}) AS g "
    "ORDER BY total_revenue DESC NULLS LAST, product_category_name ASC NULLS LAST LIMIT 10"
)

PAYMENT_METHOD_SHARE_SQL = (
    f"SELECT payment_type, total_orders, total_orders / SUM(total_orders) OVER () AS share "
    f"FROM ({PAYMENT_METHOD_BREAKDOWN_SQL}) AS g"
)

KPI_TOTAL_ORDERS_SQL = silver_ctes("orders") + "SELECT COUNT(*) AS total_orders FROM orders"
KPI_TOTAL_REVENUE_SQL = (silver_ctes("order_items")
                         + f"SELECT {sql_money_sum('price')} AS total_revenue FROM order_items")
KPI_TOTAL_CUSTOMERS_SQL = (silver_ctes("customers")
                           + "SELECT COUNT(DISTINCT customer_id) AS total_customers FROM customers")
KPI_TOTAL_SELLERS_SQL = (silver_ctes("sellers")
                         + "SELECT COUNT(DISTINCT seller_id) AS total_sellers FROM sellers")
