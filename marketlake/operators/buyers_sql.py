"""Reference SQL (DuckDB dialect) for returning buyers and for payouts to sellers."""

from __future__ import annotations

from marketlake.operators.analytics_sql import CURRENT_ORDER_STATUS_SQL
from marketlake.operators.cleaning_sql import silver_ctes

_PURCHASES = """
, b AS (SELECT c.customer_unique_id AS person, o.order_id, try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS bought_at
        FROM orders o JOIN customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
          AND try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

NEXT_CATEGORY_BOUGHT_SQL = silver_ctes("orders", "customers", "order_items", "products") + _PURCHASES + """
, g AS (SELECT DISTINCT i.order_id, p.product_category_name AS category
        FROM order_items i JOIN products p ON i.product_id = p.product_id WHERE p.product_category_name IS NOT NULL),
s AS (SELECT person, order_id, min(bought_at) AS bought_at FROM b WHERE order_id IN (SELECT order_id FROM g) GROUP BY ALL),
n AS (SELECT *, lead(order_id) OVER w AS next_id, lead(bought_at) OVER w AS next_at
      FROM s WINDOW w AS (PARTITION BY person ORDER BY bought_at, order_id))
SELECT a.category, z.category AS next_category, count(*) AS follow_ups, count(DISTINCT n.person) AS persons,
       sum(epoch(n.next_at) - epoch(n.bought_at)) / (86400.0 * count(*)) AS avg_days
FROM n JOIN g a ON n.order_id = a.order_id JOIN g z ON n.next_id = z.order_id
GROUP BY ALL
"""

# Looks back over the whole window for every day and person.
ACTIVE_BUYERS_BY_DAY_SQL = silver_ctes("orders", "customers") + _PURCHASES + """
, p AS (SELECT DISTINCT person, CAST(bought_at AS DATE) AS d FROM b),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM p),
active AS (
  SELECT day, person, bool_or(d > day - 365) AS today, bool_or(d < day AND d >= day - 365) AS yesterday, min(d) = day AS new
  FROM days JOIN p ON d <= day GROUP BY day, person)
SELECT day, count(*) FILTER (today) AS active_buyers, count(*) FILTER (new) AS first_time,
       count(*) FILTER (today AND NOT yesterday AND NOT new) AS returned, count(*) FILTER (yesterday AND NOT today) AS lost
FROM active GROUP BY day
"""

SELLER_PAYOUTS_SQL = silver_ctes("order_items", "order_payments") + f"""
, o AS (SELECT order_id, left(order_purchase_timestamp, 7) AS year_month FROM ({CURRENT_ORDER_STATUS_SQL}) AS s
        WHERE order_status = 'delivered'),
p AS (SELECT order_id, CAST(round(coalesce(sum(CAST(payment_value AS DECIMAL(38, 10))), 0), 2) * 100 AS HUGEINT) AS paid
      FROM order_payments GROUP BY order_id),
c AS (SELECT order_id, seller_id, CAST(sum(coalesce(CAST(price AS DECIMAL(28, 10)), 0) + coalesce(CAST(freight_value AS DECIMAL(28, 10)), 0))
             * 10000000000 AS HUGEINT) AS claim
      FROM order_items GROUP BY ALL),
t AS (SELECT order_id, CAST(sum(claim) AS HUGEINT) AS total FROM c GROUP BY order_id HAVING sum(claim) > 0 AND min(claim) >= 0),
f AS (SELECT o.order_id, year_month, seller_id, paid, paid * claim // total AS share, paid * claim % total AS cut_off
      FROM o JOIN p ON o.order_id = p.order_id JOIN t ON o.order_id = t.order_id JOIN c ON o.order_id = c.order_id
      WHERE paid >= 0),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY cut_off DESC, seller_id NULLS LAST) AS place,
             paid - sum(share) OVER (PARTITION BY order_id) AS left_over FROM f),
shares AS (
  SELECT year_month, seller_id, share + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS cents FROM r
  UNION ALL
  SELECT year_month, NULL, paid FROM o JOIN p ON o.order_id = p.order_id WHERE o.order_id NOT IN (SELECT order_id FROM f))
SELECT year_month, seller_id, count(*) AS orders, CAST(sum(cents) AS DOUBLE) / 100 AS payout FROM shares GROUP BY ALL
"""
