"""Reference SQL (DuckDB dialect) for orders matched with other events by time."""

from __future__ import annotations

from marketlake.operators.analytics_sql import CURRENT_ORDER_STATUS_SQL
from marketlake.operators.cleaning_sql import silver_ctes
from marketlake.operators.order_state_sql import ORDER_HISTORY_SQL

ORDER_STATE_AT_REVIEW_SQL = silver_ctes("order_reviews") + f"""
, h AS ({ORDER_HISTORY_SQL}),
r AS (SELECT *, try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS answered_at FROM order_reviews)
SELECT r.review_id, r.order_id, r.review_score, r.answered_at, h.version AS order_version,
       h.order_status, h.order_delivered_customer_date
FROM r LEFT JOIN h ON r.order_id = h.order_id AND h.valid_from <= r.answered_at
  AND (h.valid_to > r.answered_at OR h.valid_to IS NULL)
WHERE r.answered_at IS NOT NULL
"""

# Counts the parcels on the road at every moment in which one sets out.
LANE_PEAK_PARCELS_SQL = silver_ctes("order_items", "customers", "sellers") + f"""
, o AS (SELECT order_id, customer_id, try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS sent,
               try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS got
        FROM ({CURRENT_ORDER_STATUS_SQL}) AS s),
parcels AS (
  SELECT DISTINCT i.order_id, i.seller_id, s.seller_state, c.customer_state, o.sent, o.got
  FROM order_items i JOIN o ON i.order_id = o.order_id
  JOIN (SELECT customer_id, max(customer_state) AS customer_state FROM customers GROUP BY 1) c ON o.customer_id = c.customer_id
  JOIN (SELECT seller_id, max(seller_state) AS seller_state FROM sellers GROUP BY 1) s ON i.seller_id = s.seller_id
  WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL AND o.got > o.sent),
moments AS (
  SELECT a.seller_state, a.customer_state, a.sent, count(*) AS n
  FROM (SELECT DISTINCT seller_state, customer_state, sent FROM parcels) a
  JOIN parcels b ON a.seller_state = b.seller_state AND a.customer_state = b.customer_state
    AND b.sent <= a.sent AND a.sent < b.got
  GROUP BY ALL)
SELECT seller_state, customer_state, any_value(p.n) AS parcels, max(m.n) AS peak_parcels, arg_min(m.sent, (-m.n, m.sent)) AS peak_at
FROM moments m JOIN (SELECT seller_state, customer_state, count(*) AS n FROM parcels GROUP BY ALL) p USING (seller_state, customer_state)
GROUP BY seller_state, customer_state
"""
