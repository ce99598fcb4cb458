"""Reference SQL (DuckDB dialect) for the sales, delivery, review, payment,
customer and geography analyses, over the raw tables as ``bronze_<table>`` views."""

from __future__ import annotations

from marketlake.operators.cleaning_sql import silver_ctes
from marketlake.operators.marts_sql import (
    MONTHLY_REVENUE_SQL,
    REVENUE_BY_CATEGORY_SQL,
    sql_money_sum,
    sql_round_ratio,
    sql_whole_days,
)

FMT = "'%Y-%m-%d %H:%M:%S'"
DEC = "DECIMAL(24,6)"


def _try(c: str) -> str:
    return f"try_strptime({c}, {FMT})"


def _ym(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m')"


# Delivered purchases with a parseable purchase time.
_DP = f""", dp AS (
  SELECT order_id, customer_id, {_try('order_purchase_timestamp')} AS purchased_at
  FROM orders
  WHERE order_status = 'delivered' AND {_try('order_purchase_timestamp')} IS NOT NULL)
"""

# Delivered rows with both times present (they must parse) and the estimate tried.
_DD = f""", dd AS (
  SELECT order_id, customer_id,
         strptime(order_purchase_timestamp, {FMT}) AS purchased_at,
         strptime(order_delivered_customer_date, {FMT}) AS delivered_at,
         {_try('order_estimated_delivery_date')} AS estimated_at
  FROM orders
  WHERE order_status = 'delivered'
    AND order_purchase_timestamp <> '' AND order_delivered_customer_date <> '')
"""


def _prefix(c: str) -> str:
    t = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    return rf"CASE WHEN regexp_matches({t}, '^\d{{1,5}}$') THEN lpad({t}, 5, '0') END"


_VALID = ("geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL "
          "AND isfinite(geolocation_lat) AND isfinite(geolocation_lng) "
          "AND geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34")

_ZC = f""", zc AS (
  SELECT zip_prefix, COUNT(*) AS points, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
  FROM (SELECT DISTINCT {_prefix('geolocation_zip_code_prefix')} AS zip_prefix,
               geolocation_lat, geolocation_lng
        FROM geolocation WHERE {_VALID}) AS g
  WHERE zip_prefix IS NOT NULL
  GROUP BY zip_prefix)
"""

REVENUE_BY_CATEGORY_ENGLISH_SQL = f"""
SELECT g.product_category_name, t.product_category_name_english, g.total_orders, g.total_revenue
FROM ({REVENUE_BY_CATEGORY_SQL}) AS g
LEFT JOIN ({silver_ctes('product_category_translation')}
           SELECT product_category_name, MIN(product_category_name_english)
                  AS product_category_name_english
           FROM product_category_translation WHERE product_category_name_english IS NOT NULL
           GROUP BY product_category_name) AS t
  ON g.product_category_name = t.product_category_name
"""

CUSTOMER_STATE_REVENUE_SQL = silver_ctes("orders", "order_items", "customers") + f"""
SELECT c.customer_state, COUNT(*) AS order_lines, COUNT(DISTINCT o.order_id) AS orders,
       {sql_money_sum('i.price')} AS revenue, {sql_money_sum('i.freight_value')} AS freight
FROM orders o JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
"""

SELLER_STATE_REVENUE_SQL = silver_ctes("order_items", "sellers") + f"""
SELECT s.seller_state, COUNT(*) AS order_lines, COUNT(DISTINCT s.seller_id) AS sellers,
       {sql_money_sum('i.price')} AS revenue, {sql_money_sum('i.freight_value')} AS freight
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY s.seller_state
"""

INTERSTATE_FLOWS_SQL = silver_ctes("orders", "order_items", "customers", "sellers") + f"""
SELECT s.seller_state, c.customer_state, COUNT(*) AS order_lines,
       {sql_money_sum('i.price')} AS revenue, AVG(i.freight_value) AS avg_freight
FROM orders o JOIN order_items i ON o.order_id = i.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
WHERE o.order_status = 'delivered'
GROUP BY 1, 2
"""

LATE_DELIVERY_BY_STATE_SQL = silver_ctes("orders", "customers") + _DD + f"""
SELECT c.customer_state, COUNT(*) AS delivered_orders,
       COUNT(*) FILTER (WHERE CAST(dd.delivered_at AS DATE) > CAST(dd.estimated_at AS DATE))
         AS late_orders,
       COUNT(*) FILTER (WHERE CAST(dd.delivered_at AS DATE) > CAST(dd.estimated_at AS DATE))
         / COUNT(*) AS late_rate,
       AVG({sql_whole_days('dd.delivered_at', 'dd.estimated_at')}) AS avg_days_early
FROM dd JOIN customers c ON dd.customer_id = c.customer_id
WHERE dd.estimated_at IS NOT NULL
GROUP BY c.customer_state
"""

DELIVERY_DAYS_BY_MONTH_SQL = silver_ctes("orders") + _DD + f"""
SELECT {_ym('purchased_at')} AS year_month, COUNT(*) AS orders,
       {sql_round_ratio(f"SUM({sql_whole_days('purchased_at', 'delivered_at')})", 'COUNT(*)', 1)}
         AS avg_delivery_days
FROM dd GROUP BY 1
"""

REVIEW_SCORE_BY_CATEGORY_SQL = silver_ctes("order_reviews", "order_items", "products") + f"""
SELECT p.product_category_name, COUNT(*) AS review_lines, COUNT(r.review_score) AS scored,
       {sql_round_ratio('SUM(r.review_score)', 'COUNT(r.review_score)', 2)} AS avg_score
FROM order_reviews r JOIN order_items i ON r.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
"""

REVIEW_SCORE_BY_DELAY_SQL = silver_ctes("orders", "order_reviews") + _DD + f"""
SELECT {sql_whole_days('dd.estimated_at', 'dd.delivered_at')} AS delay_days, COUNT(*) AS reviews,
       COUNT(r.review_score) AS scored, AVG(r.review_score) AS avg_score
FROM dd JOIN order_reviews r ON dd.order_id = r.order_id
WHERE dd.estimated_at IS NOT NULL
GROUP BY 1
"""

REVIEW_RESPONSE_HOURS_SQL = silver_ctes("order_reviews") + f"""
SELECT review_score, COUNT(*) AS reviews, AVG(h) AS avg_hours, MAX(h) AS max_hours
FROM (SELECT review_score,
             (epoch({_try('review_answer_timestamp')}) - epoch({_try('review_creation_date')}))
               / 3600.0 AS h
      FROM order_reviews
      WHERE {_try('review_creation_date')} IS NOT NULL
        AND {_try('review_answer_timestamp')} IS NOT NULL) AS t
GROUP BY review_score
"""

ORDER_STATUS_FUNNEL_SQL = silver_ctes("orders") + """
SELECT substr(order_purchase_timestamp, 1, 7) AS year_month, order_status,
       COUNT(DISTINCT order_id) AS orders
FROM orders GROUP BY 1, 2
"""

WEEKDAY_HOUR_ORDERS_SQL = silver_ctes("orders") + f"""
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       COUNT(DISTINCT order_id) AS orders
FROM (SELECT order_id, {_try('order_purchase_timestamp')} AS t FROM orders) AS x
WHERE t IS NOT NULL
GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = silver_ctes("order_items") + """
SELECT lines, COUNT(*) AS orders
FROM (SELECT order_id, COUNT(DISTINCT order_item_id) AS lines FROM order_items GROUP BY order_id)
WHERE lines >= 1
GROUP BY lines
"""

PAYMENT_INSTALLMENTS_PROFILE_SQL = silver_ctes("order_payments") + f"""
SELECT payment_type, payment_installments, COUNT(*) AS payments,
       {sql_money_sum('payment_value')} AS total_value, AVG(payment_value) AS avg_value
FROM order_payments GROUP BY 1, 2
"""

ORDER_PAYMENT_RECONCILIATION_SQL = silver_ctes("order_items", "order_payments") + f"""
, it AS (SELECT order_id, ROUND(COALESCE(SUM(CAST(price AS {DEC})), 0)
                               + COALESCE(SUM(CAST(freight_value AS {DEC})), 0), 2) AS t
         FROM order_items GROUP BY order_id)
, pt AS (SELECT order_id, ROUND(COALESCE(SUM(CAST(payment_value AS {DEC})), 0), 2) AS t
         FROM order_payments GROUP BY order_id)
SELECT COALESCE(it.order_id, pt.order_id) AS order_id, CAST(it.t AS DOUBLE) AS items_total,
       CAST(pt.t AS DOUBLE) AS paid_total, CAST(pt.t - it.t AS DOUBLE) AS difference
FROM it FULL OUTER JOIN pt ON it.order_id = pt.order_id
WHERE it.t IS NULL OR pt.t IS NULL OR abs(pt.t - it.t) > 0.01
"""

SHIPPING_LIMIT_COMPLIANCE_SQL = silver_ctes("orders", "order_items") + f"""
SELECT i.seller_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE {_try('o.order_delivered_carrier_date')}
                              > {_try('i.shipping_limit_date')}) AS late_lines,
       COUNT(*) FILTER (WHERE {_try('o.order_delivered_carrier_date')}
                              > {_try('i.shipping_limit_date')}) / COUNT(*) AS late_rate
FROM orders o JOIN order_items i ON o.order_id = i.order_id
WHERE {_try('o.order_delivered_carrier_date')} IS NOT NULL
  AND {_try('i.shipping_limit_date')} IS NOT NULL AND i.seller_id IS NOT NULL
GROUP BY i.seller_id
"""

SELLER_SCORECARD_SQL = silver_ctes("order_items", "order_reviews") + f"""
, t AS (SELECT seller_id, COUNT(*) AS order_lines, COUNT(DISTINCT order_id) AS orders,
               {sql_money_sum('price')} AS revenue
        FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id)
, so AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL)
, sc AS (SELECT so.seller_id, AVG(r.review_score) AS avg_review_score
         FROM so JOIN order_reviews r ON so.order_id = r.order_id GROUP BY so.seller_id)
SELECT t.seller_id, t.order_lines, t.orders, t.revenue, sc.avg_review_score
FROM t LEFT JOIN sc ON t.seller_id = sc.seller_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = silver_ctes("order_items", "products") + f"""
, pp AS (SELECT p.product_category_name, i.product_id, COUNT(*) AS order_lines,
                {sql_money_sum('i.price')} AS revenue
         FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY product_category_name
                              ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
  FROM pp) AS r
WHERE rank <= 3
"""

SELLER_MONTHLY_TOP10_SQL = silver_ctes("orders", "order_items") + _DP + f"""
, sm AS (SELECT {_ym('dp.purchased_at')} AS year_month, i.seller_id, COUNT(*) AS order_lines,
                {sql_money_sum('i.price')} AS revenue
         FROM dp JOIN order_items i ON dp.order_id = i.order_id
         WHERE i.seller_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year_month ORDER BY revenue DESC NULLS LAST)
                 AS INTEGER) AS rank
  FROM sm) AS r
WHERE rank <= 10
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = silver_ctes("order_items", "products") + f"""
SELECT product_category_name, CAST(ROUND(g, 2) AS DOUBLE) AS goods,
       CAST(ROUND(f, 2) AS DOUBLE) AS freight,
       CASE WHEN g + f = 0 THEN NULL ELSE CAST(f AS DOUBLE) / CAST(g + f AS DOUBLE) END
         AS freight_share
FROM (SELECT p.product_category_name,
             COALESCE(SUM(CAST(i.price AS {DEC})), 0) AS g,
             COALESCE(SUM(CAST(i.freight_value AS {DEC})), 0) AS f
      FROM order_items i JOIN products p ON i.product_id = p.product_id
      GROUP BY p.product_category_name) AS s
"""

PRICE_MEDIAN_BY_CATEGORY_SQL = silver_ctes("order_items", "products") + """
SELECT product_category_name, n AS priced_lines, price AS median_price
FROM (SELECT p.product_category_name, i.price,
             row_number() OVER (PARTITION BY p.product_category_name ORDER BY i.price) AS rn,
             COUNT(*) OVER (PARTITION BY p.product_category_name) AS n
      FROM order_items i JOIN products p ON i.product_id = p.product_id
      WHERE i.price IS NOT NULL) AS r
WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)
"""

CATEGORY_PAIR_COOCCURRENCE_SQL = silver_ctes("order_items", "products") + """
, oc AS (SELECT DISTINCT i.order_id, p.product_category_name AS c
         FROM order_items i JOIN products p ON i.product_id = p.product_id
         WHERE p.product_category_name IS NOT NULL)
SELECT a.c AS category_a, b.c AS category_b, COUNT(*) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c
GROUP BY 1, 2
"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = silver_ctes("orders", "order_items") + _DP + f"""
SELECT {_ym('dp.purchased_at')} AS year_month, COUNT(DISTINCT dp.order_id) AS orders,
       CAST(ROUND(COALESCE(SUM(CAST(i.price AS {DEC})), 0), 2) AS DOUBLE) AS goods,
       CAST(ROUND(COALESCE(SUM(CAST(i.freight_value AS {DEC})), 0), 2) AS DOUBLE) AS freight,
       CAST(COALESCE(SUM(CAST(i.price AS {DEC})), 0)
            + COALESCE(SUM(CAST(i.freight_value AS {DEC})), 0) AS DOUBLE)
         / COUNT(DISTINCT dp.order_id) AS avg_order_value
FROM dp JOIN order_items i ON dp.order_id = i.order_id
GROUP BY 1
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = f"""
SELECT year_month, total_revenue,
       CAST(ROUND(SUM(CAST(total_revenue AS DECIMAL(38,2)))
                  OVER (ORDER BY year_month ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE)
         AS cumulative_revenue
FROM ({MONTHLY_REVENUE_SQL}) AS m
WHERE year_month IS NOT NULL
"""

CATEGORY_MONTHLY_GROWTH_SQL = silver_ctes("orders", "order_items", "products") + _DP + f"""
, r AS (SELECT p.product_category_name AS c, {_ym('dp.purchased_at')} AS ym,
               {sql_money_sum('i.price')} AS revenue
        FROM dp JOIN order_items i ON dp.order_id = i.order_id
        JOIN products p ON i.product_id = p.product_id
        GROUP BY 1, 2)
SELECT r.c AS product_category_name, r.ym AS year_month, r.revenue, q.revenue AS prev_revenue,
       CASE WHEN q.revenue IS NULL OR q.revenue = 0 THEN NULL
            ELSE r.revenue / q.revenue - 1 END AS growth
FROM r LEFT JOIN r AS q
  ON r.c IS NOT DISTINCT FROM q.c
 AND strftime(CAST(q.ym || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') = r.ym
"""

CUSTOMER_RFM_SQL = silver_ctes("orders", "customers", "order_items") + _DP + f"""
, pp AS (SELECT c.customer_unique_id AS u, dp.order_id, dp.purchased_at
         FROM dp JOIN customers c ON dp.customer_id = c.customer_id
         WHERE c.customer_unique_id IS NOT NULL)
, r AS (SELECT u, MAX(purchased_at) AS last_purchase, COUNT(DISTINCT order_id) AS frequency
        FROM pp GROUP BY u)
, m AS (SELECT po.u, {sql_money_sum('i.price')} AS monetary
        FROM (SELECT DISTINCT u, order_id FROM pp) AS po
        JOIN order_items i ON po.order_id = i.order_id GROUP BY po.u)
SELECT r.u AS customer_unique_id, r.last_purchase,
       {sql_whole_days('r.last_purchase', "TIMESTAMP '2018-11-01 00:00:00'")} AS recency_days,
       r.frequency, m.monetary
FROM r LEFT JOIN m ON r.u = m.u
"""

MONTHLY_COHORT_RETENTION_SQL = silver_ctes("orders", "customers") + _DP + f"""
, a AS (SELECT DISTINCT c.customer_unique_id AS u, {_ym('dp.purchased_at')} AS ym
        FROM dp JOIN customers c ON dp.customer_id = c.customer_id
        WHERE c.customer_unique_id IS NOT NULL)
, co AS (SELECT u, MIN(ym) AS cohort FROM a GROUP BY u)
, sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM co GROUP BY cohort)
SELECT co.cohort AS cohort_month,
       CAST(datediff('month', CAST(co.cohort || '-01' AS DATE), CAST(a.ym || '-01' AS DATE))
            AS INTEGER) AS month_offset,
       COUNT(*) AS active_customers, MAX(sz.cohort_size) AS cohort_size
FROM a JOIN co ON a.u = co.u JOIN sz ON sz.cohort = co.cohort
GROUP BY 1, 2
"""

CUSTOMER_IDENTITY_MAP_SQL = silver_ctes("customers", "orders") + """
, ids AS (SELECT DISTINCT customer_unique_id AS u, customer_id FROM customers
          WHERE customer_unique_id IS NOT NULL)
, l AS (SELECT u, list_sort(list(customer_id)) AS customer_ids FROM ids GROUP BY u)
, n AS (SELECT ids.u, COUNT(DISTINCT o.order_id) AS orders
        FROM ids JOIN orders o ON ids.customer_id = o.customer_id GROUP BY ids.u)
SELECT l.u AS customer_unique_id, l.customer_ids, COALESCE(n.orders, 0) AS orders
FROM l LEFT JOIN n ON l.u = n.u
"""

ZIP_CENTROIDS_SQL = silver_ctes("geolocation") + _ZC + "SELECT * FROM zc"

GEOLOCATION_PREFIX_CONFLICTS_SQL = silver_ctes("geolocation") + f"""
SELECT zip_prefix, list_sort(list(DISTINCT geolocation_state)) AS states, COUNT(*) AS rows
FROM (SELECT {_prefix('geolocation_zip_code_prefix')} AS zip_prefix, geolocation_state
      FROM geolocation WHERE {_VALID} AND geolocation_state IS NOT NULL) AS g
WHERE zip_prefix IS NOT NULL
GROUP BY zip_prefix
HAVING COUNT(DISTINCT geolocation_state) >= 2
"""

SELLER_CUSTOMER_DISTANCE_SQL = silver_ctes(
    "orders", "order_items", "customers", "sellers", "geolocation") + _ZC + f"""
SELECT c.customer_state, COUNT(*) AS order_lines,
       AVG(2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(zc.lat - zs.lat) / 2), 2)
           + cos(radians(zs.lat)) * cos(radians(zc.lat))
             * pow(sin(radians(zc.lng - zs.lng) / 2), 2))))) AS avg_distance_km
FROM orders o JOIN order_items i ON o.order_id = i.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
JOIN zc ON zc.zip_prefix = {_prefix('c.customer_zip_code_prefix')}
JOIN zc AS zs ON zs.zip_prefix = {_prefix('s.seller_zip_code_prefix')}
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
"""

_ORDER_COLS = ("order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
               "order_delivered_carrier_date, order_delivered_customer_date, "
               "order_estimated_delivery_date")

CURRENT_ORDER_STATUS_SQL = f"""
SELECT {_ORDER_COLS}, ingested_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
                 order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
                 order_delivered_carrier_date DESC NULLS LAST,
                 order_delivered_customer_date DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT {_ORDER_COLS}, ingested_at FROM bronze_orders
            WHERE order_id IS NOT NULL) AS d) AS r
WHERE rn = 1
"""

SELLER_DELIVERY_PERFORMANCE_SQL = silver_ctes("orders", "order_items") + _DD + f"""
SELECT i.seller_id, COUNT(*) AS delivered_lines,
       COUNT(*) FILTER (WHERE CAST(dd.delivered_at AS DATE) > CAST(dd.estimated_at AS DATE))
         AS late_lines,
       COUNT(*) FILTER (WHERE CAST(dd.delivered_at AS DATE) > CAST(dd.estimated_at AS DATE))
         / COUNT(*) AS late_rate,
       AVG({sql_whole_days('dd.estimated_at', 'dd.delivered_at')}) AS avg_days_late
FROM dd JOIN order_items i ON dd.order_id = i.order_id
WHERE dd.estimated_at IS NOT NULL AND i.seller_id IS NOT NULL
GROUP BY i.seller_id
"""

FREIGHT_PER_KG_BY_LANE_SQL = silver_ctes(
    "orders", "order_items", "products", "customers", "sellers") + f"""
SELECT s.seller_state, c.customer_state, COUNT(*) AS lines,
       {sql_money_sum('i.freight_value')} AS freight,
       CAST(ROUND(SUM(CAST(p.product_weight_g AS {DEC})) / 1000, 3) AS DOUBLE) AS weight_kg,
       CAST(SUM(CAST(i.freight_value AS {DEC})) AS DOUBLE) * 1000
         / CAST(SUM(CAST(p.product_weight_g AS {DEC})) AS DOUBLE) AS freight_per_kg
FROM orders o JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
WHERE o.order_status = 'delivered' AND i.freight_value IS NOT NULL
  AND p.product_weight_g > 0
GROUP BY 1, 2
"""

REVIEW_TOPIC_BY_SCORE_SQL = silver_ctes("order_reviews") + r"""
, r AS (SELECT review_score <= 2 AS low,
               list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '[\p{L}\p{M}]+')) AS words
        FROM order_reviews WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)),
n AS (SELECT count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS h FROM r),
w AS (SELECT word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews
      FROM (SELECT low, unnest(words) AS word FROM r) AS u GROUP BY word)
SELECT word, low_reviews, high_reviews,
       ((low_reviews + 0.5::DOUBLE) / (l + 1)) / ((high_reviews + 0.5::DOUBLE) / (h + 1)) AS weight
FROM w, n
"""

UNTRANSLATED_CATEGORIES_SQL = silver_ctes("product_category_translation") + f"""
SELECT * FROM ({REVENUE_BY_CATEGORY_SQL}) AS r
WHERE NOT EXISTS (SELECT 1 FROM product_category_translation t
                  WHERE t.product_category_name = r.product_category_name
                    AND t.product_category_name_english IS NOT NULL)
"""

STATE_REVENUE_REFERENCE_SQL = silver_ctes("orders", "order_items", "customers") + """
SELECT c.customer_state, COUNT(*) AS order_lines,
       CAST(ROUND(SUM(CAST(i.price AS DECIMAL(24,6))), 2) AS DOUBLE) AS revenue
FROM orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_state
"""
