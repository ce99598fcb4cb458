"""Reference SQL (DuckDB dialect) for the nearest sellers: every postcode against every seller."""

from __future__ import annotations

from marketlake.operators.analytics_sql import _ZC, _prefix
from marketlake.operators.cleaning_sql import silver_ctes

NEAREST_SELLERS_BY_CATEGORY_SQL = silver_ctes("order_items", "products", "sellers", "geolocation") + _ZC.rstrip() + rf"""
, sold AS (
  SELECT DISTINCT i.seller_id, lower(regexp_replace(p.product_category_name, '^\s+|\s+$', '', 'g')) AS category
  FROM order_items i JOIN products p ON i.product_id = p.product_id),
places AS (
  SELECT DISTINCT d.category, s.seller_id, z.lat, z.lng
  FROM sold d JOIN sellers s ON d.seller_id = s.seller_id JOIN zc z ON z.zip_prefix = {_prefix('s.seller_zip_code_prefix')}
  WHERE d.category <> ''),
near AS (
  SELECT z.zip_prefix, p.category, p.seller_id,
         min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(p.lat) - radians(z.lat)) / 2), 2)
             + cos(radians(z.lat)) * cos(radians(p.lat)) * pow(sin((radians(p.lng) - radians(z.lng)) / 2), 2))))) AS distance_km
  FROM zc z, places p GROUP BY ALL)
SELECT zip_prefix, category,
       CAST(row_number() OVER (PARTITION BY zip_prefix, category ORDER BY distance_km, seller_id) AS INTEGER) AS rank,
       seller_id, distance_km
FROM near QUALIFY rank <= 3
"""
