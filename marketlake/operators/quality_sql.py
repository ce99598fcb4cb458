"""Reference SQL (DuckDB dialect) for the data-quality reports and the row-count
reports of the refresh plans."""

from __future__ import annotations

from marketlake.operators.cleaning_sql import kept_sql, silver_ctes, silver_sql, sql_lenient_double, sql_lenient_int
from marketlake.operators.marts_sql import (
    AVG_DELIVERY_TIME_BY_STATE_SQL,
    MONTHLY_REVENUE_SQL,
    PAYMENT_METHOD_BREAKDOWN_SQL,
    REVENUE_BY_CATEGORY_SQL,
    TOP_SELLERS_BY_REVENUE_SQL,
)
from marketlake.specs import ALL_SPECS, SPECS

# Raw exports that carry a landing time column.
_LANDED = ("orders", "order_items", "order_payments", "order_reviews")


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CAST_FAILURE_REPORT_SQL = _union([
    f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
    f"COUNT(*) AS occurrences FROM ({kept_sql(s)}) AS k "
    f"WHERE {c} IS NOT NULL AND "
    f"({sql_lenient_double(c) if t == 'double' else sql_lenient_int(c)}) IS NULL GROUP BY {c}"
    for s in ALL_SPECS for c, t in s.columns if t != "string"
])

KEY_CONFLICT_REPORT_SQL = _union([
    f"SELECT '{t}' AS table_name, {k} AS key_value, COUNT(*) AS versions "
    f"FROM ({silver_sql(SPECS[t])}) AS s GROUP BY {k} HAVING COUNT(*) >= 2"
    for t, k in (("orders", "order_id"), ("customers", "customer_id"),
                 ("order_reviews", "review_id"), ("products", "product_id"),
                 ("sellers", "seller_id"))
])

COLUMN_NULL_PROFILE_SQL = _union([
    f"SELECT '{s.bronze_table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
    f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values "
    f"FROM {s.bronze_table}"
    for s in ALL_SPECS
    for c in s.column_names + (["ingested_at"] if s.name in _LANDED else [])
])

_RELATIONS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("products", "product_category_name", "product_category_translation", "product_category_name"),
)

ORPHAN_REFERENCE_REPORT_SQL = silver_ctes(*[s.name for s in ALL_SPECS]) + _union([
    f"SELECT '{c}.{cc}->{p}' AS relation, COUNT(*) AS child_rows, "
    f"COUNT(*) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) "
    f"AS orphan_rows FROM {c} WHERE {cc} IS NOT NULL"
    for c, cc, p, pc in _RELATIONS
])

REFRESH_SILVER_SQL = _union([
    f"SELECT '{s.name}' AS table_name, (SELECT COUNT(*) FROM {s.bronze_table}) AS input_rows, "
    f"(SELECT COUNT(*) FROM ({silver_sql(s)}) AS x) AS output_rows"
    for s in ALL_SPECS
])

_GOLD = {
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "avg_delivery_time_by_state": AVG_DELIVERY_TIME_BY_STATE_SQL,
    "payment_method_breakdown": PAYMENT_METHOD_BREAKDOWN_SQL,
    "top_sellers_by_revenue": TOP_SELLERS_BY_REVENUE_SQL,
}

BUILD_GOLD_TABLES_SQL = _union([
    f"SELECT '{n}' AS table_name, (SELECT COUNT(*) FROM ({q}) AS g) AS row_count"
    for n, q in _GOLD.items()
])

_OUTPUT_COUNTS = {
    "total_orders": "1",
    "total_revenue": "1",
    "total_customers": "1",
    "total_sellers": "1",
    "monthly_revenue_trend": f"(SELECT COUNT(*) FROM ({MONTHLY_REVENUE_SQL}) AS g)",
    "top_categories": f"(SELECT LEAST(COUNT(*), 10) FROM ({REVENUE_BY_CATEGORY_SQL}) AS g)",
    "payment_methods": f"(SELECT COUNT(*) FROM ({PAYMENT_METHOD_BREAKDOWN_SQL}) AS g)",
    "delivery_time_ranking": f"(SELECT COUNT(*) FROM ({AVG_DELIVERY_TIME_BY_STATE_SQL}) AS g)",
}

EXPORT_DASHBOARD_DATASETS_SQL = _union([
    f"SELECT '{n}' AS dataset_name, CAST({q} AS BIGINT) AS row_count"
    for n, q in _OUTPUT_COUNTS.items()
])

REFRESH_LAKE_END_TO_END_SQL = _union(
    [f"SELECT 'silver' AS layer, '{s.name}' AS table_name, "
     f"(SELECT COUNT(*) FROM ({silver_sql(s)}) AS x) AS row_count" for s in ALL_SPECS]
    + [f"SELECT 'gold', '{n}', (SELECT COUNT(*) FROM ({q}) AS g)" for n, q in _GOLD.items()]
    + [f"SELECT 'output', '{n}', CAST({q} AS BIGINT)" for n, q in _OUTPUT_COUNTS.items()]
)

REGISTER_SILVER_TABLES_SQL = _union([
    f"SELECT '{s.name}' AS table_name, CAST({pos} AS INTEGER) AS position, "
    f"'{c}' AS column_name, '{t}' AS data_type"
    for s in ALL_SPECS for pos, (c, t) in enumerate(s.columns, 1)
])
