"""Reference SQL (DuckDB dialect) for refreshes by landing month and for erasure."""

from __future__ import annotations

from marketlake.operators.cleaning_sql import silver_ctes
from marketlake.specs import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, TableSpec


def _landings(spec: TableSpec) -> str:
    columns = ", ".join(spec.column_names)
    required = " AND ".join(f"{c} IS NOT NULL" for c in spec.required)
    return f"""
    SELECT '{spec.name}' AS table_name, m AS landing_month, input_rows, coalesce(new_rows, 0) AS new_rows,
           coalesce(rejected_rows, 0) AS rejected_rows,
           input_rows - coalesce(new_rows, 0) - coalesce(rejected_rows, 0) AS repeated_rows
    FROM (SELECT strftime(ingested_at, '%Y-%m') AS m, count(*) AS input_rows FROM {spec.bronze_table} GROUP BY 1) AS a
    LEFT JOIN (SELECT m, count(*) FILTER ({required}) AS new_rows, count(*) FILTER (NOT ({required})) AS rejected_rows
               FROM (SELECT {columns}, min(strftime(ingested_at, '%Y-%m')) AS m FROM {spec.bronze_table}
                     GROUP BY {columns}) AS d GROUP BY m) AS b USING (m)"""


INCREMENTAL_SILVER_REFRESH_SQL = " UNION ALL ".join(
    _landings(spec) for spec in (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS))

_ERASED = {
    "customers": "customer_unique_id IN (SELECT * FROM persons)",
    "orders": "customer_id IN (SELECT * FROM gone)",
    **{name: "order_id IN (SELECT * FROM gone_orders)" for name in ("order_items", "order_payments", "order_reviews")},
}

ERASE_INACTIVE_PERSONS_SQL = silver_ctes(*_ERASED) + """
, persons AS (
  SELECT customer_unique_id FROM orders JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL GROUP BY 1
  HAVING max(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) < TIMESTAMP '2017-01-01'),
gone AS (SELECT customer_id FROM customers WHERE customer_unique_id IN (SELECT * FROM persons)),
gone_orders AS (SELECT order_id FROM orders WHERE customer_id IN (SELECT * FROM gone))
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (coalesce({erased}, false)) AS erased_rows, "
    f"count(*) FILTER (NOT coalesce({erased}, false)) AS kept_rows FROM {name}"
    for name, erased in _ERASED.items()
)
