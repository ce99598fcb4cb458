"""Reference SQL (DuckDB dialect) for cleaning, over the raw tables registered as
views named ``bronze_<table>``. Query tests compare the Spark jobs with it.

``silver_ctes`` states the silver tables as common table expressions, so every
reference query can start from the same cleaned tables.
"""

from __future__ import annotations

from marketlake.specs import SPECS, TableSpec

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def sql_lenient_double(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '{_NUMBER}') "
        rf"THEN TRY_CAST(regexp_replace({c}, '^\s+|\s+$', '', 'g') AS DOUBLE) END"
    )


def sql_lenient_int(c: str) -> str:
    return f"TRY_CAST(trunc({sql_lenient_double(c)}) AS INTEGER)"


def _expr(column: str, typ: str) -> str:
    if typ == "double":
        return f"{sql_lenient_double(column)} AS {column}"
    if typ == "int":
        return f"{sql_lenient_int(column)} AS {column}"
    return column


def kept_sql(spec: TableSpec) -> str:
    cols = ", ".join(spec.column_names)
    where = " AND ".join(f"{c} IS NOT NULL" for c in spec.required) or "TRUE"
    return f"SELECT * FROM (SELECT DISTINCT {cols} FROM {spec.bronze_table}) AS d WHERE {where}"


def silver_sql(spec: TableSpec) -> str:
    exprs = ", ".join(_expr(c, t) for c, t in spec.columns)
    return f"SELECT {exprs} FROM ({kept_sql(spec)}) AS k"


def silver_ctes(*names: str) -> str:
    return "WITH " + ",\n".join(f"{n} AS ({silver_sql(SPECS[n])})" for n in names) + "\n"


CLEAN_ORDERS_SQL = silver_sql(SPECS["orders"])
CLEAN_CUSTOMERS_SQL = silver_sql(SPECS["customers"])
CLEAN_ORDER_ITEMS_SQL = silver_sql(SPECS["order_items"])
CLEAN_ORDER_PAYMENTS_SQL = silver_sql(SPECS["order_payments"])
CLEAN_ORDER_REVIEWS_SQL = silver_sql(SPECS["order_reviews"])
CLEAN_PRODUCTS_SQL = silver_sql(SPECS["products"])
CLEAN_SELLERS_SQL = silver_sql(SPECS["sellers"])
CLEAN_GEOLOCATION_SQL = silver_sql(SPECS["geolocation"])
CLEAN_CATEGORY_TRANSLATION_SQL = silver_sql(SPECS["product_category_translation"])
