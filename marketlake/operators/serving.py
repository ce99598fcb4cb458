"""Dashboard datasets: headline KPIs and the four chart datasets.

The KPIs read silver; the charts read gold tables, so they are cheap re-reads
of small aggregates. A one-row figure is combined with others through scalar
subqueries: each aggregate runs once and its single value is inlined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.money import money_sum
from marketlake.operators.marts import order_by_measure

KPI_NAMES = ("total_orders", "total_revenue", "total_customers", "total_sellers")
CHART_NAMES = ("monthly_revenue_trend", "top_categories", "payment_methods", "delivery_time_ranking")


def kpi_total_orders(orders: DataFrame) -> DataFrame:
    """Silver order rows of every status (an order_id with several rows counts each)."""
    return orders.agg(count_rows().alias("total_orders"))


def kpi_total_revenue(items: DataFrame) -> DataFrame:
    """All item prices, orphans included, freight excluded."""
    return items.agg(money_sum("price").alias("total_revenue"))


def kpi_total_customers(customers: DataFrame) -> DataFrame:
    """Distinct customer_id (not the person id)."""
    return customers.agg(F.count_distinct("customer_id").alias("total_customers"))


def kpi_total_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct seller_id, sellers without sales included."""
    return sellers.agg(F.count_distinct("seller_id").alias("total_sellers"))


def headline_kpis(orders: DataFrame, items: DataFrame, customers: DataFrame,
                  sellers: DataFrame) -> DataFrame:
    """Exactly one row with the four headline figures, even on empty input."""
    return kpi_total_orders(orders).select(
        "total_orders",
        kpi_total_revenue(items).scalar().alias("total_revenue"),
        kpi_total_customers(customers).scalar().alias("total_customers"),
        kpi_total_sellers(sellers).scalar().alias("total_sellers"),
    )


def monthly_revenue_trend(monthly: DataFrame) -> DataFrame:
    return monthly.orderBy(F.asc_nulls_last("year_month"))


def top_categories(by_category: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue categories; ties by name, NULLs last. A top-k sort,
    not a full sort: each partition keeps k rows before they are merged."""
    return order_by_measure(
        by_category, "total_revenue", ["product_category_name"], descending=True
    ).limit(k)


def payment_methods(breakdown: DataFrame) -> DataFrame:
    return breakdown


def delivery_time_ranking(by_state: DataFrame) -> DataFrame:
    return order_by_measure(by_state, "avg_delivery_days", ["customer_state"], descending=False)


def payment_method_share(breakdown: DataFrame) -> DataFrame:
    """Each payment type's share of the payment count (not of value), unrounded."""
    total = breakdown.select(F.sum("total_orders")).scalar()
    return breakdown.select(
        "payment_type", "total_orders",
        (F.col("total_orders") / total).cast("double").alias("share"),
    )
