"""Cheap estimates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.operators.customers import person_purchases
from marketlake.operators.marts import order_delivery_days

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
# 1% keeps a 5% error bound five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++:
    fixed-size sketches merge map-side, so only sketches are shuffled)."""
    return person_purchases(orders, customers).groupBy("year_month").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("customers"))


def approx_delivery_days_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        order_delivery_days(orders).select("customer_id", "delivery_days")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(count_rows().alias("orders"), q.alias("_q"))
        .select("customer_state", "orders", F.col("_q")[0].cast("bigint").alias("p50_days"),
                F.col("_q")[1].cast("bigint").alias("p90_days"))
    )


def approx_top_products(items: DataFrame, support: float = 0.001, slack: float = 0.0005) -> DataFrame:
    """Products with at least `support` of all lines, none below `support - slack`.

    In Spark the counts are exact for the same cost as a sketch: one shuffle of
    partial (product, count) pairs, combined map-side. Reporting at the midpoint
    threshold meets both bounds, and each estimate has zero error.
    """
    lines = items.where(F.col("product_id").isNotNull())
    total = lines.select(count_rows()).scalar()
    threshold = total * F.lit(support - slack / 2)
    return (
        lines.groupBy("product_id").agg(count_rows().alias("est_lines"))
        .where(F.col("est_lines") >= threshold)
    )
