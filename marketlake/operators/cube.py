"""Revenue by category, customer state and month with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.money import exact_sum, rounded
from marketlake.operators.marts import is_delivered
from marketlake.sources.lake import stored

LEVELS = ["product_category_name", "customer_state", "year_month"]


def level_name(columns: list[str]) -> Column:
    """The columns that a row of a cube is grouped by, joined by commas."""
    return F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns]).alias("level")


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Order lines, distinct orders, distinct buyers and revenue of delivered order lines for
    each subset of category, state and month, the empty one included.

    ``level`` names the subset, which tells a missing value from a subtotal. An order has
    one state and month but may have several categories, so distinct orders are counted with
    and without category and then only added up. Buyers are made distinct per cell before
    they are spread over the levels, so no level reads order lines again."""
    state_and_month = LEVELS[1:]
    lines = stored(
        facts.where(is_delivered()).withColumn("year_month", F.substring("order_purchase_timestamp", 1, 7))
        .groupBy(*LEVELS, "order_id", "customer_unique_id").agg(count_rows().alias("lines"), exact_sum("price").alias("revenue")),
        "delivered-by-order")
    cells = lines.groupBy(*LEVELS).agg(F.sum("lines").alias("lines"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    orders_here = F.when(F.grouping("product_category_name") == 0, F.sum("orders")).alias("orders")
    sums = cells.cube(*LEVELS).agg(
        level_name(LEVELS), F.sum("lines").alias("order_lines"), orders_here, F.sum("revenue").alias("revenue"))
    orders = (
        lines.select(*state_and_month, "order_id").distinct().groupBy(*state_and_month).agg(F.count("*").alias("n"))
        .cube(*state_and_month).agg(level_name(state_and_month), F.sum("n").alias("orders"))
    )
    buyers = (
        lines.where("customer_unique_id is not null").select(*LEVELS, "customer_unique_id").distinct()
        .cube(*LEVELS).agg(level_name(LEVELS), F.count_distinct("customer_unique_id").alias("buyers"))
    )
    total = facts.sparkSession.createDataFrame([("",)], "level string")  # there also without any line
    parts = sums
    for part in (orders, buyers, total):
        parts = parts.unionByName(part, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return parts.groupBy("level", *LEVELS).agg(count("order_lines"), count("orders"), count("buyers"), rounded(F.sum("revenue")).alias("revenue"))
