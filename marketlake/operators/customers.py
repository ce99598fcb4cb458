"""Customer-level analyses: persons (customer_unique_id) rather than customer ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.money import exact_sum, rounded
from marketlake.functions.timeparse import month_index, wall_clock_literal, whole_days
from marketlake.operators.analytics import delivered_purchases
from marketlake.specs import ORDERS

# Reference time for recency: the day after the last purchases in the data.
RFM_AS_OF = datetime(2018, 11, 1, 0, 0, 0)


def person_purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered purchases with a parsed time, joined to their person."""
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", "customer_unique_id")
    return delivered_purchases(orders).join(persons, "customer_id")


def customer_rfm(orders: DataFrame, customers: DataFrame, items: DataFrame,
                 as_of: datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per person.

    Monetary counts each item row of each of the person's distinct orders once.
    """
    bought = person_purchases(orders, customers).groupBy("customer_unique_id", "order_id").agg(
        F.max("purchased_at").alias("purchased_at"))
    order_value = items.groupBy("order_id").agg(exact_sum("price").alias("_price"))
    per_person = bought.join(order_value, "order_id", "left").groupBy("customer_unique_id").agg(
        F.max("purchased_at").alias("last_purchase"),
        count_rows().alias("frequency"),
        rounded(F.sum("_price")).alias("monetary"),
    )
    return per_person.select(
        "customer_unique_id", "last_purchase",
        whole_days("last_purchase", wall_clock_literal(as_of)).alias("recency_days"),
        "frequency", "monetary",
    )


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active persons per first-purchase cohort and months since that cohort."""
    active = person_purchases(orders, customers).select("customer_unique_id", "year_month").distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("year_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(count_rows().alias("cohort_size"))
    return (
        active.join(cohorts, "customer_unique_id")
        .groupBy("cohort_month",
                 (month_index("year_month") - month_index("cohort_month")).cast("int")
                 .alias("month_offset"))
        .agg(count_rows().alias("active_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "month_offset", "active_customers", "cohort_size")
    )


def customer_identity_map(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each person's sorted customer ids and number of distinct orders (0 if none)."""
    ids = (
        customers.where(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id", "customer_id").distinct()
    )
    listed = ids.groupBy("customer_unique_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
    ordered = (
        ids.join(orders.select("customer_id", "order_id"), "customer_id")
        .groupBy("customer_unique_id").agg(F.count_distinct("order_id").alias("orders"))
    )
    return listed.join(ordered, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_ids", F.coalesce("orders", F.lit(0)).alias("orders"))


CURRENT_STATE_COLUMNS = ORDERS.column_names + ["ingested_at"]


def current_order_status(rows: DataFrame) -> DataFrame:
    """One latest row per order_id: the greatest ingested_at, then the greatest
    other columns in schema order as text (NULL lowest).

    The choice is a max over a struct, an associative and idempotent merge: the
    result does not depend on arrival order or batch splits, re-applying rows
    changes nothing, and map-side partial aggregation collapses a hot order_id
    before the shuffle.
    """
    others = [c for c in ORDERS.column_names if c != "order_id"]
    latest = F.max(F.struct("ingested_at", *others)).alias("_latest")
    return (
        rows.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(latest)
        .select("order_id", *[F.col(f"_latest.{c}").alias(c) for c in others],
                F.col("_latest.ingested_at").alias("ingested_at"))
    )
