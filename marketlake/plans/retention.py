"""Removal of persons whose data may no longer be kept."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.timeparse import try_parse_wall_clock, wall_clock_literal
from marketlake.operators.quality import union_all
from marketlake.plans.refresh import build_gold_tables, export_dashboard_datasets, run_concurrently
from marketlake.sources.catalog import register_silver
from marketlake.sources.lake import Lake, discard, stored, write_table
from marketlake.sources.silver import SilverTables
from marketlake.specs import SPECS


def inactive_persons(orders: DataFrame, customers: DataFrame, cutoff: datetime) -> DataFrame:
    """Persons whose latest order with a readable time was placed before ``cutoff``."""
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return (
        orders.select("customer_id", try_parse_wall_clock("order_purchase_timestamp").alias("at"))
        .groupBy("customer_id").agg(F.max("at").alias("at"))
        .join(persons, "customer_id").groupBy("customer_unique_id").agg(F.max("at").alias("at"))
        .where(F.col("at") < wall_clock_literal(cutoff)).select("customer_unique_id")
    )


def erase_inactive_persons(spark: SparkSession, lake: Lake, cutoff: datetime) -> DataFrame:
    """Take inactive persons out of the stored silver tables, with their orders, lines,
    payments and reviews, and rebuild gold tables and dashboard datasets from the rest.

    What stays is stored aside before any table is replaced. These copies and the lists of
    erased ids are deleted at the end. Reports erased and kept rows."""
    silver = SilverTables.from_lake(spark, lake)
    persons = stored(inactive_persons(silver.orders, silver.customers, cutoff), "inactive-persons")
    customer_ids = stored(silver.customers.join(persons, "customer_unique_id", "left_semi")
                          .select("customer_id").distinct(), "erased-customers")
    order_ids = stored(silver.orders.join(customer_ids, "customer_id", "left_semi")
                       .select("order_id").distinct(), "erased-orders")
    erased_by = {
        "customers": (persons, "customer_unique_id"), "orders": (customer_ids, "customer_id"),
        "order_items": (order_ids, "order_id"), "order_payments": (order_ids, "order_id"),
        "order_reviews": (order_ids, "order_id"),
    }
    before = union_all([
        silver.table(name).agg(count_rows().alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in erased_by
    ])
    before = stored(before, "rows-before")
    kept = {name: stored(silver.table(name).join(ids, key, "left_anti").select(*SPECS[name].column_names), f"kept-{name}")
            for name, (ids, key) in erased_by.items()}
    run_concurrently([lambda df=df, name=name: write_table(df, lake.silver(name)) for name, df in kept.items()])
    for name in kept:
        register_silver(spark, lake, SPECS[name])
    build_gold_tables(spark, lake)
    export_dashboard_datasets(spark, lake)
    after = union_all([
        df.agg(count_rows().alias("kept_rows")).select(F.lit(name).alias("table_name"), "kept_rows")
        for name, df in kept.items()
    ])
    report = stored(before.join(after, "table_name").select(
        "table_name", (F.col("rows") - F.col("kept_rows")).alias("erased_rows"), "kept_rows"), "erasure-report")
    discard(persons, customer_ids, order_ids, before, *kept.values())
    return report
