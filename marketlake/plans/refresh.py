"""Lake refresh plans: bronze to silver, catalog, gold and dashboard outputs.

Each stage replaces whole tables (Parquet overwrite), so any stage can be
re-run, and a run that stopped part-way is repaired by running again: the
overwrite removes partial files and stale rows of the stopped run. Stages read
only what earlier stages stored, never the plans that produced it, which keeps
lineage short and lets lost executors recompute from stored files.

Reports are small DataFrames of row counts read back from the stored tables
(Parquet counts come from file footers), so they state what was stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.operators import marts, serving
from marketlake.operators.cleaning import REJECTED_SCHEMA, clean, rejected_rows
from marketlake.operators.quality import column_profile, union_all
from marketlake.sources.bronze import BronzeSource
from marketlake.sources.catalog import ensure_database, register_silver, register_table
from marketlake.sources.lake import Lake, write_table
from marketlake.sources.silver import SilverTables
from marketlake.specs import ALL_SPECS, SPECS


# Table writes of one stage that may run as concurrent Spark jobs.
STAGE_PARALLELISM = 8


def run_concurrently(tasks: list[Callable[[], None]], parallelism: int = STAGE_PARALLELISM) -> None:
    """Run independent writes as concurrent Spark jobs, so small tables do not
    leave the cluster idle while one large table is written; any failure is
    raised once all have finished."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(t) for t in tasks]
    for f in futures:
        f.result()


def _count_report(frames: dict[str, DataFrame], count_name: str) -> DataFrame:
    return union_all([
        df.agg(count_rows().alias(count_name)).select(F.lit(name).alias("table_name"), count_name)
        for name, df in frames.items()
    ])


def clean_table(spark: SparkSession, source: BronzeSource, lake: Lake, name: str) -> DataFrame:
    """Clean one export into its silver folder (replacing it) and return the stored rows."""
    spec = SPECS[name]
    write_table(clean(source.read(spec), spec), lake.silver(name))
    return spark.read.schema(spec.schema()).parquet(lake.silver(name))


def _quarantine_writes(raw: dict[str, DataFrame], lake: Lake) -> list[Callable[[], None]]:
    return [
        (lambda spec=spec: write_table(rejected_rows(raw[spec.name], spec), lake.quarantine(spec.name)))
        for spec in ALL_SPECS if spec.required
    ]


def write_silver(source: BronzeSource, lake: Lake, register: bool = True) -> None:
    """Replace the nine silver tables and the quarantined rows in one concurrent stage.
    All exports are opened first: one that lacks a column leaves silver as it was."""
    raw = {spec.name: source.read(spec) for spec in ALL_SPECS}
    run_concurrently([
        (lambda spec=spec: write_table(clean(raw[spec.name], spec), lake.silver(spec.name)))
        for spec in ALL_SPECS
    ] + _quarantine_writes(raw, lake))
    if register:
        register_silver_tables(source.spark, lake)


def refresh_silver(spark: SparkSession, source: BronzeSource, lake: Lake,
                   register: bool = True) -> DataFrame:
    """Run all nine cleaning jobs as one full refresh.

    Writes every silver folder and the quarantine folder of rows rejected for
    missing required columns, registers the silver tables, and reports per
    table the raw rows read and the rows stored.
    """
    write_silver(source, lake, register)
    silver = SilverTables.from_lake(spark, lake)
    return union_all([
        source.read(spec).agg(count_rows().alias("input_rows"))
        .select(
            F.lit(spec.name).alias("table_name"), "input_rows",
            silver.table(spec.name).select(count_rows()).scalar().alias("output_rows"),
        )
        for spec in ALL_SPECS
    ])


def load_exports(spark: SparkSession, source: BronzeSource, lake: Lake) -> DataFrame:
    """Refresh silver and report how each of its columns is filled, empty tables included."""
    write_silver(source, lake)
    silver = SilverTables.from_lake(spark, lake)
    profile = union_all([column_profile(silver.table(s.name), s.name) for s in ALL_SPECS])
    names = [(s.name, c) for s in ALL_SPECS for c in s.column_names]
    columns = spark.createDataFrame(names, "table_name string, column_name string")
    return columns.join(profile, ["table_name", "column_name"], "left").na.fill(0).select(
        "table_name", "column_name", F.col("rows").alias("row_count"),
        (F.col("rows") - F.col("nulls")).alias("filled"), "distinct_values")


def write_quarantine(spark: SparkSession, source: BronzeSource, lake: Lake) -> DataFrame:
    """Store the distinct raw rows rejected for missing required columns beside
    silver, one folder per table; silver plus quarantine covers every distinct
    raw row. Returns the stored rejected rows."""
    specs = [s for s in ALL_SPECS if s.required]
    run_concurrently(_quarantine_writes({s.name: source.read(s) for s in specs}, lake))
    return union_all([spark.read.schema(REJECTED_SCHEMA).parquet(lake.quarantine(s.name)) for s in specs])


def register_silver_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Create the lake database if absent and register the nine silver folders
    with their declared schemas. Returns one row per registered column."""
    ensure_database(spark, lake)
    rows = []
    for spec in ALL_SPECS:
        register_silver(spark, lake, spec)
        for pos, col in enumerate(spark.catalog.listColumns(f"{lake.database}.{spec.name}"), 1):
            rows.append((spec.name, pos, col.name, col.dataType))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )


def build_gold(silver: SilverTables) -> dict[str, DataFrame]:
    return {
        "revenue_by_category": marts.revenue_by_category(
            silver.orders, silver.order_items, silver.products),
        "monthly_revenue": marts.monthly_revenue(silver.orders, silver.order_items),
        "avg_delivery_time_by_state": marts.avg_delivery_time_by_state(
            silver.orders, silver.customers),
        "payment_method_breakdown": marts.payment_method_breakdown(silver.order_payments),
        "top_sellers_by_revenue": marts.top_sellers_by_revenue(silver.order_items, silver.sellers),
    }


def build_gold_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build the five gold tables from stored silver, store each under gold/<name>
    and register it in the lake database, replacing earlier runs."""
    ensure_database(spark, lake)
    silver = SilverTables.from_lake(spark, lake)
    run_concurrently([
        (lambda df=df, name=name: write_table(df, lake.gold(name)))
        for name, df in build_gold(silver).items()
    ])
    for name in marts.GOLD_TABLES:
        register_table(spark, lake, name, lake.gold(name))
    return _count_report(gold_tables(spark, lake), "row_count")


def store_gold_table(spark: SparkSession, lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Store one gold table, register it in the lake database, replacing an earlier run's,
    and return the stored rows."""
    ensure_database(spark, lake)
    write_table(df, lake.gold(name))
    register_table(spark, lake, name, lake.gold(name))
    return spark.table(lake.qualified(name))


def gold_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {name: spark.table(lake.qualified(name)) for name in marts.GOLD_TABLES}


def dashboard_datasets(silver: SilverTables, gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dashboard's eight datasets: figures from silver, charts from gold."""
    return {
        "total_orders": serving.kpi_total_orders(silver.orders),
        "total_revenue": serving.kpi_total_revenue(silver.order_items),
        "total_customers": serving.kpi_total_customers(silver.customers),
        "total_sellers": serving.kpi_total_sellers(silver.sellers),
        "monthly_revenue_trend": serving.monthly_revenue_trend(gold["monthly_revenue"]),
        "top_categories": serving.top_categories(gold["revenue_by_category"]),
        "payment_methods": serving.payment_methods(gold["payment_method_breakdown"]),
        "delivery_time_ranking": serving.delivery_time_ranking(gold["avg_delivery_time_by_state"]),
    }


def export_dashboard_datasets(spark: SparkSession, lake: Lake) -> DataFrame:
    """Save each dashboard dataset under output/<name>."""
    frames = dashboard_datasets(SilverTables.from_lake(spark, lake), gold_tables(spark, lake))
    run_concurrently([
        (lambda df=df, name=name: write_table(df, lake.output(name)))
        for name, df in frames.items()
    ])
    return _count_report(_outputs(spark, lake), "row_count").withColumnRenamed("table_name", "dataset_name")


def _outputs(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(lake.output(name)) for name in serving.KPI_NAMES + serving.CHART_NAMES}


def refresh_lake(spark: SparkSession, source: BronzeSource, lake: Lake) -> DataFrame:
    """Whole run: silver, catalog, gold, then dashboard outputs. Reports the rows
    of every stored table as (layer, table_name, row_count).

    Restarting after a stop is the same call: every stage replaces its tables
    whole, in order, so the end state equals that of an uninterrupted run.
    """
    write_silver(source, lake)
    build_gold_tables(spark, lake)
    export_dashboard_datasets(spark, lake)
    silver = SilverTables.from_lake(spark, lake)
    layers = {
        "silver": {s.name: silver.table(s.name) for s in ALL_SPECS},
        "gold": gold_tables(spark, lake),
        "output": _outputs(spark, lake),
    }
    return union_all([
        _count_report(frames, "row_count").select(F.lit(layer).alias("layer"), "table_name", "row_count")
        for layer, frames in layers.items()
    ])
