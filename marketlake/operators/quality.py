"""Data-quality reports over the raw exports and the silver tables.

Every report is a distributed aggregation. Where a report joins a child table
to its parent (orphans), the child's references are first counted per value, so
a hot reference value (one seller with a tenth of all lines) is one row by the
time it reaches the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.operators.cleaning import cast_failures, rejected_rows
from marketlake.sources.bronze import BronzeSource
from marketlake.sources.silver import SilverTables
from marketlake.specs import ALL_SPECS


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantine_rejected_rows(source: BronzeSource) -> DataFrame:
    """Distinct raw rows dropped for missing required columns, with the reason."""
    return union_all([rejected_rows(source.read(s), s) for s in ALL_SPECS if s.required])


def cast_failure_report(source: BronzeSource) -> DataFrame:
    """Numeric texts of kept rows that do not convert, per table, column and text."""
    return union_all([cast_failures(source.read(s), s) for s in ALL_SPECS if s.casts])


# Keys that should identify one silver row per table.
CONFLICT_KEYS = (
    ("orders", "order_id"),
    ("customers", "customer_id"),
    ("order_reviews", "review_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)


def key_conflict_report(silver: SilverTables) -> DataFrame:
    """Ids with two or more silver rows; they multiply rows in later joins."""
    frames = [
        silver.table(table)
        .groupBy(F.col(key).alias("key_value"))
        .agg(count_rows().alias("versions"))
        .where(F.col("versions") >= 2)
        .select(F.lit(table).alias("table_name"), "key_value", "versions")
        for table, key in CONFLICT_KEYS
    ]
    return union_all(frames)


def column_cells(df: DataFrame, table_name: str) -> DataFrame:
    """Every cell of a table as (table_name, column_name, value as text)."""
    def text(c: str, kind: str) -> Column:
        value = F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if kind == "double" else F.col(c)
        return value.cast("string")  # 0 and -0 are one number

    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), text(c, kind).alias("value"))
        for c, kind in df.dtypes
    ])
    return df.select(F.lit(table_name).alias("table_name"), F.inline(cells))


def profile_cells(cells: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values per (table, column)."""
    return cells.groupBy("table_name", "column_name").agg(
        count_rows().alias("rows"),
        (count_rows() - F.count("value")).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of one table."""
    return profile_cells(column_cells(df, table_name))


def column_null_profile(source: BronzeSource) -> DataFrame:
    """Profile of every column of the nine exports, landing time included. Each
    export is aggregated on its own (measured faster than one combined pass)."""
    return union_all([column_profile(source.raw(s), s.bronze_table) for s in ALL_SPECS])


# Child column -> parent column, named as "child.column->parent".
RELATIONS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("products", "product_category_name", "product_category_translation", "product_category_name"),
)


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                 relation: str) -> DataFrame:
    refs = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_ref"))
        .agg(count_rows().alias("_n"))
    )
    keys = (
        parent.where(F.col(parent_col).isNotNull())
        .select(F.col(parent_col).alias("_ref")).distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        refs.join(keys, "_ref", "left")
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
            .cast("bigint").alias("orphan_rows"),
        )
        .select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows")
    )


def orphan_reference_report(silver: SilverTables) -> DataFrame:
    """Per relation: child rows with a reference, and those matching no parent row."""
    return union_all([
        orphan_count(silver.table(c), cc, silver.table(p), pc, f"{c}.{cc}->{p}")
        for c, cc, p, pc in RELATIONS
    ])
