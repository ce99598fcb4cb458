"""Catalog registration of lake tables and SQL over the lake."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.lake import Lake
from marketlake.specs import TableSpec


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, lake: Lake) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{lake.database}` "
        f"LOCATION {_sql_string(lake.path('catalog', lake.database))}"
    )


def register_table(spark: SparkSession, lake: Lake, name: str, path: str,
                   ddl_columns: str | None = None) -> None:
    """Create the table over an existing Parquet folder if absent and point it at
    `path`; setting the location also drops cached file listings, so a rewritten
    folder is read afresh. A table whose stored columns changed is registered anew.
    Re-running changes nothing."""
    qualified = lake.qualified(name)
    columns = f"({ddl_columns}) " if ddl_columns else ""
    if ddl_columns is None and spark.catalog.tableExists(qualified):
        stored = spark.read.parquet(path).schema
        if [(f.name, f.dataType) for f in spark.table(qualified).schema] != [(f.name, f.dataType) for f in stored]:
            spark.sql(f"DROP TABLE {qualified}")  # an external table: its files stay
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} {columns}USING parquet "
        f"LOCATION {_sql_string(path)}"
    )
    spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_sql_string(path)}")


def spec_ddl(spec: TableSpec) -> str:
    return ", ".join(f"`{c}` {t.upper()}" for c, t in spec.columns)


def register_silver(spark: SparkSession, lake: Lake, spec: TableSpec) -> None:
    register_table(spark, lake, spec.name, lake.silver(spec.name), spec_ddl(spec))


@contextmanager
def current_database(spark: SparkSession, database: str):
    """Run a block with `database` as the session's default, then restore it."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def lake_sql(spark: SparkSession, lake: Lake, query: str, output: str | None = None) -> DataFrame:
    """Run SQL text with the lake database as default. With `output`, also save
    the result under the lake's output folder and return the saved rows."""
    with current_database(spark, lake.database):
        df = spark.sql(query)
        # Resolve table names now, while the lake database is the default.
        df.schema
        if output is None:
            return df
        path = lake.output(output)
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
