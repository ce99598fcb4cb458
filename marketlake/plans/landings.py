"""Silver tables kept up to date from newly landed exports, one landing month at a time.

Files written here hold two columns that readers of a silver table don't see: a digest of
the source row behind each row and the month in which it first landed. New exports are
compared with these digests alone, once in a run however many months have landed, and only
rows that are new are added to the table, the earliest month first.

A month is first written to a folder within the table's own that readers pass over, then
its finished files are moved into the table. A run that stops leaves either an unfinished
folder, which is written again, or finished files, which the next run moves. A full refresh
replaces that folder together with the table, so the next run here starts from the first month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.timeparse import wall_clock_literal
from marketlake.operators.cleaning import cast_columns, has_required
from marketlake.operators.quality import union_all
from marketlake.plans.refresh import run_concurrently
from marketlake.sources.bronze import INGESTED_AT, BronzeSource
from marketlake.sources.catalog import ensure_database, register_silver
from marketlake.sources.lake import Lake, discard, stored, write_table
from marketlake.specs import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, TableSpec

LANDING_SPECS = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS)
MONTH = "landing_month"
LANDED_SCHEMA = f"source_row binary, {MONTH} string"


def _month_start(month: str) -> datetime:
    return datetime.strptime(month, "%Y-%m")


def source_row_digest(spec: TableSpec) -> Column:
    """128 bits that tell source rows apart, NULL from empty text included."""
    return F.unhex(F.md5(F.to_json(F.struct(*spec.column_names), {"ignoreNullFields": "false"})))


class LandedTable:
    """One silver table that grows by landing month."""

    def __init__(self, source: BronzeSource, lake: Lake, spec: TableSpec):
        self.source, self.spark, self.spec = source, source.spark, spec
        self.folder = lake.silver(spec.name)
        self.batches = f"{self.folder}/_landings/batches"
        self.rejected = f"{self.folder}/_landings/rejected"
        context = self.spark.sparkContext
        self._path = context._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(context._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        return sorted(f.getPath().getName() for f in self._files.listStatus(self._path(folder)))

    def landed(self, folder: str) -> DataFrame:
        """Digest and first landing month of each row stored in a folder."""
        return self.spark.read.schema(LANDED_SCHEMA).parquet(folder)

    def finished_batches(self) -> list[str]:
        return [b for b in self._names(self.batches) if self._files.exists(self._path(f"{self.batches}/{b}/_SUCCESS"))]

    def take_in_new(self) -> None:
        """Add what landed since the last run. The month that was the latest then may have
        grown, so it is looked through again; earlier months aren't read. The first run
        empties a table that a full refresh left and fills it anew."""
        if not self._files.exists(self._path(self.batches)):
            write_table(self.spark.createDataFrame([], self.spec.schema()), self.folder)
            self._files.mkdirs(self._path(self.rejected))
            self._files.mkdirs(self._path(self.batches))
        rows = self.source.read(self.spec, with_ingested_at=True)
        done = self.finished_batches()
        if done:
            self.publish(done[-1])
            rows = rows.where(F.col(INGESTED_AT) >= wall_clock_literal(_month_start(done[-1][:7])))
        months = rows.select(F.date_format(INGESTED_AT, "yyyy-MM").alias(MONTH)).distinct().orderBy(MONTH).collect()  # one row a month
        if not months:
            return
        new = stored(self.new_rows(months[0][MONTH], months[-1][MONTH]).hint("rebalance", MONTH), "new-rows", MONTH)
        for row in months:
            batch = f"{row[MONTH]}-{sum(b.startswith(row[MONTH]) for b in done):06d}"
            self.write_batch(row[MONTH], batch, new)
            self.publish(batch)
        discard(new)

    def new_rows(self, first: str, last: str) -> DataFrame:
        """Source rows that landed from one month to another and aren't stored yet, each with
        its digest and the month in which it first landed."""
        start, end = _month_start(first), _month_start(last)
        end = datetime(end.year + end.month // 12, end.month % 12 + 1, 1)
        landed = self.source.read(self.spec, with_ingested_at=True).where(
            (F.col(INGESTED_AT) >= wall_clock_literal(start)) & (F.col(INGESTED_AT) < wall_clock_literal(end)))
        rows = landed.groupBy(*self.spec.column_names).agg(F.min(INGESTED_AT).alias(INGESTED_AT))
        known = self.landed(self.folder).unionByName(self.landed(self.rejected)).select("source_row")
        return rows.withColumn("source_row", source_row_digest(self.spec)).join(known, "source_row", "left_anti").select(
            *self.spec.column_names, "source_row", F.date_format(INGESTED_AT, "yyyy-MM").alias(MONTH))

    def write_batch(self, month: str, batch: str, new: DataFrame | None = None) -> None:
        """Write the rows that first landed in a month, those without a required column apart.
        They are taken from ``new`` rows, if these are at hand."""
        rows = self.new_rows(month, month) if new is None else new.where(F.col(MONTH) == month)
        cast_columns(rows, self.spec).select(
            *self.spec.column_names, "source_row", MONTH, has_required(self.spec).alias("kept"),
        ).write.mode("overwrite").partitionBy("kept").parquet(f"{self.batches}/{batch}")

    def publish(self, batch: str) -> None:
        """Move a finished batch's files to where they belong; those moved before are gone from it."""
        for part in self._names(f"{self.batches}/{batch}"):
            if part.startswith("kept="):
                target = self.folder if part == "kept=true" else self.rejected
                for name in self._names(f"{self.batches}/{batch}/{part}"):
                    moved = self._files.rename(self._path(f"{self.batches}/{batch}/{part}/{name}"), self._path(f"{target}/{name}"))
                    if not moved:
                        raise OSError(f"could not move {name} of {batch} to {target}")

    def report(self) -> DataFrame:
        """Rows that landed each month, and how many of them were new, rejected or repeated."""
        month = F.date_format(INGESTED_AT, "yyyy-MM").alias(MONTH)
        rows = self.source.read(self.spec, with_ingested_at=True).groupBy(month).agg(count_rows().alias("input_rows"))
        new = self.landed(self.folder).groupBy(MONTH).agg(count_rows().alias("new_rows"))
        rejected = self.landed(self.rejected).groupBy(MONTH).agg(count_rows().alias("rejected_rows"))
        return rows.join(new, MONTH, "left").join(rejected, MONTH, "left").na.fill(0).select(
            F.lit(self.spec.name).alias("table_name"), MONTH, "input_rows", "new_rows", "rejected_rows",
            (F.col("input_rows") - F.col("new_rows") - F.col("rejected_rows")).alias("repeated_rows"))


def refresh_by_landing_month(source: BronzeSource, lake: Lake) -> DataFrame:
    """Add newly landed rows to the stored silver tables and report what each month added."""
    tables = [LandedTable(source, lake, spec) for spec in LANDING_SPECS]
    run_concurrently([table.take_in_new for table in tables])
    ensure_database(source.spark, lake)
    for spec in LANDING_SPECS:
        register_silver(source.spark, lake, spec)
    return union_all([table.report() for table in tables])
