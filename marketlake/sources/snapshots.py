"""Keyed tables replaced by whole, numbered snapshots.

A snapshot is written to ``<root>/data/v=<n>`` and becomes visible only when its
commit marker ``<root>/commits/v=<n>`` exists, so a reader never sees a half
written version and a writer that stops part-way leaves the previous version
current. Merged tables are kept as a log of changed rows on top of a snapshot.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.lake import stored


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _data(self, version: int) -> str:
        return f"{self.root}/data/v={version}"

    def _commit(self, version: int) -> str:
        return f"{self.root}/commits/v={version}"

    def latest_version(self, below: int | None = None) -> int | None:
        """Newest committed version (optionally the newest below a version)."""
        try:
            commits = self.spark.read.schema("version long").json(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if below is not None:
            commits = commits.where(F.col("version") < below)
        return commits.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._data(version))

    def commit(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._data(version))
        marker = self.spark.createDataFrame([(version,)], "version long")
        marker.coalesce(1).write.mode("overwrite").json(self._commit(version))


class ChangeLog:
    """A keyed table kept as the changed rows of each micro-batch.

    Each batch writes only its changed keys to ``<root>/changes/batch_id=<n>``,
    replacing that folder, so a replayed batch rewrites the same rows and the
    write costs the size of the batch, not of the table. The current table is
    the latest change per key.

    Compaction folds every change up to a batch into a committed base snapshot
    (``<root>/base``, numbered by that batch); readers then take the base plus
    only the newer change folders, which partition pruning selects, so reading
    stays bounded however long the stream runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = SnapshotTable(spark, f"{self.root}/base")

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.root}/changes/batch_id={batch_id}")

    def _changes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/changes")

    def last_batch(self) -> int | None:
        """Number of the newest batch, or None for a table never written."""
        try:
            return self._changes().agg(F.max("batch_id")).first()[0]
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame], DataFrame],
              keys: list[str], compact_every: int = 50) -> int | None:
        """Bring the table to combine(table and updates) by writing only the rows which
        that changes. Returns the new batch's number, or None if nothing changed."""
        columns = updates.columns
        last = self.last_batch()
        if last is None:
            self.write(combine(updates).select(*columns), 1)
            return 1
        now = self.current(keys, columns)
        changed = stored(combine(now.unionByName(updates)).select(*columns).subtract(now), "changes")
        if changed.isEmpty():
            return None
        self.write(changed, last + 1)
        if (last + 1) % compact_every == 0:
            self.compact(keys, columns, last + 1)
        return last + 1

    def _latest_rows(self, keys: list[str], columns: list[str],
                     through: int | None = None) -> DataFrame:
        """Per key, the newest row with its batch_id, from the base and the newer
        changes (only changes up to batch `through`, if given)."""
        values = [c for c in columns if c not in keys]
        rows = self._changes().select(*keys, *values, "batch_id")
        if through is not None:
            rows = rows.where(F.col("batch_id") <= through)
        upto = self.base.latest_version()
        if upto is not None:
            rows = rows.where(F.col("batch_id") > upto).unionByName(
                self.base.read(upto).select(*keys, *values, "batch_id"))
        latest = F.max(F.struct("batch_id", *values)).alias("_latest")
        return rows.groupBy(*keys).agg(latest).select(
            *keys, *[F.col(f"_latest.{c}").alias(c) for c in values + ["batch_id"]])

    def current(self, keys: list[str], columns: list[str]) -> DataFrame:
        """Per key, the row of the newest batch that changed it."""
        return self._latest_rows(keys, columns).select(*columns)

    def compact(self, keys: list[str], columns: list[str], upto: int) -> None:
        """Fold all changes up to batch `upto` into a new committed base."""
        if (self.base.latest_version() or -1) >= upto:
            return
        self.base.commit(self._latest_rows(keys, columns, through=upto), upto)
