"""Lake layout and storage.

A lake is one root folder on any Hadoop-compatible file system holding
``silver/``, ``quarantine/``, ``gold/`` and ``output/`` tables, plus one catalog
database in which silver and gold tables are registered. Every stored table is
Parquet (Snappy) and is replaced whole on each write.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.marketlake.lake.root"


@dataclass(frozen=True)
class Lake:
    root: str
    database: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def silver(self, name: str) -> str:
        return self.path("silver", name)

    def quarantine(self, name: str) -> str:
        return self.path("quarantine", name)

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def output(self, name: str) -> str:
        return self.path("output", name)

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder: the session's checkpoint directory
    (set on the context or named by spark.checkpoint.dir)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no checkpoint directory is set; call spark.sparkContext.setCheckpointDir "
            f"with a shared folder or set {LAKE_ROOT_CONF}"
        )
    return d


def default_lake(spark: SparkSession, bronze_root: str, database: str | None = None) -> Lake:
    """The lake for a bronze root: the configured lake root, else a folder under
    the shared checkpoint directory keyed by the bronze root. Unless named, its
    database gets a name of its own too, so lakes never share tables."""
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        key = hashlib.sha1(bronze_root.encode()).hexdigest()[:12]
        root = f"{shared_dir(spark).rstrip('/')}/lake-{key}"
    return Lake(root, database or f"marketlake_{hashlib.sha1(root.encode()).hexdigest()[:12]}")


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate data in the cluster's shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Folders of the tables that :func:`stored` has written, as long as they are in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """Write df to the shared folder and read it back: later steps neither repeat its
    work nor depend on executors that ran it. Its rows also lose their partitioning, so
    a join shuffles them anew and adaptive execution can split a hot key. Each value of
    the columns ``folders`` gets a folder of its own."""
    path = work_path(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with df as Parquet. Leftovers of an earlier,
    interrupted write are removed by the overwrite."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
