"""Raw exports (bronze).

Two layouts are supported:

* ``parquet``: ``<root>/bronze_<table>.parquet``, the exports already parsed
  into text columns plus an ``ingested_at`` landing time;
* ``csv``: ``<root>/<table>/`` holding the CSV files of one export, with a
  header row. Every column is read as text; a doubled quote is an escaped quote.

Columns are taken by header name and the read fails if one is missing, so a
reordered export is never silently mislabelled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlake.specs import TableSpec

INGESTED_AT = "ingested_at"


class MissingColumnError(ValueError):
    pass


def read_export_csv(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read CSV files that share one header, every column as text."""
    return (
        spark.read.option("header", "true").option("enforceSchema", "false")
        .option("inferSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of a folder by their first line. Only the start of each file is read, by
    the driver; files without any line are left out."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(hadoop)

    def first_line(uri: str) -> tuple[str, str | None]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = file.getFileSystem(hadoop).open(file)
        try:
            codec = codecs.getCodec(file)
            text = codec.createInputStream(stream) if codec else stream
            return file.toString(), jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()

    found: dict[str, list[str]] = {}
    with ThreadPoolExecutor(max_workers=16) as pool:
        for file, header in pool.map(first_line, sorted(spark.read.text(path).inputFiles())):
            if header is not None:
                found.setdefault(header, []).append(file)
    return found


def read_csv_by_header(spark: SparkSession, path: str, columns: list[str], table: str,
                       multi_line: bool = False) -> DataFrame:
    """Read a folder of CSV files, each by its own header: files may order their columns
    differently, and one that lacks a column fails the read."""
    parts = [select_by_name(read_export_csv(spark, files, multi_line), columns, table)
             for files in files_by_header(spark, path).values()]
    if not parts:
        return select_by_name(read_export_csv(spark, path, multi_line), columns, table)
    return reduce(DataFrame.unionByName, parts)


def select_by_name(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table}: export lacks column(s) {missing}")
    return df.select(*columns)


@dataclass
class BronzeSource:
    """Where the raw exports of one lake live, and in which layout."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    file_names: dict[str, str] = field(default_factory=dict)
    multi_line: bool = False  # CSV fields of any table, not only reviews, may hold line breaks

    def path(self, spec: TableSpec) -> str:
        root = self.root.rstrip("/")
        if spec.name in self.file_names:
            return f"{root}/{self.file_names[spec.name]}"
        if self.fmt == "parquet":
            return f"{root}/{spec.bronze_table}.parquet"
        return f"{root}/{spec.bronze}"

    def raw(self, spec: TableSpec) -> DataFrame:
        """Every column of the export as stored, ``ingested_at`` included when present."""
        if self.fmt == "parquet":
            return self.spark.read.parquet(self.path(spec))
        if self.fmt == "csv":
            return read_csv_by_header(self.spark, self.path(spec), spec.column_names, spec.bronze_table,
                                      self.multi_line or spec.multi_line)
        raise ValueError(f"unknown bronze format {self.fmt}")

    def read(self, spec: TableSpec, with_ingested_at: bool = False) -> DataFrame:
        """The export's source columns by header name, as text."""
        df = self.raw(spec)
        cols = spec.column_names + ([INGESTED_AT] if with_ingested_at else [])
        return select_by_name(df, cols, spec.bronze_table)
