"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import string
import uuid
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.lake import shared_dir


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(c) == F.char_length(c)
    return F.when(plain, F.lower(c)).otherwise(
        F.translate(c, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_hash(text: Column) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def work_path(df: DataFrame, name: str) -> str:
    """A new folder for intermediate data in the cluster's shared folder."""
    return f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Whether Spark deletes the shuffle files of a query as soon as it ends. A stored table
#: doesn't need them, and many steps in a row would fill the disks.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: How much Spark sends to a Python function at once. Otherwise only rows are counted, and
#: those of long texts take much memory on both sides.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = 4 << 20
#: Folders of the tables that :func:`stored` has written, as long as they are in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write df to the shared folder and read it back: later steps neither repeat
    its work nor depend on executors that ran it, and Spark knows its size. Python
    functions in df get about ``batch_bytes`` at once, if given."""
    path, conf = work_path(df, name), df.sparkSession.conf
    wanted = {FREE_SHUFFLES: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {key: conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task. Python workers live on, and
    would otherwise keep it while later steps need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


#: Tables of up to this many bytes may be broadcast.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark df for broadcasting if its rows, of about ``row_bytes`` each, are few
    enough; otherwise Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def without_rows(docs: DataFrame, unwanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents, all columns kept, but for those that ``unwanted`` names by ``id``
    and ``row``."""
    names = unwanted.select(F.col("id").alias("_unwanted_id"), F.col("row").alias("_unwanted_row"))
    same = F.col(id_col).eqNullSafe(F.col("_unwanted_id")) & (row_hash(F.col(text_col)) == F.col("_unwanted_row"))
    return docs.join(broadcast_if_small(names, 32), same, "left_anti")
