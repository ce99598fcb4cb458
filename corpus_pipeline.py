"""Turn a raw text corpus into token ids for training.

Each stage works on what the stage before kept. Stages are functions of (spark, docs,
tables_dir) and their results are stored in between, so a run can resume from any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.common import stored
from marketlake.llm.contamination import without_contaminated
from marketlake.llm.jobs import table, tokenizer_path
from marketlake.llm.lines import without_shared_lines
from marketlake.llm.pieces import encode_pieces
from marketlake.llm.quality import without_junk
from marketlake.llm.similarity import without_near_duplicates


def keep_clean_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising."""
    return without_junk(docs, table(spark, tables_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that many documents repeat."""
    return without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return without_near_duplicates(docs, shingle_words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold much of a benchmark's text."""
    return without_contaminated(docs, table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_clean_text),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
