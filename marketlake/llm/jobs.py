"""Runnable jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    class_model, contamination, lines, manifest, neighbours, personal, pieces, quality, ranking, severity, similarity, token_files, urls,
)

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages, and the items they come from."""
    found = contamination.find_contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, fitting rule and verdict of its URL."""
    judged = urls.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "block_probability")


def run_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: lines, lines lost because many documents share them, and a
    digest of what is left."""
    kept = lines.drop_shared_lines(table(spark, tables_dir, "documents"))
    return kept.select(F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def run_toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: expected severity, most likely grade and whether it is toxic."""
    graded = severity.toxic_severity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return graded.withColumnRenamed("id", "doc_id")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    found = neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0", k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: perplexity under a model of trusted text, and the verdict."""
    judged = quality.judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return judged.select(F.col("doc.doc_id").alias("doc_id"), F.col("doc.lang").alias("lang"), "perplexity", "rejected")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size of its set of word triples and the group it belongs to."""
    grouped = similarity.near_duplicates(table(spark, tables_dir, "documents"))
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def run_piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SentencePiece ids and the text decoded from them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, tokenizer_path("piece_bpe_32k.model")).drop("text")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each one from the files."""
    docs = table(spark, tables_dir, "documents")
    listing = token_files.write_tokens(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)

    def summary(file: token_files.TokenFile, start: int) -> Iterator[pa.RecordBatch]:
        sizes = file.entries["size"].astype(np.int64) // 4
        starts = start + np.cumsum(sizes) - sizes
        checks = [zlib.crc32(file.tokens(i)) for i in range(len(file))]
        ids = [file.doc_id(i) for i in range(len(file))]
        columns = [pa.array(ids, pa.int64()), pa.array(starts), pa.array(sizes), pa.array(checks, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_tokens(listing, summary, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability under a class bigram model that a tenth of the
    documents, chosen by a checksum of their id, had no part in."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = class_model.score_texts(table(spark, tables_dir, "documents"), held_out)
    return scored.select(F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its leaf in the dataset's Merkle tree, a digest of its proof, and
    whether the proof still holds once some documents' lengths are tampered with."""
    docs = table(spark, tables_dir, "documents")
    leaf = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest.prove_rows(docs, leaf(F.col("n_chars")), F.col("lang"), note=F.when(tampered, leaf(F.col("n_chars") + 1)))
    folded = manifest.fold_proof(F.coalesce("note", "leaf"), F.col("sides"), F.col("proof"))
    return found.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def run_ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that fit the words of each benchmark item best."""
    found = ranking.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind fixed rules find, a digest of those
    spans, and all spans with those that the model adds."""
    found = personal.find_personal_data(table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("by_rules", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *map(count, personal.KINDS), F.sha2(listed("by_rules"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
