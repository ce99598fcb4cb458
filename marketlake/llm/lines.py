"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import ascii_lower, row_hash, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def shared_line_positions(
    docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int
) -> DataFrame:
    """Which lines each document loses: ``id``, ``row`` and ``dropped``, an array of
    line positions from 0. Lines travel as two independent 64-bit hashes."""

    def hashed(line, pos):
        key = ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
        return F.when(
            F.char_length(key) >= min_chars,
            F.struct(pos.alias("pos"), F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")),
        )

    lines = F.split(F.col(text_col), "\n")
    keys = stored(
        docs.select(
            F.col(id_col).alias("id"),
            row_hash(F.col(text_col)).alias("row"),
            F.array_compact(F.transform(lines, hashed)).alias("keys"),
        ).where(F.size("keys") > 0),
        "line-keys",
    )
    once_per_doc = F.array_distinct(F.transform("keys", lambda k: F.struct(k.a.alias("a"), k.b.alias("b"))))
    shared = stored(
        keys.select("id", F.explode(once_per_doc).alias("k"))
        .groupBy(F.col("k.a").alias("a"), F.col("k.b").alias("b"))
        .agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select("a", "b", "keeper"),
        "shared-lines",
    )
    return stored(
        keys.select("id", "row", F.explode("keys").alias("k"))
        .select("id", "row", "k.pos", "k.a", "k.b")
        .join(shared, ["a", "b"])
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "row")
        .agg(F.collect_set("pos").alias("dropped")),
        "dropped-lines",
    )


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, keeping them only in
    the document with the largest id that holds them.

    Lines are compared without surrounding white space and with A-Z lower-cased;
    keys shorter than ``min_chars`` code points always stay. Returns one row per
    input row: ``doc`` (a struct of all its columns), ``n_lines``, ``n_dropped`` and
    ``kept``, the remaining lines joined by line breaks.

    Every row counts as one document. A null or empty text is one empty line. A null
    id ranks below all others. Rows that share the largest id all keep the line.
    """
    dropped = shared_line_positions(docs, id_col, text_col, min_chars, min_docs)
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("doc_key"),
        row_hash(F.col(text_col)).alias("doc_row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    same = F.col("doc_key").eqNullSafe(F.col("id")) & (F.col("doc_row") == F.col("row"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    return rows.join(dropped, same, "left").select(
        "doc",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
        .alias("kept"),
    )


def without_shared_lines(docs: DataFrame, text_col: str = "text", **rules: int) -> DataFrame:
    """The documents with their shared lines removed and all columns kept. Texts that
    lose no line, null included, stay as they are; ``n_chars``, if there, follows."""
    cut = F.col("n_dropped") > 0
    new = {
        text_col: F.when(cut, F.col("kept")).otherwise(F.col(f"doc.{text_col}")),
        "n_chars": F.when(cut, F.char_length("kept").cast("long")).otherwise(F.col("doc.n_chars") if "n_chars" in docs.columns else F.lit(None)),
    }
    kept = drop_shared_lines(docs, text_col=text_col, **rules)
    return kept.select(*[(new[c] if c in new else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
