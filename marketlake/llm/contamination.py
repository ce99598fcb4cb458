"""Find documents that contain passages of benchmark items."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import ascii_lower, row_hash, stored, without_rows

#: Everything in ASCII but digits and letters separates words.
WORD_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Windows are broadcast in blocks of at most this many bytes.
BLOCK_BYTES = 16 << 20


def words(text: Column) -> Column:
    """The words as written; those compared are lower-cased one by one, which is much
    cheaper than lower-casing long texts that are not plain ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows of ``size`` consecutive words per item; an item of fewer
    words, but not none, is one window."""
    last = F.greatest(F.size("words") - size, F.lit(0))
    return (
        items.select(F.col(id_col).cast("string").alias("item"), words(ascii_lower(F.col(text_col))).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, size))).alias("window"))
        .distinct()
    )


def with_rarest_word(windows: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Add each window's rarest word over all documents, and where it stands.

    A document can hold a whole window only if it holds the window's first word in
    order of rarity, so that word alone has to be joined."""
    tokens = docs.select(F.explode(words(F.col(text_col))).alias("word")).select(ascii_lower(F.col("word")).alias("word"))
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    size = vocabulary.agg(F.sum(F.octet_length("word") + 32)).first()[0] or 0
    if size <= BLOCK_BYTES:
        counts = tokens.join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").count()
    else:
        counts = tokens.groupBy("word").count().join(vocabulary, "word", "left_semi")
    placed = windows.select("item", "window", F.posexplode("window").alias("offset", "word"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("item", "window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
        .select("item", "window", "rarest.word", "rarest.offset")
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
) -> DataFrame:
    """Count the words of each document that lie inside a benchmark window.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with
    A-Z lower-cased. Returns ``id``, ``row`` (tells apart rows that share an id),
    ``n_words``, ``n_hit`` and ``items``, the sorted ids (text) of items found.

    Passages of items without an id count as hits, but add nothing to ``items``.
    Null and empty texts have no words; such items match nothing. Rows equal in id
    and text are reported once. Windows are joined by their rarest word, bounded by
    the document's length, and then compared word by word.
    """
    windows = with_rarest_word(item_windows(items, item_id_col, item_text_col, window), docs, text_col)
    passage = F.array_join("window", " ").alias("passage")
    windows = stored(windows.select("item", "word", "offset", F.size("window").alias("length"), passage), "windows")
    size = windows.agg(F.sum(F.octet_length("passage") + 128)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))

    spots = docs.select(
        F.col(id_col).alias("id"), row_hash(F.col(text_col)).alias("row"), words(F.col(text_col)).alias("words")
    ).select("id", "row", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("pos", "token"))
    start = F.col("pos") - F.col("offset")
    length = F.col("length")
    found = (
        (ascii_lower(F.col("token")) == F.col("word"))
        & (start >= 0)
        & (start + length <= F.col("n_words"))
        & (ascii_lower(F.array_join(F.slice("words", start + 1, length), " ")) == F.col("passage"))
    )
    hits = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block) if blocks > 1 else windows
        matched = (
            spots.join(F.broadcast(part), found, "left")
            .where(F.col("length").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
            .select("id", "row", "n_words", "item", "length", start.alias("start"), (start + length).alias("end"))
        )
        hits = matched if hits is None else hits.unionByName(matched)

    earlier = Window.partitionBy("id", "row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    return (
        hits.withColumn("covered", F.when(F.col("length").isNull(), 0).otherwise(covered))
        .groupBy("id", "row")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sum("covered").cast("long").alias("n_hit"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
    )


def is_contaminated(min_share: int = 20) -> Column:
    """True if at least one in ``min_share`` words of a document was hit."""
    return (F.col("n_hit") > 0) & (min_share * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, of which less than a twentieth was hit."""
    found = stored(find_contamination(docs, items, id_col, text_col).where(is_contaminated()), "contaminated")
    return without_rows(docs, found, id_col, text_col)
