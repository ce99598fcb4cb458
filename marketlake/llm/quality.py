"""Tell clean text from junk by its perplexity under a model of trusted text."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import TEXT_BATCH, broadcast_if_small, discard, release_memory, stored
from marketlake.llm.hashing import MULTIPLIER, mix
from marketlake.llm.word_memo import chunks

ORDER = 4
#: Up to three characters are packed into one number, each in so many bits.
BITS = 21
#: Characters are code points plus 2; 1 stands for the edges of a text.
EDGE, SHIFT = 1, 2
#: Bytes of text whose n-grams are looked up together, unless it has more keys than this.
BLOCK_BYTES = 32 << 20
BLOCK_KEYS = 1 << 20
#: Bytes of packed text in a row. Spark handles many small rows with less memory than a large one.
ROW_BYTES = 1 << 18
#: Bytes of text cut into n-grams at once, to bound the memory for them.
PART_BYTES = 1 << 19
#: Tasks that score blocks at most.
MOST_PARTS = 20_000

#: A block's packed texts by ``place``, and with the first of them its rows and keys.
LOOKUPS = "block long, place int, texts binary, rows array<long>, keys array<long>"
LOOKUP_SCHEMA = pa.schema({"block": pa.int64(), "place": pa.int32(), "texts": pa.binary(), "rows": pa.list_(pa.int64()), "keys": pa.list_(pa.int64())})


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts, each text with ORDER - 1 edges before it and one behind
    it, and where each text begins and the last one ends."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(t or "" for t in texts.to_pylist()).encode("utf-32-le", "replace"), np.uint32)
    starts = np.concatenate([[0], np.cumsum(lengths + ORDER)])
    places = np.arange(len(codes)) + np.repeat(ORDER * np.arange(len(lengths)) + ORDER - 1, lengths)
    framed = np.full(starts[-1], EDGE, np.int64)
    framed[places] = codes.astype(np.int64) + SHIFT
    return framed, starts


def ngram_key(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A negative hash for four characters; the packed keys of fewer are positive."""
    hashed = mix(context.astype(np.uint64) * np.uint64(MULTIPLIER) + last.astype(np.uint64))
    return (hashed | np.uint64(1 << 63)).view(np.int64)


def distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams, as their first three characters and the last one; which of them
    ends at each character that is to be predicted; and where each text's begin and end."""
    s, starts = characters(texts)
    context = (s[:-3] << 2 * BITS) | (s[1:-2] << BITS) | s[2:-1]
    last = s[3:]
    inside = np.ones(len(last), bool)
    for i in range(1, ORDER):  # not across two texts
        inside[starts[1:-1] - i] = False
    context, last = context[inside], last[inside]
    coded = pa.array(ngram_key(context, last)).dictionary_encode()
    which = coded.indices.to_numpy()
    first = np.empty(len(coded.dictionary), np.int64)
    first[which] = np.arange(len(which))
    return context[first], last[first], which, starts - (ORDER - 1) * np.arange(len(starts))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs: ``context``, ``last`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size_limit=PART_BYTES):
                context, last, which, _ = distinct_ngrams(part["text"])
                yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(last), pa.array(np.bincount(which, minlength=len(last)))], ["context", "last", "n"])

    return texts.select("text").mapInArrow(run, "context long, last long, n long").groupBy("context", "last").agg(F.sum("n").alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """The three discounts of modified Kneser-Ney smoothing, from counts of counts."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.0), i) for i, d in enumerate((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), 1)]


def train_model(texts: DataFrame) -> tuple[DataFrame, float]:
    """Interpolated modified Kneser-Ney smoothing over all n-grams of the trusted texts,
    column ``text``. Lower orders count in how many contexts an n-gram was seen.

    Returns a table and the chance of a character never seen. For each ``key``, one to four
    characters or 0 for none, the table has ``kept``, its count less the discount, and, as a
    context of one more character, ``total``, the count of all that follow, and ``spare``,
    the share left to the next lower order."""
    key = F.arrow_udf(_ngram_keys, "long")
    below = lambda length: F.lit((1 << BITS * length) - 1)
    grams = stored(count_ngrams(texts), "ngrams", TEXT_BATCH)
    levels, counts = [grams.select(key("context", "last").alias("key"), "context", "n")], [grams]
    shorter = grams.select(F.shiftleft(F.col("context").bitwiseAND(below(2)), BITS).bitwiseOR(F.col("last")).alias("key"))
    for length in range(ORDER - 1, 0, -1):
        counted = stored(shorter.groupBy("key").agg(F.count("*").alias("n")), f"ngrams-{length}")
        counts.append(counted)
        levels.append(counted.select("key", F.shiftright("key", BITS).alias("context"), "n"))
        shorter = counted.select(F.col("key").bitwiseAND(below(length - 1)).alias("key"))

    parts = []
    for level in levels:
        c = level.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)], F.count("*")).first()
        d = discounts(*c[:4])
        cut = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        none = F.lit(0.0)
        parts.append(level.select("key", (F.col("n") - cut).alias("kept"), none.alias("total"), none.alias("spare")))
        context = level.groupBy(F.col("context").alias("key")).agg(F.sum("n").cast("double").alias("total"), F.sum(cut).alias("cut"))
        parts.append(context.select("key", none.alias("kept"), "total", (F.col("cut") / F.col("total")).alias("spare")))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionByName(part)
    model = model.groupBy("key").agg(*[F.max(c).cast("float").alias(c) for c in ("kept", "total", "spare")])
    model = stored(model, "character-model")
    discard(*counts)
    return model, 1 / (c[4] + 1)  # the last level has one row per character


def _ngram_keys(context: pa.Array, last: pa.Array) -> pa.Array:
    return pa.array(ngram_key(context.to_numpy(), last.to_numpy()))


_ngram_keys.__annotations__ = {"context": pa.Array, "last": pa.Array, "return": pa.Array}


def model_keys(context: np.ndarray, last: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one to four characters, the keys of each n-gram's end and of its context."""
    ends = [context & ((1 << BITS * i) - 1) for i in range(ORDER)]
    return [(ngram_key(c, last) if i == ORDER - 1 else (c << BITS) | last, c) for i, c in enumerate(ends)]


class FoundNgrams:
    """The rows of the model that there are for the :func:`model_keys` of a block of texts."""

    def __init__(self, found: pa.Table, unseen: float):
        keys = found["key"].to_numpy()
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.kept, self.total, self.spare = (np.append(found[c].to_numpy()[order].astype(float), 0) for c in ("kept", "total", "spare"))
        self.unseen = unseen

    def bits(self, context: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minus log2 of the chance of each n-gram's last character."""
        chance = np.full(len(last), self.unseen)
        for own, before in model_keys(context, last):
            i, j = np.searchsorted(self.keys, own), np.searchsorted(self.keys, before)
            n, known = np.where(self.keys[i] == own, self.kept[i], 0), (self.keys[j] == before) & (self.total[j] > 0)
            chance = np.where(known, n / np.maximum(self.total[j], 1) + self.spare[j] * chance, chance)
        return -np.log2(np.maximum(chance, 1e-12))


class TextBlock:
    """Texts whose n-grams are looked up together. They are packed as they come, so that a
    block takes little more memory than its packed texts and its keys."""

    def __init__(self):
        self.size, self.rows, self.keys = 0, [], np.zeros(1, np.int64)
        self.packed = io.BytesIO()
        self.packer = zstandard.ZstdCompressor(9).stream_writer(self.packed, closefd=False)
        self.texts = pa.ipc.new_stream(self.packer, pa.schema({"text": pa.string()}))

    def add(self, part: pa.RecordBatch) -> None:
        """Take in ``row`` and ``text`` of a few texts."""
        context, last, _, _ = distinct_ngrams(part["text"])
        self.keys = np.unique(np.concatenate([self.keys, *(k for pair in model_keys(context, last) for k in pair)]))
        self.rows.append(part["row"].to_numpy())
        self.texts.write_batch(pa.RecordBatch.from_arrays([part["text"].cast(pa.string())], ["text"]))
        self.size += pc.sum(pc.binary_length(part["text"])).as_py() or 0

    def full(self) -> bool:
        return self.size >= BLOCK_BYTES or len(self.keys) >= BLOCK_KEYS

    def lookups(self) -> Iterator[pa.RecordBatch]:
        """The block as rows of LOOKUPS."""
        self.texts.close()
        self.packer.close()
        block, once = uuid.uuid4().int >> 65, {"rows": np.concatenate(self.rows), "keys": self.keys}
        self.packed.seek(0)
        for place, texts in enumerate(iter(lambda: self.packed.read(ROW_BYTES), b"")):
            yield pa.RecordBatch.from_pylist([{"block": block, "place": place, "texts": texts} | once], LOOKUP_SCHEMA)
            once = {}


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of LOOKUPS for batches of ``row`` and ``text``."""
    block = TextBlock()
    for batch in batches:
        for part in chunks(batch, size_limit=PART_BYTES):
            block.add(part)
            if block.full():
                yield from block.lookups()
                block = TextBlock()
    if block.rows:
        yield from block.lookups()
    del block
    release_memory()


def packed_texts(block: pa.Table) -> tuple[pa.Array, Iterator[pa.RecordBatch]]:
    """The ``row`` and the texts, a few at a time, of all rows of LOOKUPS of a block."""
    block = block.sort_by("place")
    packed = io.BytesIO(b"".join(block["texts"].to_pylist()))
    return block["rows"][0].values, pa.ipc.open_stream(zstandard.ZstdDecompressor().stream_reader(packed))


def text_bits(rows: DataFrame, model: DataFrame, unseen: float) -> DataFrame:
    """Per row of ``rows`` (``row`` and ``text``): the text's ``bits`` in total and its
    ``chars``, end included.

    The model grows with the trusted text and is never in one place: each block of texts
    asks for the n-grams it has, every one once."""

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        known, parts, done = FoundNgrams(found, unseen), [], 0
        row, texts = packed_texts(block)
        for part in texts:
            context, last, which, ends = distinct_ngrams(part["text"])
            bits = np.add.reduceat(known.bits(context, last)[which], ends[:-1])
            parts.append(pa.table({"row": row[done : done + len(bits)], "bits": bits, "chars": np.diff(ends)}))
            done += len(bits)
        del known, texts
        release_memory()
        return pa.concat_tables(parts)

    blocks = stored(rows.select("row", "text").mapInArrow(text_blocks, LOOKUPS), "text-blocks", TEXT_BATCH)
    asked = blocks.select(F.col("block").alias("of"), F.explode("keys").alias("key"))
    found = asked.join(model, "key")
    parts = min(blocks.where("place = 0").count(), MOST_PARTS) or 1  # a block each, however many there are
    texts = blocks.drop("keys").repartition(parts, "block")
    scored = texts.groupBy("block").cogroup(found.repartition(parts, "of").groupBy("of")).applyInArrow(score, "row long, bits double, chars long")
    scored = stored(scored, "block-bits")
    discard(blocks)  # as large as the packed texts
    return scored


def excess(bits: Column, chars: Column, usual: Column) -> Column:
    """Bits a character beyond the language's usual ones, scaled by the root of the
    length: chance alone moves short and long clean texts equally far."""
    return (bits / chars - usual) * F.sqrt(chars)


def row_key(id_col: str, text_col: str, lang_col: str) -> Column:
    """A 64-bit hash that tells rows apart unless they agree in id, text and language."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (id_col, text_col, lang_col)])


def judge_rows(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "quality",
    keep_share: float = 0.998,
    min_trusted: int = 100,
) -> DataFrame:
    """``row`` (see :func:`row_key`), ``perplexity`` and ``rejected`` of all different rows."""
    trusted_ids = labels.where(F.col(label_col) > 0).select(F.col(id_col).alias("id")).where("id is not null").distinct()
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col, lang_col).alias("row"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    trusted = rows.join(broadcast_if_small(trusted_ids, 24), "id", "left_semi").where("text <> ''")
    fitted = F.pmod(F.xxhash64("text"), F.lit(3)) > 0  # copies of a text stay together
    scores = stored(text_bits(rows, *train_model(trusted.where(fitted))).groupBy("row").agg(F.first("bits").alias("bits"), F.first("chars").alias("chars")), "text-bits")

    scored = stored(trusted.where(~fitted).select("row", "lang").join(scores, "row").select("lang", "bits", "chars"), "trusted-bits")
    sums = (F.count("*").alias("n"), (F.sum("bits") / F.sum("chars")).alias("usual"))
    usual = scored.groupBy("lang").agg(*sums).where(F.col("n") >= min_trusted).drop("n")
    overall = scored.agg(*sums).first().usual
    limit = F.percentile_approx("excess", keep_share, 10_000).alias("limit")
    placed = scored.join(F.broadcast(usual), "lang")  # one row per language
    limits = placed.withColumn("excess", excess(F.col("bits"), F.col("chars"), F.col("usual"))).groupBy("lang", "usual").agg(limit)
    limits = docs.sparkSession.createDataFrame(limits.collect(), "lang string, usual double, lim double")
    general = scored.select(excess(F.col("bits"), F.col("chars"), F.lit(overall)).alias("excess")).agg(limit).first().limit

    over = excess(F.col("bits"), F.col("chars"), F.coalesce("usual", F.lit(overall)))
    languages = rows.select("row", "lang").distinct()
    return languages.join(scores, "row").join(F.broadcast(limits), "lang", "left").select(
        "row",
        F.pow(F.lit(2.0), F.col("bits") / F.col("chars")).alias("perplexity"),
        F.coalesce((F.col("chars") > 1) & (over > F.coalesce("lim", F.lit(general))), F.lit(False)).alias("rejected"),
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "quality",
    keep_share: float = 0.998,
    min_trusted: int = 100,
) -> DataFrame:
    """Judge every document by a character n-gram model of the trusted ones.

    Two thirds of the trusted texts teach the model. The limits come from the others, which
    it hasn't seen, as it hasn't seen most documents.

    Trusted are the documents whose label is positive. In each language, a document
    is rejected if its perplexity exceeds what ``keep_share`` of those others stay
    below, given their length. Returns ``doc`` (a struct of all columns),
    ``perplexity`` (per character) and ``rejected``, one row per input row.

    Languages with fewer than ``min_trusted`` documents among those others, null included,
    use the limits of all languages together. Without trusted documents nothing is
    rejected. Null and empty texts are never rejected; other operators decide on them.
    """
    verdicts = judge_rows(docs, labels, id_col, text_col, lang_col, label_col, keep_share, min_trusted)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), row_key(id_col, text_col, lang_col).alias("row"))
    return rows.join(verdicts, "row").select("doc", "perplexity", "rejected")


def without_junk(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't rejected, all columns kept."""
    junk = stored(judge_rows(docs, labels).where("rejected").select(F.col("row").alias("_junk_row")), "junk")
    return docs.join(broadcast_if_small(junk, 16), row_key("doc_id", "text", "lang") == F.col("_junk_row"), "left_anti")
