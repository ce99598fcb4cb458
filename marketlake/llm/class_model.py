"""Score text with a class-based bigram language model (Brown clustering).

Every word belongs to a class. The model multiplies the chance that a class follows the
one before with the chance of the word within its class. Classes come from exchange
clustering: words move between classes as long as that raises the likelihood of the
training text. To start with, frequent words are clustered one by one and rarer ones in units
that share their last letters. Then every training word moves to the class that fits its own
neighbours best, all at once in each round. Only words unseen in training keep the class of
their last letters.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import discard, stored
from marketlake.llm.hashing import mix, word_and_suffix_hashes
from marketlake.llm.word_memo import chunks

FREQUENT_WORDS = 767
SUFFIX_BYTES = 4
SUFFIX_UNITS = 256
UNITS = 1 + FREQUENT_WORDS + SUFFIX_UNITS
CLASSES = 24
#: All words move at most so often, and only while that raises the likelihood by this share.
ROUNDS = 2
LEAST_GAIN = 1e-3
#: The token that ends every text.
END = mix(np.array([0], np.uint64) + np.uint64(0xE0D))[0]
#: Bytes of text whose words share one list of distinct words.
BLOCK_BYTES = 12 << 20

BLOCK = "block long, ids array<long>, held_out array<boolean>, ends array<int>, tokens binary, words array<long>, suffixes array<int>, counts array<int>"


def places(order: np.ndarray) -> np.ndarray:
    """Where each item stands once all are put in this order."""
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place


def tokenize(docs: DataFrame) -> DataFrame:
    """Blocks of documents as numbers: each token's place in the block's list of distinct
    words, and how often each word occurs in the block's training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size_limit=BLOCK_BYTES):
                words, suffixes, ends = word_and_suffix_hashes(part["text"], SUFFIX_BYTES)
                words, suffixes = np.insert(words, ends[1:], END), np.insert(suffixes, ends[1:], END)
                ends = ends[1:] + np.arange(1, len(ends))
                coded = pa.array(words).dictionary_encode()
                distinct, tokens = coded.dictionary.to_numpy(), coded.indices.to_numpy()
                training = ~np.repeat(part["held_out"].to_numpy(zero_copy_only=False), np.diff(ends, prepend=0))
                order = np.argsort(-np.bincount(tokens), kind="stable")  # frequent words get small numbers, which pack well
                distinct, tokens = distinct[order], places(order)[tokens]
                counts, endings = np.bincount(tokens[training], minlength=len(distinct)), np.empty(len(distinct), np.uint64)
                endings[tokens] = suffixes
                row = {
                    "block": uuid.uuid4().int >> 65, "ids": part["id"].to_pylist(), "held_out": part["held_out"].to_pylist(), "ends": ends,
                    "tokens": zstandard.compress(tokens.astype(np.uint32).tobytes(), 1), "words": distinct.astype(np.int64),
                    "suffixes": (endings % np.uint64(SUFFIX_UNITS)).astype(np.int32), "counts": counts.astype(np.int32),
                }
                yield pa.RecordBatch.from_pylist([row], schema)

    wide = pa.list_(pa.int64())
    schema = pa.schema({
        "block": pa.int64(), "ids": wide, "held_out": pa.list_(pa.bool_()), "ends": pa.list_(pa.int32()), "tokens": pa.binary(),
        "words": wide, "suffixes": pa.list_(pa.int32()), "counts": pa.list_(pa.int32()),
    })
    return docs.mapInArrow(run, BLOCK)


def word_units(words: np.ndarray, suffixes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Unit of each word: 0 for the end, then the frequent words, then shared suffixes.
    ``frequent`` is sorted."""
    at = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
    known = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
    units = np.where(known, 1 + at, 1 + FREQUENT_WORDS + suffixes)
    return np.where(words == END.astype(np.int64), 0, units)


def unpack(tokens: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(tokens), np.uint32)


def rows_of(table: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """Each row by column name, with lists as arrays."""
    for i in range(table.num_rows):
        row = {name: table[name][i] for name in table.schema.names}
        yield {k: v.values.to_numpy(zero_copy_only=False) if isinstance(v, pa.ListScalar) else v.as_py() for k, v in row.items()}


def unit_sequences(tokens: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit before each token, and the token's own; texts start after an end."""
    own = units[tokens]
    before = np.concatenate([[0], own[:-1]])
    return before, own


def count_unit_pairs(blocks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one in all training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for row in rows_of(batch):
                before, own = unit_sequences(unpack(row["tokens"]), word_units(row["words"], row["suffixes"], frequent))
                training = ~np.repeat(row["held_out"], np.diff(row["ends"], prepend=0))
                total += np.bincount((before * UNITS + own)[training], minlength=UNITS * UNITS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["pair", "n"])

    pairs = blocks.select("held_out", "ends", "tokens", "words", "suffixes").mapInArrow(run, "pair int, n long")
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most UNITS ** 2 rows
    counts = np.zeros(UNITS * UNITS)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(UNITS, UNITS)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """Assign units to classes so that the class bigrams are as likely as possible.

    The end is a class of its own. All others start spread by frequency and move, one at a
    time, to the class that raises the likelihood most, until none moves."""
    f = lambda x: x * np.log(np.maximum(x, 1))
    n = len(pairs)
    order = 1 + np.argsort(-pairs.sum(axis=1)[1:], kind="stable")
    own = np.zeros(n, int)
    own[order] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # counts of each unit by neighbouring class
    joint = member.T @ after
    for _ in range(rounds):
        moved = 0
        for u in order:
            right, left, self_pair, old = after[u].copy(), before[u].copy(), pairs[u, u], own[u]
            if not right.any() and not left.any():
                continue
            right[old] -= self_pair
            left[old] -= self_pair
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= self_pair
            rows, columns = joint.sum(axis=1), joint.sum(axis=0)
            gain = (f(joint + right[None, :]) - f(joint)).sum(axis=1) + (f(joint + left[:, None]) - f(joint)).sum(axis=0)
            inner = np.diag(joint)
            gain += f(inner + right + left + self_pair) - f(inner + right) - f(inner + left) + f(inner)
            out, into = right.sum() + self_pair, left.sum() + self_pair
            gain -= f(rows + out) - f(rows) + f(columns + into) - f(columns)
            gain[0] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += self_pair
            if new != old:
                moved += 1
                own[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if not moved:
            break
    return own


#: Words whose neighbours are summed together: so many of all blocks' words.
PART_WORDS = 150_000
NEIGHBOURS = "part int, block long, words binary, own binary, sizes binary, keys binary, counts binary"
CLASSED = "part int, block long, seen binary, old binary, new binary"


def cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of the values between one cut and the next."""
    buffers = [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all rows that :func:`cut` made."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def neighbour_counts(row: dict, classes: np.ndarray, parts: int) -> pa.RecordBatch:
    """How often each class stands before and after each training word of a block.

    A row holds the block's words from one part of all hashes, in ascending order. Only
    classes that occur are counted: ``sizes`` of them for each word, with their ``keys``."""
    order = np.argsort(row["words"])
    words, tokens = row["words"][order], places(order)[unpack(row["tokens"])]
    before, own = unit_sequences(tokens, classes[order])
    training = ~np.repeat(row["held_out"], np.diff(row["ends"], prepend=0))
    followed = training.copy()
    followed[row["ends"] - 1] = False
    cells = tokens * 2 * CLASSES
    cells = np.concatenate([(cells + before)[training], (cells[:-1] + CLASSES + own[1:])[followed[:-1]]])
    counts = np.bincount(cells, minlength=len(words) * 2 * CLASSES)
    seen = np.flatnonzero(counts)
    sizes = np.bincount(seen // (2 * CLASSES), minlength=len(words))
    limits = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts if parts > 1 else 0) + np.uint64(1 << 63)
    cuts = np.concatenate([[0], np.searchsorted(words, limits.view(np.int64)), [len(words)]])
    inner = np.concatenate([[0], np.cumsum(sizes)])[cuts]
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(parts, dtype=np.int32)), pa.array(np.full(parts, row["block"])), cut(words, cuts), cut(classes[order].astype(np.uint8), cuts),
        cut(sizes.astype(np.uint8), cuts), cut((seen % (2 * CLASSES)).astype(np.uint8), inner), cut(counts[seen].astype(np.int32), inner),
    ], ["part", "block", "words", "own", "sizes", "keys", "counts"])


def log_likelihood(joint: np.ndarray) -> float:
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return f(joint) - f(joint.sum(axis=0)) - f(joint.sum(axis=1))


def best_classes(counts: np.ndarray, own: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class in which each word raises the likelihood most, while all others stay.
    ``counts`` holds each word's neighbours: the classes before it, then those after."""
    f = lambda x: x * np.log(np.maximum(x, 1))
    gain, stay = np.zeros((len(counts), CLASSES)), np.zeros(len(counts))
    for side, table in ((counts[:, :CLASSES], joint.T), (counts[:, CLASSES:], joint)):
        word, key = np.nonzero(side)  # other neighbours change nothing
        n, here = side[word, key], table[own[word], key]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        if len(first):
            gain[word[first]] += np.add.reduceat(f(table.T[key] + n[:, None]) - f(table.T)[key], first, axis=0)
        stay += np.bincount(word, f(here) - f(np.maximum(here - n, 0)), len(counts))
        total, size = table.sum(axis=1), side.sum(axis=1)
        gain -= f(total + size[:, None]) - f(total)
        stay -= f(total[own]) - f(np.maximum(total[own] - size, 0))
    rows = np.arange(len(own))
    gain[rows, own] = stay  # its own class already counts the word
    gain[:, 0] = -np.inf
    best = gain.argmax(axis=1)
    return np.where((own > 0) & (gain[rows, best] > stay + 1e-9), best, own)


def move_words(neighbours: DataFrame, joint: np.ndarray) -> DataFrame:
    """For each block's words, in the order given: how often they occur in all training
    documents, their class and their best class."""

    def run(part: pa.Table) -> pa.Table:
        words, own, sizes = joined(part["words"], np.int64), joined(part["own"], np.uint8), joined(part["sizes"], np.uint8)
        distinct, word = np.unique(words, return_inverse=True)
        cells = np.repeat(word, sizes) * 2 * CLASSES + joined(part["keys"], np.uint8)
        counts = np.bincount(cells, joined(part["counts"], np.int32), len(distinct) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
        old = np.zeros(len(distinct), np.int64)
        old[word] = own
        steps = range(0, len(distinct), 5000)
        new = np.concatenate([best_classes(counts[i : i + 5000], old[i : i + 5000], joint) for i in steps] or [old])
        seen = counts[:, :CLASSES].sum(axis=1).astype(np.int64)
        cuts = np.concatenate([[0], np.cumsum([len(x) // 8 for x in part["words"].to_pylist()])]).astype(np.int64)
        return pa.table({
            "part": part["part"], "block": part["block"], "seen": cut(seen[word], cuts), "old": cut(own, cuts), "new": cut(new[word].astype(np.uint8), cuts),
        })

    return neighbours.groupBy("part").applyInArrow(run, CLASSED)


@dataclass(frozen=True)
class Vocabulary:
    """Training tokens, distinct words among them, the most frequent ones, and into how many
    parts all words are dealt."""

    tokens: int
    distinct: int
    frequent: np.ndarray
    parts: int


TEXTS = "ids array<long>, held_out array<boolean>, ends array<int>, classes binary, known array<long>, base array<double>, logs array<double>"


def class_texts(blocks: DataFrame, found: DataFrame, column: str, vocabulary: Vocabulary, again: bool) -> DataFrame:
    """Blocks of documents as classes, taken from a column that :func:`move_words` returned.

    A token unseen in training has its class plus ``CLASSES``. Per document: tokens seen in
    training, log10 probability under single-word frequencies, and the sum of log10 of its
    words' counts. ``sums`` has how often classes follow each other in training documents, then
    how many words of each class occur once there. ``neighbours`` serves to move words ``again``."""

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        tables = []
        found = found.sort_by("part")
        for row in rows_of(block):  # a single one
            place = places(np.argsort(row["words"]))
            seen, classes = joined(found["seen"], np.int64)[place], joined(found[column], np.uint8)[place].astype(np.int64)
            tokens, ends = unpack(row["tokens"]), row["ends"]
            before, own = unit_sequences(tokens, classes)
            training = ~np.repeat(row["held_out"], np.diff(ends, prepend=0))
            once = (seen == 1) & (row["counts"] == 1) & (row["words"] != END.astype(np.int64))
            sums = [np.bincount((before * CLASSES + own)[training], minlength=CLASSES**2), np.bincount(classes[once], minlength=CLASSES)]
            base = np.log10((seen + 0.1) / (vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)))
            add = lambda x: np.add.reduceat(x[tokens], np.concatenate([[0], ends[:-1]]))
            values = [
                row["ids"], row["held_out"], ends, zstandard.compress((classes + CLASSES * (seen == 0)).astype(np.uint8)[tokens].tobytes(), 1),
                add((seen > 0).astype(np.int64)), add(base), add(np.log10(np.maximum(seen, 1))), np.concatenate(sums),
                neighbour_counts(row, classes, vocabulary.parts).to_pylist() if again else [],
            ]
            tables.append(pa.table([pa.array([value], field.type) for value, field in zip(values, schema)], schema))
        return pa.concat_tables(tables) if tables else schema.empty_table()

    many = lambda kind: pa.list_(kind)
    pieces = pa.struct([("part", pa.int32()), ("block", pa.int64()), *[(x, pa.binary()) for x in ("words", "own", "sizes", "keys", "counts")]])
    schema = pa.schema({
        "ids": many(pa.int64()), "held_out": many(pa.bool_()), "ends": many(pa.int32()), "classes": pa.binary(), "known": many(pa.int64()),
        "base": many(pa.float64()), "logs": many(pa.float64()), "sums": many(pa.int64()), "neighbours": many(pieces),
    })
    texts = blocks.select("block", "ids", "held_out", "ends", "tokens", "words", "counts")
    found = found.select("block", "part", "seen", column)
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        run, f"{TEXTS}, sums array<long>, neighbours array<struct<{NEIGHBOURS.replace(' ', ':').replace(',:', ', ')}>>"
    )


def class_sums(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often classes follow each other, and how many words of each class occur once."""
    sums = np.zeros(CLASSES**2 + CLASSES)
    for row in texts.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():  # one row per pair
        sums[row["at"]] = row["n"]
    return sums[: CLASSES**2].reshape(CLASSES, CLASSES), sums[CLASSES**2 :]


def exchange_words(blocks: DataFrame, vocabulary: Vocabulary, start: np.ndarray, joint: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Move all training words between classes, from the classes ``start`` of their units.
    Returns the texts as classes and their :func:`class_sums`."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in rows_of(batch):
                units = word_units(row["words"], row["suffixes"], vocabulary.frequent)
                yield neighbour_counts(row, start[units], vocabulary.parts)

    neighbours = blocks.select("block", "held_out", "ends", "tokens", "words", "suffixes").mapInArrow(first, NEIGHBOURS)
    best, once = None, np.zeros(CLASSES)
    for left in reversed(range(ROUNDS)):
        found = stored(move_words(neighbours, joint), "word-classes")
        moved = stored(class_texts(blocks, found, "new", vocabulary, again=left > 0), "classed-texts")
        new, new_once = class_sums(moved)
        gain = log_likelihood(new) - log_likelihood(joint)
        if gain <= 0:
            discard(moved)
            if best is None:
                best = stored(class_texts(blocks, found, "old", vocabulary, again=False), "classed-texts")
                joint, once = class_sums(best)
        else:
            if best is not None:
                discard(best)
            best, joint, once = moved, new, new_once
        discard(found)
        if gain <= LEAST_GAIN * abs(log_likelihood(joint)):
            break
        neighbours = best.select(F.explode("neighbours").alias("n")).select("n.*")
    return best, joint, once


@dataclass(frozen=True)
class ClassModel:
    """Log10 probabilities. A word seen n times in training, in class c, has the chance
    n * word[c]; unseen words of class c together have the chance unseen[c]."""

    frequent: np.ndarray
    unit_class: np.ndarray
    follows: np.ndarray
    word: np.ndarray
    unseen: np.ndarray


def fit_classes(pairs: np.ndarray, frequent: np.ndarray, once: np.ndarray, own: np.ndarray | None = None) -> ClassModel:
    """``once`` holds how many training words of each unit occur a single time: as often as
    those came up, new words are expected. ``own`` is each unit's class, if known."""
    own = exchange_classes(pairs) if own is None else own
    member = np.eye(CLASSES)[own]
    joint = member.T @ pairs @ member
    total = joint.sum(axis=0)
    overall = (total + 1) / (total + 1).sum()
    follows = (joint + CLASSES * overall[None, :]) / (joint.sum(axis=1, keepdims=True) + CLASSES)
    unseen = np.clip((member.T @ once + 0.5) / (total + 1), 1e-9, 0.5)
    return ClassModel(frequent, own, np.log10(follows), np.log10((1 - unseen) / np.maximum(total, 1)), np.log10(unseen))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a class bigram model learned from the
    documents that are not ``held_out``.

    Words are what stands between ASCII white space, with A-Z lower-cased; an end token
    closes each text. Returns per input row ``id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens`` (all training tokens), ``base_score`` (the
    text under single-word frequencies, each raised by 0.1) and ``score``.

    Null and empty texts are an end alone. Rows for which ``held_out`` is null are held
    out. Without training text all words are unseen. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    blocks = stored(tokenize(rows), "token-blocks")

    listed = blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = stored(listed.where("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("word") != int(END.astype(np.int64))).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    frequent = np.sort(np.array([r.word for r in top], np.int64))
    size = blocks.agg(F.coalesce(F.sum(F.size("counts")), F.lit(0))).first()[0]
    pairs = count_unit_pairs(blocks, frequent)
    start = exchange_classes(pairs)
    member = np.eye(CLASSES)[start]
    texts, joint, once = exchange_words(blocks, Vocabulary(tokens, distinct, frequent, 1 + size // PART_WORDS), start, member.T @ pairs @ member)
    discard(counts, blocks)
    shared = spark.sparkContext.broadcast(fit_classes(joint, frequent, once, np.arange(CLASSES)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        word = np.concatenate([model.word, model.unseen])
        for batch in batches:
            for row in rows_of(batch):
                classes, starts = np.frombuffer(zstandard.decompress(row["classes"]), np.uint8), np.concatenate([[0], row["ends"][:-1]])
                before, own = unit_sequences(classes, np.arange(2 * CLASSES) % CLASSES)
                scores = row["logs"] + np.add.reduceat(model.follows[before, own] + word[classes], starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"]), pa.array(row["held_out"]), pa.array((row["ends"] - starts).astype(np.int64)), pa.array(row["known"]),
                    pa.array(row["base"]), pa.array(scores),
                ], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = texts.select("ids", "held_out", "ends", "classes", "known", "base", "logs").mapInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(tokens).cast("long"))
