"""Rank documents for text queries by their words, with an exact dual-tree search.

Documents and queries each form a hierarchy. A document node holds, for every word, the
most that the word adds to the score of any document below it; a query node holds how often
any query below it has the word. The product of both bounds the score of all their pairs,
so a pair of nodes is left out if even the weakest of its queries already has enough better
documents.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.llm.word_memo import chunks

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD_BYTES = set(string.ascii_letters.encode() + string.digits.encode()) | set(range(128, 256))
SPACED = bytes(b if b in WORD_BYTES else 32 for b in range(256)).lower()
#: Bytes of query texts searched for together; more are searched for in turn.
QUERY_BYTES = 1 << 20
#: Bytes of text whose documents form one hierarchy, and cut into words at once.
BLOCK_BYTES, PART_BYTES = 8 << 20, 1 << 20
#: Documents and queries in the lowest nodes.
LEAF_DOCS, LEAF_QUERIES = 32, 4
#: How often rows may change sides when a node is halved.
ROUNDS = 5
#: No document scores more than this for one word.
HIGHEST = 50_000 * 1_000_000
#: One in so many blocks is searched first; what it finds bounds the search of the others.
FIRST_BLOCKS = 16

BLOCK = "block long, docs long, words long, ids array<long>, sizes array<int>, ends array<int>, terms array<int>, counts array<int>"


def words(data: bytes) -> Iterator[list[bytes]]:
    """All words of a text, A-Z lower-cased, in parts of bounded size."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PART_BYTES) if len(data) - start > PART_BYTES else -1
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass
class Vectors:
    """Sparse rows: row i has ``values`` of ``terms`` from ``starts[i]`` on."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(starts, self.terms[at], self.values[at])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(self.values * vector[self.terms])])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def spread(vectors: Vectors, place: np.ndarray, width: int, number: type) -> np.ndarray:
    """The rows as a matrix with ``place[term]`` for a column; terms without one are left out."""
    matrix = np.zeros((len(vectors), width), number)
    columns = place[vectors.terms]
    there = columns >= 0
    matrix[np.repeat(np.arange(len(vectors)), np.diff(vectors.starts))[there], columns[there]] = vectors.values[there]
    return matrix


@dataclass
class Node:
    """Rows ``start`` to ``end`` of a hierarchy and the maxima of their coordinates."""

    start: int
    end: int
    terms: np.ndarray
    maxima: np.ndarray
    children: list[Node] = field(default_factory=list)


def grow(vectors: Vectors, leaf_size: int, width: int) -> tuple[Node, np.ndarray]:
    """Halve the rows, like ones together, until nodes are small.
    Returns the top node and the order in which it holds the rows."""
    order = np.arange(len(vectors))

    def split(start: int, end: int, own: Vectors) -> Node:
        if end - start <= leaf_size:
            by_term = np.argsort(own.terms, kind="stable")
            terms, values = own.terms[by_term], own.values[by_term]
            first = np.flatnonzero(np.diff(terms, prepend=-1))
            return Node(start, end, terms[first], np.maximum.reduceat(values, first) if len(first) else values)
        sizes = np.maximum(own.dot(np.ones(width, np.int64)), 1)
        row = np.repeat(np.arange(len(own)), np.diff(own.starts))
        share = own.values / sizes[row]
        side = (np.arange(len(own)) == sizes.argmax()).astype(float)
        for _ in range(ROUNDS):  # rows go to the half that they are more like
            ray = np.bincount(own.terms, share * side[row], width)
            near = np.argsort(-np.bincount(row, share * ray[own.terms], len(own)), kind="stable")
            side[near] = np.where(np.arange(len(own)) < len(own) // 2, 1.0, -1.0)
        order[start:end] = order[start:end][near]
        own, half = own.take(near), (end - start) // 2
        cut = own.starts[half]
        left = split(start, start + half, Vectors(own.starts[: half + 1], own.terms[:cut], own.values[:cut]))
        right = split(start + half, end, Vectors(own.starts[half:] - cut, own.terms[cut:], own.values[cut:]))
        highest = np.zeros(width, np.int64)
        highest[left.terms] = left.maxima
        highest[right.terms] = np.maximum(highest[right.terms], right.maxima)
        terms = np.union1d(left.terms, right.terms)
        return Node(start, end, terms, highest[terms], [left, right])

    return split(0, len(vectors), vectors), order


class Search:
    """The ``k`` best documents of each query among those added so far.

    ``least`` holds a score for each query that enough documents elsewhere reach."""

    def __init__(self, queries: Vectors, width: int, k: int, least: np.ndarray):
        self.width, self.k = width, k
        self.top, self.order = grow(queries, LEAF_QUERIES, width)
        self.queries = queries.take(self.order)
        self.weakest = np.maximum(least[self.order], 1)
        self.best: list[list[tuple[int, int, int]]] = [[] for _ in range(len(queries))]
        self.pairs = 0  # of queries and documents compared
        longest = queries.dot(np.ones(width, np.int64)).max()
        # floating-point numbers multiply faster, and are exact as long as no score can be larger
        self.number = np.float64 if longest * HIGHEST < 2**53 else np.int64

    def add(self, ids: list[int | None], docs: Vectors) -> None:
        top, order = grow(docs, LEAF_DOCS, self.width)
        docs = docs.take(order)
        place = np.full(self.width, -1)

        waiting = []  # document nodes, each with the query nodes that may gain from it

        def offer(doc: Node, queries: list[Node]) -> None:
            """Put the node in the queue if any query may gain from it."""
            reach = np.zeros(self.width, np.int64)
            reach[doc.terms] = doc.maxima
            hopeful, left = [], list(queries)
            while left:
                node = left.pop()
                bound = int((node.maxima * reach[node.terms]).sum())
                if bound < self.weakest[node.start : node.end].min():
                    continue
                if node.children and (not doc.children or node.end - node.start > doc.end - doc.start):
                    left += node.children
                else:
                    hopeful.append((bound, node))
            if hopeful:
                heapq.heappush(waiting, (-max(bound for bound, _ in hopeful), doc.start - doc.end, doc.start, doc, hopeful))

        def compare(rows: np.ndarray, doc: Node) -> None:
            """Score some queries for all documents of a lowest node."""
            place[doc.terms] = np.arange(len(doc.terms))
            mine, own = self.queries.take(rows), docs.take(np.arange(doc.start, doc.end))
            scores = spread(mine, place, len(doc.terms), self.number) @ spread(own, place, len(doc.terms), self.number).T
            place[doc.terms] = -1
            self.pairs += scores.size
            better = scores >= self.weakest[rows, None]
            for i, j in zip(*(x.tolist() for x in np.nonzero(better))):
                row, doc_id, best = rows[i], ids[order[doc.start + j]], self.best[rows[i]]
                # of equal scores the smaller id is better, and none is the smallest
                entry = (int(scores[i, j]), doc_id is None, -(doc_id or 0))
                (heapq.heappush if len(best) < self.k else heapq.heappushpop)(best, entry)
                if len(best) == self.k:
                    self.weakest[row] = max(self.weakest[row], best[0][0])

        offer(top, [self.top])
        while waiting:  # the most promising documents come first
            *_, doc, hopeful = heapq.heappop(waiting)
            queries = [node for bound, node in hopeful if bound >= self.weakest[node.start : node.end].min()]
            for child in doc.children:
                offer(child, queries)
            if queries and not doc.children:
                compare(np.concatenate([np.arange(node.start, node.end) for node in queries]), doc)

    def found(self) -> pa.RecordBatch:
        rows = [(self.order[i], None if none else -doc_id, score) for i, best in enumerate(self.best) for score, none, doc_id in best]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "id", "score"])


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Blocks of documents with how often each has each word of the queries. ``docs`` and
    ``words`` are totals over all documents with words; the others aren't listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for part in chunks(batch, size_limit=BLOCK_BYTES):
                ids, sizes, ends, terms, counts = [], [], [0], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
                n_docs = n_words = 0
                for doc_id, text in zip(part["id"].to_pylist(), part["text"].to_pylist()):
                    known, size = [], 0
                    for some in words((text or b"").translate(SPACED)):
                        size += len(some)
                        known.append(np.fromiter(map(vocabulary.get, some, repeat(-1)), np.int32, len(some)))
                    n_docs, n_words = n_docs + (size > 0), n_words + size
                    own, n = np.unique(np.concatenate(known), return_counts=True) if known else (np.empty(0, np.int32),) * 2
                    own, n = own[own >= 0], n[own >= 0]
                    if len(own):
                        ids.append(doc_id)
                        sizes.append(size)
                        terms.append(own)
                        counts.append(n.astype(np.int32))
                        ends.append(ends[-1] + len(own))
                row = {"block": number, "docs": n_docs, "words": n_words, "ids": ids, "sizes": sizes, "ends": ends, "terms": np.concatenate(terms), "counts": np.concatenate(counts)}
                number += 1
                yield pa.RecordBatch.from_pylist([row], schema)

    numbers = pa.list_(pa.int32())
    schema = pa.schema({
        "block": pa.int64(), "docs": pa.int64(), "words": pa.int64(), "ids": pa.list_(pa.int64()), "sizes": numbers, "ends": numbers, "terms": numbers, "counts": numbers,
    })
    return docs.mapInArrow(run, BLOCK)


def count_holders(blocks: DataFrame, width: int) -> np.ndarray:
    """In how many documents each word of the queries occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=width)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    found = blocks.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(width, np.int64)  # of the words in QUERY_BYTES of text
    holders[found["term"].to_numpy()] = found["n"].to_numpy()
    return holders


def search_blocks(blocks: DataFrame, queries: Vectors, weights: np.ndarray, n_docs: int, n_words: int, k: int, least: np.ndarray) -> DataFrame:
    """The best documents of each query in every part of the blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, len(weights), k, least)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, sizes, ends, terms, counts = (batch[name][i].values for name in ("ids", "sizes", "ends", "terms", "counts"))
                ends, terms, counts = ends.to_numpy().astype(np.int64), terms.to_numpy(), counts.to_numpy().astype(np.int64)
                length = 75 + 25 * sizes.to_numpy().astype(np.int64) * n_docs // n_words
                share = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, np.diff(ends)))
                search.add(ids.to_pylist(), Vectors(ends, terms, weights[terms] * share))
        yield search.found()

    filled = blocks.where(F.size("ids") > 0).select("ids", "sizes", "ends", "terms", "counts")
    return filled.mapInArrow(run, "query long, id long, score long")


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_queries(docs: DataFrame, texts: list[bytes], k: int) -> DataFrame:
    """The ``k`` best of all ``docs`` (``id`` and ``text``) for each of the texts."""
    split = [[word for some in words(text.translate(SPACED)) for word in some] for text in texts]
    vocabulary = {word: i for i, word in enumerate(sorted({word for own in split for word in own}))}
    counted = [np.unique(np.array([vocabulary[word] for word in own], np.int64), return_counts=True) for own in split]
    starts = np.concatenate([[0], np.cumsum([len(terms) for terms, _ in counted])]).astype(np.int64)
    queries = Vectors(starts, *(np.concatenate([own[i] for own in counted]) for i in (0, 1)))

    blocks = stored(count_terms(docs, vocabulary), "term-blocks")
    n_docs, n_words = blocks.agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    holders = count_holders(blocks, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    # what some documents score bounds the search among the others
    is_first = F.pmod(F.xxhash64("block", "words"), F.lit(FIRST_BLOCKS)) == 0
    least = np.zeros(len(texts), np.int64)
    first = stored(best_of(search_blocks(blocks.where(is_first), queries, weights, n_docs, n_words, k, least), k), "first-ranks")
    for row in first.where(F.col("rank") == k).collect():  # one row per query
        least[row["query"]] = row.score
    others = search_blocks(blocks.where(~is_first), queries, weights, n_docs, n_words, k, least)
    return best_of(first.select("query", "id", "score").unionByName(others), k)


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that fit each query best: ``query``, ``rank`` from 1, ``id`` and
    ``score``, a whole number.

    A document scores for every word of the query, repeated ones too: more for words that
    few documents have and for those it often repeats, less if it is long. Documents
    without any such word aren't returned. Of equal scores the smaller id comes first, and
    a null id before all.

    Every row is a document, so repeated rows can take several ranks. Queries that agree in
    id and text are one; those with a null text or without words find nothing. Texts of any
    length are read whole. Queries are searched for in groups of bounded size.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_col).alias("query_id"), F.col(query_text_col).cast("binary").alias("text")).where("text is not null").distinct()
    groups = 1 + int((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    ids = asked.select("query_id").schema.add("query", "long")
    result = []
    for group in range(groups):
        own = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(groups)) == group).collect()  # about QUERY_BYTES
        if not own:
            continue
        names = spark.createDataFrame([(row.query_id, i) for i, row in enumerate(own)], ids)
        found = search_queries(texts, [bytes(row.text) for row in own], k).join(F.broadcast(names), "query")
        result.append(stored(found.select(F.col("query_id").alias("query"), "rank", "id", "score"), "ranks"))
    if not result:
        return spark.createDataFrame([], "query long, rank int, id long, score long")
    ranked = result[0]
    for other in result[1:]:
        ranked = ranked.unionByName(other)
    return ranked
