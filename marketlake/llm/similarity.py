"""Exact Jaccard join of documents by their word shingles.

Distances between whole documents are close to 1 for almost all pairs, so regions around
whole documents would not part them. Regions here belong to single shingles instead: every
document lies in the regions of its rarest shingles, as many as a document within the
distance could lack. In each region the document with the fewest rarer shingles is the
pivot. Documents within the distance of the pivot are linked through it; the rest of the
region is then joined with all of it, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import TEXT_BATCH, broadcast_if_small, row_hash, stored, without_rows
from marketlake.llm.components import components
from marketlake.llm.hashing import mix, word_hashes
from marketlake.llm.word_memo import chunks

#: Shingles are counted in this many counters, rare ones sharing them.
COUNTERS = 1 << 20
COUNTERS_PER_ROW = 1 << 14


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. A text of fewer words,
    but not none, has one shingle of them all."""
    words, ends = word_hashes(texts)
    chained = np.zeros(len(words), np.uint64)
    for i in range(size):
        chained[: len(words) - i] = mix(chained[: len(words) - i] + words[i:] * np.uint64(2 * i + 3))
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if end - start >= size:
            yield np.unique(chained[start : end - size + 1])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for word in words[start:end]:
                whole = mix(whole + word)
            yield whole
        else:
            yield words[:0]


def set_id(shingles: np.ndarray) -> int:
    return int((mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)).astype(np.int64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of some bits, whether an odd number of shingles falls on it. Sketches of
    two sets differ in no more bits than the sets differ in shingles. Their size is a
    power of two, about half the set's, so a larger one can be folded onto a smaller."""
    bits = 1 << max(8, len(shingles).bit_length() - 1)
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def describe(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Per document: ``id``, ``row``, number of shingles, ``node``, the same for equal
    sets, and ``sketch``. Also how many documents hold the shingles of each counter."""
    columns = "id long, row long, n long, node long, sketch array<long>, range int, counts binary"
    names = ["id", "row", "n", "node", "sketch", "range", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        empty = pa.nulls(0, pa.binary())
        for batch in batches:
            for part in chunks(batch):
                sets = []
                for shingles in shingle_sets(part["text"], size):
                    np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
                    sets.append((len(shingles), set_id(shingles), sketch(shingles)) if len(shingles) else (0, None, None))
                n, node, sketches = zip(*sets)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["row"], pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(sketches, pa.list_(pa.int64())), pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())],
                    names,
                )
        ranges = [c.tobytes() for c in counts.reshape(-1, COUNTERS_PER_ROW)] if counts.any() else []
        none = pa.nulls(len(ranges), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.nulls(len(ranges), pa.list_(pa.int64())), pa.array(range(len(ranges)), pa.int32()), pa.array(ranges, pa.binary()) if ranges else empty],
            names,
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, counts in zip(batch["range"].to_pylist(), batch["counts"]):
                found = np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
                total[key] = total.get(key, 0) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["range", "counts"]
        )

    both = stored(docs.mapInArrow(run, columns), "shingle-sets", TEXT_BATCH)
    counts = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.int64)
    ranges = both.where("range is not null").select("range", "counts").repartition(COUNTERS // COUNTERS_PER_ROW, "range")
    for row in ranges.mapInArrow(add, "range int, counts binary").collect():  # COUNTERS numbers in all
        counts[row["range"]] += np.frombuffer(row["counts"], np.int64)
    return both.where("range is null").select("id", "row", "n", "node", "sketch"), counts.ravel()


def regions(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """The rarest shingles of each document, by ``place``: one more than a set within
    the distance can lack."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, (1 << 20) - 1).astype(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found, nodes, lengths, sizes = [], [], [], []
                for shingles in shingle_sets(part["text"], size):
                    if not len(shingles):
                        continue
                    rarity = (shared.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(44)) | (shingles >> np.uint64(20))
                    n = len(shingles)
                    some = n + 1 - -(-percent * n // 100)
                    found.append(shingles[np.argsort(rarity, kind="stable")[:some]])
                    nodes.append(set_id(shingles))
                    lengths.append(len(found[-1]))
                    sizes.append(n)
                if found:
                    place = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).astype(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), lengths)), pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(place)],
                        ["shingle", "node", "n", "place"],
                    )

    return docs.mapInArrow(run, "shingle long, node long, n int, place int")


def could_link(percent: int, a: str = "", b: str = "p_") -> Column:
    """Whether what lies behind the common shingle can still make up the overlap."""
    rest = F.least(F.col(f"{a}n") - F.col(f"{a}place"), F.col(f"{b}n") - F.col(f"{b}place"))
    return (100 + percent) * rest.cast("long") >= percent * (F.col(f"{a}n") + F.col(f"{b}n")).cast("long")


def differing_bits(a: str, b: str) -> Column:
    """In how many bits two sketches differ, the larger one folded if it is twice as long;
    0, which rules nothing out, if their sizes lie further apart."""
    xor = lambda x, y: x.bitwiseXOR(y)
    count = lambda x, y: F.aggregate(F.zip_with(x, y, xor), F.lit(0), lambda total, bits: total + F.bit_count(bits))

    def folded(c: str) -> Column:
        half = (F.size(c) / 2).cast("int")
        return F.zip_with(F.slice(c, F.lit(1), half), F.slice(c, half + 1, half), xor)

    return (
        F.when(F.size(a) == F.size(b), count(F.col(a), F.col(b)))
        .when(F.size(a) == 2 * F.size(b), count(folded(a), F.col(b)))
        .when(F.size(b) == 2 * F.size(a), count(F.col(a), folded(b)))
        .otherwise(0)
    )


def not_ruled_out(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) but for those whose sketches prove that too many shingles differ."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("sketch").alias(f"{side}_sketch")), side)
    return pairs.where((100 + percent) * differing_bits("a_sketch", "b_sketch") <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b")


def linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough. Pairs that sketches don't
    rule out are compared whole."""
    pairs = stored(not_ruled_out(pairs, nodes, percent), "likely-pairs")
    compared = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    rows = stored(nodes.join(compared, "node", "left_semi").select("first.row").distinct(), "compared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                sets = [s.astype(np.int64) for s in shingle_sets(part["text"], size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_id(s.astype(np.uint64)) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"]
                )

    sets = docs.join(broadcast_if_small(rows, 24), "row", "left_semi").mapInArrow(run, "node long, shingles array<long>")
    sets = stored(sets.dropDuplicates(["node"]), "compared-sets")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where((100 + percent) * common >= percent * (F.size("left") + F.size("right"))).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` percent.

    A document's set holds its distinct runs of ``shingle_words`` words, split at ASCII
    white space with A-Z lower-cased. Returns per input row ``id``, ``row`` (tells apart
    rows that share an id), ``n_shingles``, ``component_id``, the smallest id that links
    lead to, its own included, and ``first``, true for one (id, row) of each group.

    Null, empty and blank texts have no shingles and are linked with nothing. Equal sets
    are one node of the graph, so exact copies cost no pairs. Null ids never name a group.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row_hash(F.col(text_col)).alias("row"))
    described, counts = describe(docs, shingle_words)
    name = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    nodes = stored(
        described.where("node is not null").groupBy("node").agg(F.min(name).alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch")),
        "nodes",
    )
    members = stored(regions(docs.select("text"), counts, shingle_words, percent), "regions", TEXT_BATCH)
    pivots = stored(
        members.groupBy("shingle")
        .agg(F.min(F.struct("place", "node", "n")).alias("pivot"), (F.min("node") < F.max("node")).alias("shared"))
        .where("shared")
        .select("shingle", F.col("pivot.place").alias("p_place"), F.col("pivot.node").alias("p_node"), F.col("pivot.n").alias("p_n")),
        "pivots",
    )
    members = stored(members.join(pivots, "shingle").select(members["*"], "p_node", "p_n", "p_place").distinct(), "shared-regions")

    def pairs(rows: DataFrame, other: str) -> DataFrame:
        a, b = F.least("node", other), F.greatest("node", other)
        return stored(rows.where(F.col("node") != F.col(other)).select(a.alias("a"), b.alias("b")).distinct(), "pairs")

    links = stored(linked(pairs(members.where(could_link(percent)), "p_node"), docs, nodes, shingle_words, percent), "pivot-links")
    labels = components(links)
    # what the pivots didn't gather meets its whole region
    own = labels.select("node", "label")
    placed = members.select("shingle", "node", "n", "place", "p_node").join(own, "node", "left")
    placed = placed.join(own.select(F.col("node").alias("p_node"), F.col("label").alias("p_label")), "p_node", "left")
    placed = stored(placed.select("shingle", "node", "n", "place", F.coalesce("label", "node").alias("label"), F.coalesce("p_label", "p_node").alias("p_label")), "labelled-regions")
    rest = stored(placed.where("label <> p_label"), "outside-pivots").select("shingle", *[F.col(c).alias(f"p_{c}") for c in ("node", "n", "place")], F.col("label").alias("q_label"))
    crossing = placed.join(rest, "shingle").where((F.col("label") != F.col("q_label")) & could_link(percent))
    more = pairs(crossing, "p_node")
    if not more.isEmpty():
        found = stored(linked(more, docs, nodes, shingle_words, percent), "further-links")
        labels = components(links.union(found))

    grouped = stored(nodes.join(labels, "node", "left").select("node", "first", "label"), "labelled-nodes")
    smallest = grouped.where("label is not null").groupBy("label").agg(F.min("first").alias("smallest"))
    named = stored(grouped.join(stored(smallest, "groups"), "label", "left").select("node", F.coalesce("smallest", "first").alias("head")), "named-nodes")
    return described.join(named, "node", "left").select(
        "id", "row", F.col("n").alias("n_shingles"), F.coalesce("head.id", "id").alias("component_id"),
        F.coalesce(F.col("head") == name, F.lit(True)).alias("first"),
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules: int) -> DataFrame:
    """One document of each group, that of the smallest id, with all its columns.
    Documents without words all stay. Of rows equal in id and text one stays."""
    grouped = stored(near_duplicates(docs, id_col, text_col, **rules), "grouped-documents")
    kept = without_rows(docs, grouped.where("not first"), id_col, text_col)
    firsts = grouped.where("first").select("id", "row")
    return kept if firsts.count() == firsts.distinct().count() else kept.dropDuplicates([id_col, text_col])
