"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows become leaves; within each group, every two neighbouring nodes are hashed into their
parent until one is left, the group's subroot. The subroots are joined into the root in the
same way.

Digests travel by time-forward processing. Nodes are labelled so that parents come after
their children; each node is visited in that order and sends its digest to its parent
through a priority queue ordered by label. A sweep in reverse order then sends every child
the siblings that its proof needs. The queue reaches beyond memory through stored tables:
a block of neighbouring leaves is worked through in one task, and what leaves it is a row
that Spark sorts to the block of the next level.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import broadcast_if_small, stored

#: Levels of the tree that one task works through, over 2 ** LEVELS leaves at most.
LEVELS = 12
BLOCK = "tree string, size long, at long, digest string, id array<long>, leaf array<string>, note array<string>"
WAY = "tree string, at long, id long, leaf string, note string, sides string, proof string, top string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each ``-`` if null, else its length in bytes, a colon and
    the value itself, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, each row's place within its ``tree`` by ``order``, and ``size``, the
    number of rows there.

    Spark sorts all rows into ranges; only the length of each tree's run in each range is
    added up, so that no task ever sees a whole tree."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "ranged-leaves")
    runs = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("range")
    shifts = runs.select(
        "tree", "range", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size")
    )
    shifts = stored(shifts, "leaf-places")
    joined = placed.join(broadcast_if_small(shifts, 40), ["tree", "range"])
    return joined.withColumn("at", F.col("place") + F.col("shift")).drop("range", "place", "shift")


def sweep_up(leaves: list[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Hash the leaves ``levels`` levels up. Returns the last digest and what every inner
    node received, in the order of their labels (level and place)."""
    queue = [((1, i // 2), i, digest) for i, digest in enumerate(leaves)]
    visited, digest = [], leaves[0]
    while levels and queue:
        label = queue[0][0]
        received = []
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        level, place = label
        visited.append((level, place, received))
        digest = sha("".join(received))
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // 2), place, digest))
    return digest, visited


def sweep_down(visited: list[tuple[int, int, list[str]]], sides: str, proof: str) -> list[tuple[str, str]]:
    """Send every child its siblings' digests, from the top down; the top itself got
    ``sides`` and ``proof``. Returns what reaches the leaves, in their order."""
    queue = [(0, 0, sides, proof)]
    for level, place, received in reversed(visited):
        _, _, sides, proof = heapq.heappop(queue)
        for i, digest in enumerate(received):
            side, sibling = ("lr"[i], received[1 - i]) if len(received) == 2 else ("-", "")
            heapq.heappush(queue, (1 - level, -2 * place - i, side + sides, sibling + proof))
    return [(sides, proof) for _, _, sides, proof in sorted(queue, reverse=True)]


def levels_within(size: int, most: int) -> int:
    """Levels from ``size`` nodes to a single one, but no more than ``most``."""
    return min(most, (size - 1).bit_length())


def climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Blocks of neighbouring nodes, each with the digest that goes on to the next block."""

    def run(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("at")
        size = nodes["size"][0].as_py()
        digest, _ = sweep_up(nodes["leaf"].to_pylist(), levels_within(size, levels))
        row = {name: [nodes[name][0].as_py()] for name in ("tree", "size")} | {"at": [nodes["at"][0].as_py() >> levels], "digest": [digest]}
        lists = {name: pa.ListArray.from_arrays([0, len(nodes)], nodes[name].combine_chunks()) for name in ("id", "leaf", "note")}
        return pa.table(row | lists)

    block = F.shiftright("at", levels).alias("block")
    blocks = nodes.select("tree", "at", "size", "id", "leaf", "note", block).groupBy("tree", "block").applyInArrow(run, BLOCK)
    return stored(blocks, "digest-blocks")


def descend(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The way from every node of the blocks to the root; ``above`` holds the blocks' own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {name: batch[name][i] for name in batch.schema.names}
                ids, leaves, notes = (block[name].values for name in ("id", "leaf", "note"))
                tree, at, size, top, sides, proof = (block[name].as_py() for name in ("tree", "at", "size", "top", "sides", "proof"))
                _, visited = sweep_up(leaves.to_pylist(), levels_within(size, levels))
                ways = sweep_down(visited, sides, proof)
                n = len(ways)
                places = pa.array(range(at << levels, (at << levels) + n), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(tree), n), places, ids, leaves, notes, *map(pa.array, zip(*ways)), pa.repeat(pa.scalar(top), n)],
                    ["tree", "at", "id", "leaf", "note", "sides", "proof", "top"],
                )

    joined = blocks.drop("digest").join(broadcast_if_small(above, 3000), ["tree", "at"])
    return joined.mapInArrow(run, WAY)


def ways_up(blocks: DataFrame, levels: int) -> DataFrame:
    """Per block: ``top``, the digest its tree ends in, and the proof up to there."""
    if blocks.where("at > 0").isEmpty():
        return blocks.select("tree", "at", F.lit("").alias("sides"), F.lit("").alias("proof"), F.col("digest").alias("top"))
    size = F.shiftright(F.col("size") + (1 << levels) - 1, levels)
    none = F.lit(None)
    above = climb(blocks.select("tree", "at", size.alias("size"), none.cast("long").alias("id"), F.col("digest").alias("leaf"), none.cast("string").alias("note")), levels)
    return stored(descend(above, ways_up(above, levels), levels).select("tree", "at", "sides", "proof", "top"), "digest-ways")


def prove_rows(rows: DataFrame, leaf: Column, group: Column, id_col: str = "doc_id", note: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """A proof for every row that it is part of the whole table.

    ``leaf`` is the row's digest, for example by :func:`row_digest`. Rows form one tree for
    each value of ``group``, a text, in ascending order of their integer id, nulls first;
    the groups' subroots form the root in the same order. Returns per row ``id``, ``leaf``,
    ``subroot``, ``root``, ``proof`` and ``sides`` (see :func:`fold_proof`) and ``note``, a
    text carried along.

    Every row is a leaf, repeated ones too; rows that share an id are ordered by digest. A
    null group has a tree of its own. A table of one row is its own root, and an empty one
    has none. Texts of any length are hashed whole.
    """
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree")
    note = (F.lit(None) if note is None else note).cast("string").alias("note")
    # identical rows are told apart, so that they can lie in several ranges
    leaves = stored(rows.select(tree, F.col(id_col).cast("long").alias("id"), leaf.alias("leaf"), note, F.monotonically_increasing_id().alias("row")), "leaves")
    blocks = climb(numbered(leaves, ["id", "leaf", "row"]), levels)
    above = ways_up(blocks, levels)

    subroots = above.where("at = 0").select(F.lit("").alias("tree"), F.lit(None).cast("long").alias("id"), F.col("top").alias("leaf"), F.col("tree").alias("note"))
    groups = climb(numbered(stored(subroots, "subroots"), ["note"]), levels)
    whole = descend(groups, ways_up(groups, levels), levels)
    whole = whole.select(F.col("note").alias("tree"), F.col("sides").alias("on"), F.col("proof").alias("further"), F.col("top").alias("root"))
    above = above.join(broadcast_if_small(stored(whole, "subroot-ways"), 3000), "tree").select(
        "tree", "at", F.concat("sides", "on").alias("sides"), F.concat("proof", "further").alias("proof"), F.concat("top", "root").alias("top")
    )
    found = descend(blocks, above, levels)
    return found.select("id", "leaf", F.substring("top", 1, 64).alias("subroot"), F.substring("top", 65, 64).alias("root"), "proof", "sides", "note")


def fold(leaves: pa.Array, sides: pa.Array, proofs: pa.Array) -> pa.Array:
    folded = []
    for digest, way, proof in zip(leaves.to_pylist(), sides.to_pylist(), proofs.to_pylist()):
        at = 0
        for side in way:
            sibling = proof[at : at + 64] if side != "-" else ""
            at += len(sibling)
            digest = sha(sibling + digest if side == "r" else digest + sibling)
        folded.append(digest)
    return pa.array(folded, pa.string())


fold.__annotations__ = {"leaves": pa.Array, "sides": pa.Array, "proofs": pa.Array, "return": pa.Array}


def fold_proof(leaf: Column, sides: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof: the digests of its siblings one
    after another, and a letter for each level: l or r for the side on which the own digest
    stands, - where it has no sibling."""
    return F.arrow_udf(fold, "string")(leaf, sides, proof)
