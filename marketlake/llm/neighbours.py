"""Nearest neighbours by cosine, found through randomly rotated one-bit codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored

#: Rows whose estimates are held at once, per block of queries.
CHUNK_ROWS = 1024
#: Exact products computed at once.
CHUNK_PAIRS = 65_536


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def unit(rows: np.ndarray) -> np.ndarray:
    # scaled first, so that the squares of very large or small numbers stay in range
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encode(vectors: DataFrame, seed: int) -> DataFrame:
    """Add to each vector the signs of its rotated components, packed into bits, and
    ``fit``, its cosine with the vector of those signs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                turned = unit(matrix(part["vector"], int(dim))) @ rotation(int(dim), seed)
                bits = np.packbits(turned > 0, axis=1)
                fit = np.abs(turned).sum(axis=1) / math.sqrt(dim)
                codes = pa.array([row.tobytes() for row in bits], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["vector"], codes, pa.array(fit.astype(np.float32))], ["id", "vector", "code", "fit"]
                )

    return vectors.mapInArrow(run, "id long, vector array<double>, code binary, fit float")


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query; ties go to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query, side="left")
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    error_factor: float = 4.0,
    queries_per_block: int = 2048,
    seed: int = 11,
) -> DataFrame:
    """The k rows of largest cosine for every row that fits the SQL condition
    ``is_query``: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Every row is indexed as one bit per rotated component. The bits and a correction
    scalar estimate the cosine with a query; the estimate's error shrinks with the
    square root of the dimension, and ``error_factor`` standard deviations of it
    decide which rows are scored exactly, in double precision, on the original
    vectors. Equal scores rank by id. Queries are matched with all rows in blocks.

    Vectors that are null, empty, all zero or hold a null or non-finite component
    take no part, nor do null ids. Vectors meet only others of their length. A query
    never finds rows with its own id; repeated rows are found as often as they occur.
    """
    largest = F.lit(1.7976931348623157e308)
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= largest)) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False)))
    index = stored(
        encode(rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")), seed),
        "vector-index",
    )
    asked = stored(
        rows.where(is_query).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
        ).distinct(),
        "vector-queries",
    )
    blocks = max(1, math.ceil(asked.count() / queries_per_block))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        lists = part["vector"].combine_chunks()
        hits = search_block(index, part["id"].to_numpy(), lists, k, error_factor, seed)
        found = hits if found is None else found.unionByName(hits)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def search_block(index: DataFrame, query_ids: np.ndarray, vectors: pa.Array, k: int, error_factor: float, seed: int) -> DataFrame:
    """The k best rows of each query within every partition of the index."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    by_dim = {}
    for dim in np.unique(lengths):
        own = lengths == dim
        by_dim[int(dim)] = (query_ids[own], matrix(vectors.filter(pa.array(own)), int(dim)))
    shared = index.sparkSession.sparkContext.broadcast(by_dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {}
        for dim, (ids, rows) in shared.value.items():
            exact = unit(rows)
            state[dim] = {
                "ids": ids, "exact": exact, "turned": (exact @ rotation(dim, seed)).astype(np.float32).T / math.sqrt(dim),
                "floor": np.full(len(ids), -np.inf), "best": (np.empty(0, int), np.empty(0, int), np.empty(0)),
            }
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for dim in state:
                part = batch.filter(pa.array(dims == dim))
                for start in range(0, part.num_rows, CHUNK_ROWS):
                    scan(state[dim], part.slice(start, CHUNK_ROWS), dim)
        for own in state.values():
            query, ids, score = own["best"]
            yield pa.RecordBatch.from_arrays([pa.array(own["ids"][query]), pa.array(ids), pa.array(score)], ["query_id", "id", "score"])

    def scan(own: dict, rows: pa.RecordBatch, dim: int) -> None:
        ids = rows["id"].to_numpy()
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        signs = np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1
        fit = rows["fit"].to_numpy()[:, None]
        estimate = (signs @ own["turned"]) / fit
        error = error_factor * np.sqrt(np.maximum(0, 1 - fit**2)) / fit / math.sqrt(max(1, dim - 1)) + 1e-5
        other = ids[:, None] != own["ids"][None, :]
        if len(ids) > k:  # at least k rows of this chunk reach the k-th largest lower bound
            low = np.where(other, estimate - error, -np.inf)
            own["floor"] = np.maximum(own["floor"], np.partition(low, len(ids) - k, axis=0)[len(ids) - k])
        row, query = np.nonzero(other & (estimate + error >= own["floor"]))
        exact = unit(matrix(rows["vector"], dim))
        for start in range(0, len(row), CHUNK_PAIRS):
            r, q = row[start : start + CHUNK_PAIRS], query[start : start + CHUNK_PAIRS]
            score = np.einsum("ij,ij->i", exact[r], own["exact"][q])
            merged = [np.concatenate(x) for x in zip(own["best"], (q, ids[r], score))]
            own["best"] = best(*merged, k)
        query, _, score = own["best"]
        full = np.bincount(query, minlength=len(own["ids"])) == k
        worst = np.full(len(own["ids"]), np.inf)
        np.minimum.at(worst, query, score)
        own["floor"] = np.where(full, np.maximum(own["floor"], worst), own["floor"])

    return index.mapInArrow(run, "query_id long, id long, score double")
