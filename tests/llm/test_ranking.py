"""Ranked search against scoring every document, on small rows with odd cases."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import ranking
from marketlake.llm.jobs import run_ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_ranks(docs, items, k=20):
    counts = [(doc_id, Counter(WORD.findall((text or "").translate(LOWER)))) for doc_id, text, *_ in docs]
    counts = [(doc_id, own, own.total()) for doc_id, own in counts if own]
    n_docs, n_words = len(counts), sum(n for *_, n in counts)
    holders = Counter(word for _, own, _ in counts for word in own)
    weight = lambda word: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[word] + 1)))
    result = []
    for item, text in set(items):
        asked = Counter(WORD.findall((text or "").translate(LOWER)))
        scores = []
        for doc_id, own, n in counts:
            m = 75 + 25 * n * n_docs // n_words
            score = sum(times * weight(w) * (10**9 * own[w] // (1000 * own[w] + 12 * m)) for w, times in asked.items())
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        scores = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        result += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores, 1)]
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented texts of few words, many alike, some copied; queries cut from them."""
    rng = random.Random(5)
    vocabulary = [f"{rng.choice(['Ba', 'ü', 'so', '7'])}{i}" for i in range(150)]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.choice([5, 40, 150])]) + rng.choice([" ", " ", "-", ". ", "\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 4, 30, 90])), "x", 1) for i in range(900)]
    docs += docs[:40] + [(1000 + i, docs[7][1], "x", 1) for i in range(60)]
    docs += [(None, docs[8][1], None, None), (5, None, "x", 1), (6, "", "x", 1), (7, "-- !", "x", 1), (8, text(60_000), "x", 1)]
    items = [(i, docs[rng.randrange(900)][1][:200]) for i in range(30)] + [(100, None), (101, "--"), (102, "neverseen"), (None, "so1 SO1"), (3, "ü2 ba4")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string, query string, score int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items + items[:4], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, plain_ranks(docs, items)


@pytest.mark.parametrize("block_bytes, query_bytes", [(8 << 20, 1 << 20), (4_000, 900)])
def test_ranks_equal_scoring_every_document(spark, tables, monkeypatch, block_bytes, query_bytes):
    monkeypatch.setattr(ranking, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block_bytes)
    folder, expected = tables
    assert sorted(map(tuple, run_ranked_documents(spark, folder).collect()), key=str) == expected


def test_unlikely_documents_are_not_compared():
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 20, 2000)
    terms = np.sort(topics[:, None] * 50 + np.arange(10) * 5 + rng.integers(0, 5, (2000, 10)), axis=1)
    docs = ranking.Vectors(np.arange(2001) * 10, terms.ravel(), rng.integers(50, 100, 20_000))
    queries = docs.take(np.arange(200))
    search = ranking.Search(ranking.Vectors(queries.starts, queries.terms, np.ones_like(queries.values)), 1000, 5, np.zeros(200, np.int64))
    search.add(list(range(2000)), docs)
    assert search.pairs < 0.3 * 200 * 2000


def test_empty_tables(spark, tables):
    docs, items = (spark.read.parquet(f"{tables[0]}/{name}.parquet") for name in ("documents", "benchmark"))
    assert ranking.rank_documents(docs.where(F.lit(False)), items).count() == 0
    assert ranking.rank_documents(docs, items.where(F.lit(False))).count() == 0
