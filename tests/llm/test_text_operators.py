"""Joins and filters on text, against plain Python, on small rows with odd cases."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import contamination, lines, similarity
from marketlake.llm.components import components
from tests.llm import brute

WORDS = "the of and to in Ärger élan river stone under seven quick brown jump lazy night".split()
NAMES = "doc_id long, text string, row string, word string, label int"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", "ish", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: copies, near copies, shared lines, empty, blank, null and long ones."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([1, 2, 3, 9, 40, 120])) for _ in range(60)]
    base = sentence(rng, 150)
    for edits in [0, 0, 1, 1, 2, 3, 4, 6, 9, 14]:
        words = base.split()
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        texts.append(" ".join(words))
    line = "Every page of this site ends with this very line of text"
    texts += [f"{sentence(rng, 20)}\n {line.upper()}\t\n{sentence(rng, 5)}\n{line}" for _ in range(7)]
    texts += ["", " \n\t", None, "one", "ONE", "one two", "x " * 30_000 + base, base.upper()]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    rows = [(i, t, "extra", "extra", 1) for i, t in corpus]
    return spark.createDataFrame(rows, NAMES).repartition(3).cache()


def test_shared_lines(docs, corpus):
    got = {r.doc.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in lines.drop_shared_lines(docs).collect()}
    assert got == brute.shared_lines(corpus)
    assert sum(n for _, n, _ in got.values()) == 12
    cleaned = {r.doc_id: r.text for r in lines.without_shared_lines(docs).collect()}
    assert cleaned == {i: t if not got[i][1] else got[i][2] for i, t in corpus}


def test_contamination(spark, docs, corpus):
    items = [(7, corpus[60][1][100:400]), (10, "ONE"), (11, None), (12, "--"), (70, corpus[60][1][300:500])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in contamination.find_contamination(docs, table).collect()}
    assert got == brute.contamination(corpus, items)
    assert any(hit for _, hit, _ in got.values())


def test_passages_of_items_without_id_count(spark):
    docs = spark.createDataFrame([(1, "so the quick brown fox ran"), (2, "nothing")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "quick brown fox")], "item_id long, text string")
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in contamination.find_contamination(docs, items).collect()}
    assert got == {1: (6, 3, []), 2: (1, 0, [])}


def test_contamination_in_blocks_gives_the_same(spark, docs, corpus, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 2000)
    items = [(1, corpus[60][1]), (2, corpus[20][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.id: (r.n_words, r.n_hit, r["items"]) for r in contamination.find_contamination(docs, table).collect()}
    assert got == brute.contamination(corpus, items)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, corpus, size, percent):
    got = similarity.near_duplicates(docs, shingle_words=size, percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == brute.near_duplicates(corpus, size, percent)
    assert all(r.first == (r.id == r.component_id) for r in got)


def test_a_group_that_its_pivot_does_not_hold_together(spark):
    """Copies with growing changes: neighbours are linked, the ends are far apart."""
    words = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join([f"x{j}" if j < 3 * i else w for j, w in enumerate(words)])) for i in range(40)]
    random.Random(1).shuffle(texts)
    got = similarity.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == brute.near_duplicates(texts)
    assert {r.component_id for r in got} == {0}


def test_one_document_of_each_group_stays(spark):
    rows = [(None, "a b c d"), (2, "a b c d"), (2, "a b c d"), (2, "other words are here"), (3, None), (4, ""), (5, "A b c  d")]
    kept = similarity.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[3], rows[4], rows[5]]))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101)]
    got = {r.node: r.label for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    assert lines.drop_shared_lines(none).count() == 0
    assert contamination.find_contamination(none, items).count() == 0
    assert similarity.near_duplicates(none).count() == 0
    assert {r.n_hit for r in contamination.find_contamination(docs, items).collect()} == {0}


def test_sketches_never_differ_more_than_their_sets(spark):
    random = np.random.default_rng(3)
    rows, differ = [], []
    for n, extra in [(1, 0), (1, 1), (200, 5), (511, 1), (511, 30), (600, 600), (1023, 2), (5000, 20000)]:
        common, left, right = (random.integers(0, 2**63, k).astype(np.uint64) for k in (n, extra, extra // 2))
        a, b = np.unique(np.concatenate([common, left])), np.unique(np.concatenate([common, right]))
        rows.append((len(differ), similarity.sketch(a).tolist(), similarity.sketch(b).tolist()))
        differ.append(len(np.setxor1d(a, b)))
    sketches = spark.createDataFrame(rows, "i int, a array<long>, b array<long>")
    found = {r.i: r.bits for r in sketches.select("i", similarity.differing_bits("a", "b").alias("bits")).collect()}
    assert all(found[i] <= n for i, n in enumerate(differ))
    assert found[2] == differ[2] and found[3] == 1 and found[5] > 200
