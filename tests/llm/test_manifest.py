"""Merkle proofs against a plain tree over small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from marketlake.llm import manifest
from marketlake.llm.jobs import run_manifest

NAMES = "doc_id long, source string, lang string, n_chars long, text string, tree string, at int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def way_up(levels, i):
    way = []
    for level in levels[:-1]:
        way.append((i % 2, level[i ^ 1] if i ^ 1 < len(level) else ""))
        i //= 2
    return way


def plain_manifest(rows):
    """(id, leaf, subroot, root, digest of the proof, folded root, verified) of every row."""
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, source, lang, n_chars, text, *_ in rows:
        leaf = lambda n: sha("".join(map(value, (doc_id, source, lang, n, text))))
        tampered = doc_id is not None and n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0
        key = (doc_id is not None, doc_id or 0)
        groups.setdefault((lang is not None, (lang or "").encode()), []).append((key, leaf(n_chars), leaf(n_chars + tampered if n_chars is not None else None)))
    trees = {lang: plain_tree([leaf for _, leaf, _ in sorted(own)]) for lang, own in sorted(groups.items())}
    top = plain_tree([levels[-1][0] for levels in trees.values()])
    result = []
    for place, (lang, levels) in enumerate(trees.items()):
        for i, ((known, doc_id), leaf, folded) in enumerate(sorted(groups[lang])):
            way = way_up(levels, i) + way_up(top, place)
            for is_right, sibling in way:
                folded = sha(sibling + folded if is_right else folded + sibling)
            proof = sha("".join(sibling for _, sibling in way))
            result.append((doc_id if known else None, leaf, levels[-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def rows():
    """Invented rows: groups of many sizes, repeated rows, shared ids, nulls, long texts."""
    rng = random.Random(4)
    made = [(i, "web", rng.choice(["en", "en", "en", "dé", "", None]), rng.choice([None, 3, 70]), f"text {i}", "x", 1) for i in range(300)]
    made += made[:20] * 3 + [(5, None, "en", 1, "another text", "x", 1), (None, None, None, None, None, None, None), (None, None, "en", 2, "ü" * 200_000, "x", 1)]
    return made + [(7000, "web", "alone", 4, "", "x", 1)]


def test_manifest_equals_a_plain_tree(spark, rows, scratch):
    spark.createDataFrame(rows, NAMES).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, run_manifest(spark, scratch).collect()), key=str) == plain_manifest(rows)


def test_proofs_do_not_depend_on_the_size_of_blocks(spark, rows):
    docs = spark.createDataFrame(rows, NAMES)
    leaf = manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    proofs = [sorted(map(str, manifest.prove_rows(docs, leaf, F.col("lang"), levels=levels).collect())) for levels in (2, 12)]
    assert proofs[0] == proofs[1]


@pytest.mark.parametrize("n", [0, 1, 2])
def test_smallest_tables(spark, n):
    docs = spark.createDataFrame([(i, "en") for i in range(n)], "doc_id long, lang string")
    got = manifest.prove_rows(docs, manifest.row_digest(F.col("doc_id")), F.col("lang")).collect()
    leaves = [sha(f"1:{i}") for i in range(n)]
    assert sorted((r.leaf, r.root, r.proof) for r in got) == sorted((x, sha("".join(leaves)) if n > 1 else x, "".join(y for y in leaves if y != x)) for x in leaves)
