"""Encoders against their libraries, models on held-out rows, search against brute force."""

from __future__ import annotations

import io
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from marketlake.llm import class_model, neighbours, pieces, quality, severity, token_files, urls

ODD_TEXTS = [
    None, "", " ", "a", "  two  blanks ", "x" + " " * 37 + "y", " " * 200, "line\nbreak\r\n\ttab", "don't I'll  's", "中文字符 \U0001f600 ½",
    "ÉCOLE École e\u0301", "<s> </s> <0x0A> <|endoftext|>", "if (x == 1) {\n        return f(a, b);\n    }", "abc" * 3000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def some_texts():
    rng = random.Random(5)
    return ODD_TEXTS + ["".join(rng.choice("the in ero\n(.A") for _ in range(80)) for _ in range(100)]


def best_score(proto, text):
    """The largest sum of piece scores over all ways to cut the text."""
    scores = {p.piece: p.score for p in proto.pieces if p.type == pieces.NORMAL}
    text = "▁" + text.replace(" ", "▁")
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(max(best[start] + scores.get(text[start:end], -math.inf) for start in range(end)))
    return best[-1]


@pytest.mark.parametrize("kind", [pieces.BPE, pieces.UNIGRAM])
def test_pieces_equal_the_library(kind):
    proto = model_format.ModelProto.FromString(open(path("piece_bpe_32k.model"), "rb").read())
    proto.trainer_spec.model_type = kind
    texts = some_texts() if kind == pieces.BPE else ["hello world", "the river", "tokenization of words", "aaaaaaa"]
    model = pieces.load_model(proto.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    ids, ends = pieces.encode_texts(model, pieces.WordMemo(model.encode_words), pa.array(texts, pa.string()))
    for text, start, end in zip(texts, ends, ends[1:]):
        own = ids[start:end]
        if kind == pieces.BPE:
            assert own.tolist() == library.encode(text or "")
        else:  # equally good paths may differ
            assert math.isclose(sum(proto.pieces[i].score for i in own), best_score(proto, text), rel_tol=1e-6)
    back = model.decode(pa.array([ids[i:j].tolist() for i, j in zip(ends, ends[1:])] + [None, [0xFF + 3]], pa.list_(pa.int32())))
    assert back.to_pylist() == [text or "" for text in texts] + [None, b"\xff".decode("utf-8", "replace")]


def test_pieces_in_spark(spark):
    docs = spark.createDataFrame(list(enumerate(some_texts())), "doc_id long, text string")
    encode, decode = pieces.piece_codec(docs, path("piece_bpe_32k.model"))
    rows = docs.select("text", encode("text").alias("ids")).withColumn("back", decode("ids")).collect()
    assert all(r.back == (r.text or "") for r in rows)
    plan = docs.select(encode("text").alias("ids")).select("ids", decode("ids"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("encode(") == 1  # not again for the second use

    both = pieces.round_trip(docs, path("piece_bpe_32k.model"))
    assert [(r.piece_ids, r.decoded) for r in both.orderBy("doc_id").collect()] == [
        (r.ids, r.back) for r in docs.select("doc_id", encode("text").alias("ids")).withColumn("back", decode("ids")).orderBy("doc_id").collect()]
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert pieces.round_trip(docs.where("false"), path("piece_bpe_32k.model")).count() == 0
    assert pieces.encode_pieces(docs.where("false"), path("piece_bpe_32k.model")).count() == 0


def test_token_files(spark, scratch):
    texts = [(None, "no id"), *((i // 2, t) for i, t in enumerate(some_texts()))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    listing = token_files.write_tokens(docs, path("word_bpe_49k.json"), end_id=2, folder=f"{scratch}/out", files=4)

    def everything(file, start):
        rows = [{"doc_id": file.doc_id(i), "start": start, "ids": file.tokens(i).astype(int).tolist()} for i in range(len(file))]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.list_(pa.int64())}))

    rows = token_files.read_tokens(listing, everything, "doc_id long, start long, ids array<long>").collect()
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    wanted = [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in texts]
    assert sorted((str(r.doc_id), r.ids) for r in rows) == sorted((str(d), ids) for d, ids in wanted)
    assert token_files.write_tokens(docs.where("false"), path("word_bpe_49k.json"), 2, folder=f"{scratch}/none").count() == 0


def test_token_file_finds_documents_and_damage():
    sink = io.BytesIO()
    assert token_files.write_file(sink, [(None, b""), (3, b"\1\0\0\0" * 5), (3, b""), (9, b"\2\0\0\0")]) == (4, 6)
    file = token_files.TokenFile(io.BytesIO(sink.getvalue()))
    assert [file.doc_id(i) for i in range(4)] == [None, 3, 3, 9]
    assert file.find(3) == [1, 2] and file.find(4) == [] and file.tokens(1).tolist() == [1] * 5
    start, size = int(file.starts[3]), int(file.entries["packed"][3])
    broken = bytearray(sink.getvalue())
    broken[start + size - 2] ^= 1
    with pytest.raises(ValueError):
        token_files.TokenFile(io.BytesIO(bytes(broken))).tokens(3)


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 48))
    rows = [(i, (centres[i % 20] + rng.standard_normal(48) * 0.6).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[50][1]) for i in range(9)]  # ties
    vectors = np.array([v for _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.array([i for i, _ in rows])
    odd = [(2000, None), (2050, []), (2100, [0.0] * 48), (2150, [math.nan] * 48), (2200, [math.inf] * 48), (2250, [None] * 48), (2300, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in neighbours.nearest_neighbours(table, "vec_id % 50 = 0").collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    assert set(found) == {i for i in ids if i % 50 == 0}
    hits = 0
    for query, own in found.items():
        score = vectors @ vectors[ids == query][0]
        best = sorted((-round(s, 12), i) for s, i in zip(score, ids) if i != query)[:5]
        hits += len({i for _, i in best} & {i for i, _ in own.values()})
        assert all(math.isclose(s, score[ids == i][0], abs_tol=1e-12) for i, s in own.values())
    assert hits >= 0.98 * 5 * len(found)
    assert [found[50][k][0] for k in range(1, 6)] == [1000, 1001, 1002, 1003, 1004]
    assert neighbours.nearest_neighbours(table.where("false"), "true").count() == 0


def labelled_texts():
    """Made-up documents: clean ones, rude ones with invented insults, and junk."""
    rng = random.Random(8)
    words = ["".join(rng.choice(["ba", "re", "to", "ni", "sel", "um"]) for _ in range(rng.choice([1, 2, 2, 3]))) for _ in range(300)]
    rows = []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.choice([4, 30, 150]))]
        rude, junk = i % 6 == 0, i % 10 == 1
        for _ in range(rng.choice([1, 4, 12]) if rude else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["grumbledolt", "snotwhistle"]) + rng.choice(["", "s", "ery"]))
        rows.append((i, " ".join(w + "#%" if junk else w for w in text), "xx", int(not junk), int(rude)))
    return rows


def test_severity_and_quality(spark):
    rows = labelled_texts() + [(2000, None, None, None, None), (2001, "", "yy", None, None)]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], *r[3:]) for r in rows if r[0] % 2 == 0 or r[0] % 5 == 1], "doc_id long, quality int, toxic int")
    truth = {r[0]: r for r in rows if r[3] is not None}

    graded = {r.id: r for r in severity.toxic_severity(docs, labels).collect()}
    assert len(graded) == len(rows) and not graded[2000].toxic and not graded[2001].toxic
    assert sum(graded[i].toxic == bool(r[4]) for i, r in truth.items()) >= 0.99 * len(truth)
    few, many = ([graded[i].severity for i, r in truth.items() if r[4] and (r[1].count("grumble") + r[1].count("snot") > 8) == x] for x in (False, True))
    assert np.mean(many) > np.mean(few) + 0.5

    judged = {r.doc.doc_id: r.rejected for r in quality.judge_quality(docs, labels).collect()}
    assert len(judged) == len(rows) and not judged[2000] and not judged[2001]
    assert sum(judged[i] for i, r in truth.items() if r[3]) <= 0.02 * len(truth)
    assert sum(judged[i] for i, r in truth.items() if not r[3]) >= 0.9 * sum(not r[3] for r in truth.values())

    none = labels.where("false")
    assert not any(r.rejected for r in quality.judge_quality(docs, none).select("rejected").collect())
    assert {r.grade for r in severity.toxic_severity(docs, none).collect()} == {0}


def test_quality_tells_many_characters_apart(spark):
    """Made-up words of 600 characters, all equally frequent; junk has the same ones in any order."""
    rng = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(600)]
    words = [letters[i] + letters[(7 * i + 1) % 600] for i in range(600)]
    texts = ["".join(rng.choice(words) for _ in range(60)) for _ in range(600)]
    texts += ["".join(rng.sample(text, len(text))) for text in texts[:60]]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(500)], "doc_id long, quality int")
    rejected = {r.doc.doc_id for r in quality.judge_quality(docs, labels).collect() if r.rejected}
    assert len(rejected & set(range(600, 660))) >= 57 and len(rejected & set(range(500))) <= 5
    assert len(rejected & set(range(500, 600))) <= 5  # clean, but not among the trusted ones
    kept = quality.without_junk(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(660)) - rejected


def test_blocks_of_text_are_packed_in_small_rows(monkeypatch):
    """One block takes in several batches, and no row holds much of its text."""
    monkeypatch.setattr(quality, "ROW_BYTES", 1000)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=500)) for _ in range(40)] + [None, "", "é"]
    batches = [pa.record_batch({"row": pa.array(range(i, min(i + 10, 43))), "text": pa.array(texts[i : i + 10], pa.string())}) for i in range(0, 43, 10)]
    rows = pa.Table.from_batches(quality.text_blocks(iter(batches)))
    assert len(rows["block"].unique()) == 1 and len(rows) > 5
    assert max(map(len, rows["texts"].to_pylist())) <= 1000
    assert rows["keys"].null_count == rows["rows"].null_count == len(rows) - 1
    ids, parts = quality.packed_texts(rows.take(list(range(len(rows)))[::-1]))
    assert ids.to_pylist() == list(range(43)) and [t for part in parts for t in part["text"].to_pylist()] == texts

    monkeypatch.setattr(quality, "BLOCK_KEYS", 100)  # many different n-grams end a block
    rows = pa.Table.from_batches(quality.text_blocks(iter(batches)))
    assert len(rows["block"].unique()) == len(batches)
    assert list(quality.text_blocks(iter([]))) == []


def test_piece_ids_replace_a_column_in_its_place(spark):
    """Long enough for several parts of a batch."""
    docs = spark.createDataFrame([(i, None, f"{i} " + "some words " * 40_000 if i else None) for i in range(12)], "doc_id long, piece_ids string, text string")
    coded = pieces.encode_pieces(docs.coalesce(1), path("piece_bpe_32k.model"))
    assert coded.columns == docs.columns
    library = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    assert all(r.piece_ids == library.encode(r.text or "") for r in coded.collect())


def test_class_model_beats_word_frequencies(spark):
    """Two invented languages: words follow words of their own language."""
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choice("ab") .join([f"{'xyz'[i % 3]}{rng.randrange(60)}", ""]) for _ in range(60))) for i in range(400)]
    texts += [(900, None), (910, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = class_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(texts) and {r.n_tokens for r in rows if r.id >= 900} == {1}
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)
    none = class_model.score_texts(docs, F.lit(True)).collect()
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in none)
    assert class_model.score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_rare_words_find_their_class(spark):
    """Made-up words of eight kinds that follow each other in turn; spelling tells nothing."""
    rng = random.Random(7)
    words = [f"{rng.getrandbits(48):012x}" for _ in range(4000)]
    texts = [(i, " ".join(words[8 * rng.randrange(500) + k % 8] for k in range(300))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    held_out = class_model.score_texts(docs, F.col("doc_id") % 10 == 0).where("held_out").collect()
    assert sum(r.score for r in held_out) > 0.82 * sum(r.base_score for r in held_out)


def test_neighbours_of_rare_words_take_little_room():
    """Each of these made-up words occurs once, so it has one neighbour on each side."""
    n = 5000
    row = {
        "block": 1, "words": np.random.default_rng(3).integers(-(2**63), 2**63 - 1, n), "tokens": zstandard.compress(np.arange(n, dtype=np.uint32).tobytes()),
        "held_out": np.array([False]), "ends": np.array([n], np.int32),
    }
    for parts in (1, 7):
        counted = class_model.neighbour_counts(row, np.arange(n) % class_model.CLASSES, parts)
        assert counted.num_rows == parts and counted.nbytes < 24 * n
        assert np.array_equal(class_model.joined(counted["words"], np.int64), np.sort(row["words"]))


def test_parts_of_the_vocabulary_do_not_change_scores(spark, monkeypatch):
    rng = random.Random(9)
    texts = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(80))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = lambda: {r.id: (r.n_known, r.score) for r in class_model.score_texts(docs, F.col("doc_id") % 10 == 0).collect()}
    whole = scores()
    monkeypatch.setattr(class_model, "PART_WORDS", 500)
    parted = scores()
    assert whole.keys() == parted.keys()
    assert all(n == parted[i][0] and math.isclose(score, parted[i][1], rel_tol=1e-9) for i, (n, score) in whole.items())


def test_best_classes_equal_trying_each():
    """Moving a word by hand to each class and measuring the likelihood gives the same choice."""
    rng = np.random.default_rng(8)
    own, size = rng.integers(1, class_model.CLASSES, 40), class_model.CLASSES
    counts = rng.poisson(0.2, (40, 2 * size)).astype(float)
    joint = rng.poisson(50, (size, size)).astype(float) + 40
    best = class_model.best_classes(counts, own, joint)
    f = lambda x: x * np.log(x)
    for word in range(40):
        gains = np.zeros(size)
        for side, table in ((counts[word, :size], joint.T), (counts[word, size:], joint)):
            rest = table.copy()
            rest[own[word]] -= side
            for c in range(size):
                gains[c] += (f(rest[c] + side) - f(rest[c])).sum() - f((rest[c] + side).sum()) + f(rest[c].sum())
        assert gains[1:].max() - gains[best[word]] < 1e-6


def test_transitions_sum_to_one():
    rng = np.random.default_rng(1)
    counts = rng.poisson(3, (class_model.UNITS, class_model.UNITS)).astype(float)
    model = class_model.fit_classes(counts, np.arange(10), np.zeros(class_model.UNITS))
    assert np.allclose((10**model.follows).sum(axis=1), 1)


def test_url_verdicts(spark):
    rules = [("com/", "allow"), ("bad.com/ads/", "block"), ("fine.bad.com/ads/", "allow")]
    given = {
        "http://X.Bad.COM/ads/1?q#f": ("x.bad.com", "/ads/1", "bad.com/ads/", "block"), "http://fine.bad.com/ads/": ("fine.bad.com", "/ads/", "fine.bad.com/ads/", "allow"),
        "a://notbad.com/ads/": ("notbad.com", "/ads/", "com/", "allow"), "a://com?x=/": ("com", "", None, None), "no scheme": ("", "", None, None),
    }
    rows = [(i, u) for i, u in enumerate(given)] + [(99, None), (100, "")]
    table = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.id: r for r in urls.judge_urls(table, rules).collect()}
    for i, (host, address, rule, verdict) in enumerate(given.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, address, rule) and got[i].verdict == (verdict or got[i].verdict)
    assert got[99].host == got[100].path == "" and got[99].verdict in ("allow", "block")
    assert urls.judge_urls(table.where("false"), rules).count() == 0


def test_url_trees_learn_from_labels(spark):
    rng = random.Random(6)
    make = lambda bad: f"https://site{rng.randrange(99)}.org/" + ("".join(rng.choice("0123456789-") for _ in range(25)) + "?a=1&b=2" if bad else "about/" + rng.choice(["us", "news", "team"]))
    rows = [(i, make(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "page_id long, url string")
    labelled = table.where("page_id < 300").select("url", F.when(F.col("page_id") % 3 == 0, "block").otherwise("allow").alias("verdict"))
    got = urls.judge_urls(table, [], labelled).where("id >= 300").collect()
    assert sum((r.verdict == "block") == (r.id % 3 == 0) for r in got) >= 0.97 * len(got)
