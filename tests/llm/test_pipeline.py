"""The whole corpus pipeline on small invented tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import sentencepiece

from marketlake.llm.jobs import tokenizer_path

NAMES = "doc_id long, text string, lang string, source string, n_chars long"
#: Extra columns with names that the stages use themselves.
EXTRA = "row string, word long, id string, perplexity int, label string, key string, _row int, node string, items int"


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame([(*row, *[None] * 9) for row in docs], f"{NAMES}, {EXTRA}").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline(spark, scratch):
    rng = random.Random(6)
    words = ["".join(rng.choice(["ba", "re", "to", "ni", "sel", "um"]) for _ in range(rng.choice([1, 2, 3]))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    line = text(25)
    docs = [(i, text(80), "xx", "web", 1) for i in range(400)]
    docs += [(400 + i, f"{text(60)}\n{line if i < 8 else text(5)}", "xx", "web", 1) for i in range(30)]
    docs += [(500 + i, docs[7][1], "xx", "web", 1) for i in range(3)]  # copies, too few for their line to count as shared
    passage = text(40)
    docs += [(600, f"{text(10)} {passage}", "xx", "web", 1)]
    docs += [(700 + i, "".join(rng.sample("#%&$!~" * 60, 300)), "xx", "web", 1) for i in range(5)]  # junk
    odd = [(800, None, None, None, None), (801, "", "xx", "web", 0), (None, text(50), None, None, None), (802, "x " * 50_000 + text(9), "xx", "web", 1)]
    write_tables(spark, scratch, docs + odd + docs[:3], [(i, 1, 0) for i in range(430)], [(1, passage), (2, None)])
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == [c.split()[0] for c in f"{NAMES}, {EXTRA}".split(", ")] + ["piece_ids"]
    rows = result.collect()
    kept = {r.doc_id for r in rows}
    assert len(kept & {7, *range(500, 503)}) == 1 and 600 not in kept and not kept & set(range(700, 705))
    assert len(kept & set(range(400))) >= 390 and len(rows) - len(kept) <= 1
    assert sum(line in (r.text or "") for r in rows) == 1
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    assert all(r.piece_ids == library.encode(r.text or "") for r in rows)


def test_pipeline_without_rows(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
