"""Severity of toxic language by ordinal regression on sparse text features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored

WORD = re.compile(r"\w+")
GRADES = 4
#: Words remembered with their features by each task.
MEMO_WORDS = 200_000


def word_features(word: str) -> list[str]:
    """The word itself and its first four and five letters, which inflected forms share."""
    return [word] + [f"{word[:n]}*" for n in (4, 5) if len(word) > n]


@dataclass(frozen=True)
class SeverityModel:
    """P(grade > k) is the logistic function of ``weights . x - thresholds[k]``, where x
    holds log(1 + count) of each feature. All grades share the weights."""

    features: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds[None, :], -60, 60)))


def count_features(text: str | None, features: dict[str, int], memo: dict[str, tuple]) -> dict[int, int]:
    """Occurrences of each known feature in the text."""
    found: dict[int, int] = {}
    for word, n in Counter(WORD.findall((text or "").lower())).items():
        known = memo.get(word)
        if known is None:
            if len(memo) >= MEMO_WORDS:
                memo.clear()
            known = memo[word] = tuple(features[f] for f in word_features(word) if f in features)
        for f in known:
            found[f] = found.get(f, 0) + n
    return found


def telling_features(sample: DataFrame, max_features: int, min_docs: int) -> list[tuple[str, float]]:
    """Features whose share of toxic documents differs most from that of others, with
    the log of the ratio of the two shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(WORD.findall((text or "").lower()))
                (toxic if label else other).update({f for w in words for f in word_features(w)})
        names = list(toxic | other)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([toxic[f] for f in names], pa.int64()), pa.array([other[f] for f in names], pa.int64())],
            ["feature", "in_toxic", "in_other"],
        )

    docs = sample.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")).first()
    counts = sample.select("text", "toxic").mapInArrow(run, "feature string, in_toxic long, in_other long")
    a = (F.col("in_toxic") + 0.5) / (docs.toxic + 1.0)
    b = (F.col("in_other") + 0.5) / (docs.other + 1.0)
    rows = (
        counts.groupBy("feature").agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
        .where(F.col("in_toxic") + F.col("in_other") >= min_docs)
        .select("feature", F.log(a / b).alias("lift"), ((a - b) * F.log(a / b)).alias("weight"))
        .orderBy(F.desc("weight"), "feature").limit(max_features).collect()
    )
    return [(r.feature, r.lift) for r in rows]


def grade_labels(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Severity grades from yes/no labels: 0 for harmless documents; toxic ones are
    split into thirds by how often they use words typical of toxic documents."""
    grades = np.zeros(len(toxic), int)
    if toxic.any():
        cuts = np.quantile(counts[toxic], [1 / 3, 2 / 3])
        grades[toxic] = 1 + (counts[toxic][:, None] > cuts[None, :]).sum(axis=1)
    return grades


def fit_ordinal(row: np.ndarray, col: np.ndarray, value: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by gradient steps with momentum and scaling (Adam).

    Thresholds are a first value plus positive gaps, so they stay in order."""
    levels = GRADES - 1
    theta = np.concatenate([np.zeros(n_features), [1.0], np.zeros(levels - 1)])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    n, rows = max(1, len(grades)), np.arange(len(grades))
    for step in range(1, steps + 1):
        w, gaps = theta[:n_features], np.exp(theta[n_features + 1 :])
        cuts = theta[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, weights=value * w[col], minlength=len(grades))
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts[None, :], -60, 60)))
        full = np.hstack([np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))])
        chance = np.maximum(full[rows, grades] - full[rows, grades + 1], 1e-12)
        slope = full * (1 - full)
        upper, lower = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_score = (upper - lower) / n
        by_cut = np.zeros((len(grades), levels + 2))
        by_cut[rows, grades] -= upper / n
        by_cut[rows, grades + 1] += lower / n
        by_cut = by_cut[:, 1:-1].sum(axis=0)
        tail = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate([np.bincount(col, weights=value * by_score[row], minlength=n_features) - ridge * w, [tail[0]], tail[1:] * gaps])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    gaps = np.exp(theta[n_features + 1 :])
    return theta[:n_features], theta[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])


def train_severity(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int, max_features: int = 1000, min_docs: int = 5) -> SeverityModel:
    """Fit on at most about ``max_rows`` labelled documents, chosen by a hash of their
    id; that sample alone passes through the driver, as counts of chosen features."""
    labels = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    million = 1_000_000
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(million)) < million * share)
    chosen = chosen.groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "severity-sample")  # bounded by max_rows

    lifts = telling_features(sample, max_features, min_docs)
    features = {f: i for i, (f, _) in enumerate(lifts)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, tuple] = {}
        for batch in batches:
            found = [count_features(t, features, memo) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([list(f) for f in found], pa.list_(pa.int32())), pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))],
                ["toxic", "cols", "counts"],
            )

    rows = sample.mapInArrow(run, "toxic boolean, cols array<int>, counts array<int>").toArrow()
    toxic = rows["toxic"].to_numpy().astype(bool)
    lengths = np.array([len(x) for x in rows["cols"]], int)
    flat = lambda name: np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in rows[name].chunks] or [np.empty(0)]).astype(int)
    row, col, count = np.repeat(np.arange(len(toxic)), lengths), flat("cols"), flat("counts")
    typical = np.array([lift > 1 for _, lift in lifts] or [False])
    used = np.bincount(row, weights=count * typical[col] if len(col) else None, minlength=len(toxic))
    weights, thresholds = fit_ordinal(row, col, np.log1p(count), grade_labels(used, toxic), max(1, len(lifts)))
    return SeverityModel(features, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``id``, ``severity`` (expected grade, 0 to 3), ``grade`` (the most
    likely one) and ``toxic`` (a grade above 0 is more likely than not).

    Null and empty texts have no features and get the model's grade for them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memo = shared.value, {}
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for i, text in enumerate(batch["text"]):
                found = count_features(text.as_py(), model.features, memo)
                if found:
                    score[i] = np.log1p(list(found.values())) @ model.weights[list(found)]
            above = model.above(score)
            chance = np.hstack([np.ones((len(score), 1)), above]) - np.hstack([above, np.zeros((len(score), 1))])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(above.sum(axis=1)), pa.array(chance.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] > 0.5)],
                ["id", "severity", "grade", "toxic"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, severity double, grade int, toxic boolean")


def toxic_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000) -> DataFrame:
    """Learn severity from labelled documents and grade all of them.

    Labels that are null, or whose document is missing, teach nothing; of several
    labels for one document the largest counts. Without toxic examples all documents
    get grade 0.
    """
    return score_severity(docs, train_severity(docs, labels, id_col, text_col, label_col, max_rows), id_col, text_col)
