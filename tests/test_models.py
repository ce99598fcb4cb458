"""Held-out accuracy of the learned models at sf0.01."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.operators import models
from marketlake.operators.marts import order_delivery_days


def _auc(scored, labels, keys):
    joined = scored.join(labels, keys)
    return BinaryClassificationEvaluator(
        rawPredictionCol="positive_probability", labelCol="label").evaluate(joined)


def test_review_score_model_auc(spark, sf001):
    s = jobs.silver_from_bronze(spark, sf001)
    scored = jobs.run_review_score_model(spark, sf001)
    labels = s.order_reviews.where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", (F.col("review_score") >= 4).cast("double").alias("label"))
    assert _auc(scored, labels, ["review_id", "order_id"]) >= 0.55
    probs = [r[0] for r in scored.select("positive_probability").collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def test_review_sentiment_model_auc_and_saved(spark, sf001):
    s = jobs.silver_from_bronze(spark, sf001)
    scored = jobs.run_review_sentiment_model(spark, sf001)
    labels = s.order_reviews.where(F.col("review_score").isNotNull()).select(
        "review_id", (F.col("review_score") >= 4).cast("double").alias("label")).distinct()
    assert _auc(scored, labels, ["review_id"]) >= 0.75
    path = jobs._model_path(spark, sf001, "review_sentiment_model")
    assert os.path.isdir(os.path.join(path.replace("file:", ""), "stages"))
    reloaded = models.load_model(path)
    assert reloaded.stages[-1].numClasses == 2


def test_delivery_days_model_beats_mean(spark, sf001):
    s = jobs.silver_from_bronze(spark, sf001)
    predicted = jobs.run_delivery_days_model(spark, sf001)
    days = order_delivery_days(s.orders)
    cut = F.lit("2018-05-01 00:00:00").cast("timestamp_ntz")
    mean = days.where(F.col("purchased_at") < cut).agg(F.avg("delivery_days")).first()[0]
    test = days.where(F.col("purchased_at") >= cut).select("order_id", "delivery_days")
    baseline = test.agg(F.avg(F.abs(F.col("delivery_days") - mean))).first()[0]
    one = predicted.groupBy("order_id").agg(F.first("predicted_days").alias("p"))
    mae = test.join(one, "order_id").agg(F.avg(F.abs(F.col("delivery_days") - F.col("p")))).first()[0]
    assert predicted.count() == test.count()
    assert mae <= 0.9 * baseline


def test_learners_pass_over_few_partitions(spark):
    class Counter:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    partitions, rows = models._fit(Counter(), spark.range(0, 5000, 1, 90).toDF("id"))
    assert partitions <= spark.sparkContext.defaultParallelism < 90 and rows == 5000
