"""Learned models over orders and reviews, trained with Spark ML.

Each model trains on rows purchased (or reviews created) before a cut-off time
and scores the rows on or after it, so evaluation never sees the future. Order
facts are aggregated per order before they join the examples, so an order with
many lines is one feature row. The fitted pipeline is saved for later scoring.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF, NGram, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.geo import haversine_km, zip_prefix
from marketlake.functions.timeparse import try_parse_wall_clock, wall_clock_literal, whole_days
from marketlake.functions.text import words
from marketlake.operators.analytics import delivered_with_estimate
from marketlake.operators.geography import zip_centroids
from marketlake.operators.marts import order_delivery_days
from marketlake.sources.lake import stored

# Rows before this time train a model; the rest test it.
TRAIN_BEFORE = datetime(2018, 5, 1, 0, 0, 0)
# Hashed feature slots for words and for word pairs.
TEXT_HASH_SIZE = 1 << 18


def _cutoff():
    return wall_clock_literal(TRAIN_BEFORE)


def order_totals(lines: DataFrame, *more: Column) -> DataFrame:
    """Lines, sellers, price and freight of each order, and ``more`` aggregates."""
    return lines.groupBy("order_id").agg(
        count_rows().alias("lines"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        *more,
    )


def order_facts(items: DataFrame, products: DataFrame, sellers: DataFrame,
                geolocation: DataFrame) -> DataFrame:
    """Facts of each order known at purchase: lines, sellers, price, freight,
    weight and the seller's postcode centroid (smallest seller id's).

    Products and sellers are stored first, one row per id, so that adaptive execution
    can split the lines of a popular product or a hot seller."""
    weights = stored(
        products.groupBy("product_id").agg(F.max("product_weight_g").alias("_weight")), "weights")
    seller_place = stored(
        sellers.groupBy(F.col("seller_id").alias("_first_seller")).agg(
            F.min("seller_state").alias("seller_state"),
            F.min(zip_prefix("seller_zip_code_prefix")).alias("_sprefix")), "seller-places")
    centroids = F.broadcast(zip_centroids(geolocation).select(
        F.col("zip_prefix").alias("_sprefix"), F.col("lat").alias("seller_lat"),
        F.col("lng").alias("seller_lng")))
    per_order = order_totals(
        items.join(weights, "product_id", "left"),
        F.sum("_weight").alias("weight"), F.min("seller_id").alias("_first_seller"))
    return (
        per_order.join(seller_place, "_first_seller", "left")
        .join(centroids, "_sprefix", "left")
        .drop("_first_seller", "_sprefix")
    )


def customer_places(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    centroids = F.broadcast(zip_centroids(geolocation).select(
        F.col("zip_prefix").alias("_cprefix"), F.col("lat").alias("customer_lat"),
        F.col("lng").alias("customer_lng")))
    return (
        customers.groupBy("customer_id").agg(
            F.min("customer_state").alias("customer_state"),
            F.min(zip_prefix("customer_zip_code_prefix")).alias("_cprefix"))
        .join(centroids, "_cprefix", "left").drop("_cprefix")
    )


NUMERIC_ORDER_FEATURES = ["lines", "sellers", "price", "freight", "weight", "distance_km",
                          "estimated_days", "purchase_month", "purchase_weekday"]


def _with_order_features(rows: DataFrame, facts: DataFrame, places: DataFrame) -> DataFrame:
    """Attach order facts and the purchase-time features to rows with order_id,
    customer_id, purchased_at and estimated_at."""
    return (
        rows.join(facts, "order_id", "left")
        .join(places, "customer_id", "left")
        .withColumn("distance_km", haversine_km(F.col("seller_lat"), F.col("seller_lng"),
                                                F.col("customer_lat"), F.col("customer_lng")))
        .withColumn("estimated_days", whole_days("purchased_at", "estimated_at"))
        .withColumn("purchase_month", F.month("purchased_at"))
        .withColumn("purchase_weekday", F.weekday(F.col("purchased_at").cast("date")))
        .withColumn("customer_state", F.coalesce("customer_state", F.lit("?")))
        .withColumn("seller_state", F.coalesce("seller_state", F.lit("?")))
    )


def _assembler(numeric: list[str], categorical: list[str]) -> list:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
              for c in categorical]
    stages.append(VectorAssembler(
        inputCols=numeric + [f"{c}_idx" for c in categorical], outputCol="features",
        handleInvalid="keep"))
    return stages


def _fill(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.fillna(-1.0, subset=columns).select(
        *[F.col(c).cast("double").alias(c) if c in columns else F.col(c) for c in df.columns])


def review_examples(orders: DataFrame, reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Scored reviews of delivered orders with valid estimates, with order totals."""
    delivered = delivered_with_estimate(orders).select(
        "order_id", "purchased_at", "delivered_at", "estimated_at", "delivery_days")
    scored = reviews.where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", "review_score")
    features = (
        scored.join(delivered, "order_id").join(order_totals(items), "order_id", "left")
        .withColumn("estimated_days", whole_days("purchased_at", "estimated_at"))
        .withColumn("delay_days", whole_days("estimated_at", "delivered_at"))
        .withColumn("late", (F.col("delay_days") > 0).cast("double"))
        .withColumn("label", (F.col("review_score") >= 4).cast("double"))
        .select("review_id", "order_id", "purchased_at", "label", *REVIEW_FEATURES)
    )
    return _fill(features, REVIEW_FEATURES)


# Delivery against its promise drives review scores; basket size and value add a little.
REVIEW_FEATURES = ["delay_days", "late", "delivery_days", "estimated_days", "lines", "sellers",
                   "price", "freight"]


# Training rows that one task goes through in each pass.
TASK_ROWS = 1_000_000


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit with the training rows persisted, so iterative learners do not
    recompute the feature joins (or text normalisation) on every pass.

    Every task of each pass reports to the driver. Learners make hundreds of passes, so
    the stored rows are read by few tasks: one a core, or more if these would get large."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = max(train.sparkSession.sparkContext.defaultParallelism, train.count() // TASK_ROWS)
        return pipeline.fit(train.coalesce(tasks))
    finally:
        train.unpersist()


def review_score_model(orders: DataFrame, reviews: DataFrame, items: DataFrame,
                       model_path: str | None = None) -> DataFrame:
    """Probability that a delivered order's review is positive (score 4 or 5),
    from facts of the order and its lines; never review columns."""
    examples = review_examples(orders, reviews, items)
    train = examples.where(F.col("purchased_at") < _cutoff())
    test = examples.where(F.col("purchased_at") >= _cutoff())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=REVIEW_FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
    ])
    model = _fit(pipeline, train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(test).select(
        "review_id", "order_id",
        vector_to_array("probability")[1].alias("positive_probability"))


def delivery_examples(orders: DataFrame, items: DataFrame, products: DataFrame,
                      customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    rows = order_delivery_days(orders).select(
        "order_id", "customer_id", "purchased_at", "delivery_days",
        try_parse_wall_clock("order_estimated_delivery_date").alias("estimated_at"))
    features = _with_order_features(
        rows, order_facts(items, products, sellers, geolocation), customer_places(customers, geolocation))
    return _fill(features, NUMERIC_ORDER_FEATURES).withColumn(
        "label", F.col("delivery_days").cast("double"))


def delivery_days_model(orders: DataFrame, items: DataFrame, products: DataFrame,
                        customers: DataFrame, sellers: DataFrame, geolocation: DataFrame,
                        model_path: str | None = None) -> DataFrame:
    """Predicted whole delivery days from facts known at purchase (places,
    products, prices, freight, purchase time and the estimated date). Gradient
    boosted trees with absolute loss, which targets the mean absolute error."""
    examples = delivery_examples(orders, items, products, customers, sellers, geolocation)
    train = examples.where(F.col("purchased_at") < _cutoff())
    test = examples.where(F.col("purchased_at") >= _cutoff())
    pipeline = Pipeline(stages=_assembler(NUMERIC_ORDER_FEATURES, ["customer_state", "seller_state"]) + [
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=60,
                     maxDepth=5, maxBins=64, seed=11)])
    model = _fit(pipeline, train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(test).select("order_id", F.col("prediction").alias("predicted_days"))


def sentiment_examples(reviews: DataFrame) -> DataFrame:
    """Scored reviews with a message: normalised words, label and split time."""
    return (
        reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
        .select(
            "review_id",
            words("review_comment_message").alias("words"),
            (F.col("review_score") >= 4).cast("double").alias("label"),
            try_parse_wall_clock("review_creation_date").alias("created_at"),
        )
    )


def review_sentiment_model(reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Probability that a review is positive from its message alone.

    Hashed counts of normalised words and word pairs feed a multinomial naive
    Bayes model, which trains in one aggregation pass over the examples however
    many there are. Case and NFC/NFD form do not matter; reviews with an
    unparseable creation date are scored, not trained on."""
    examples = sentiment_examples(reviews)
    train = examples.where(F.col("created_at") < _cutoff())
    test = examples.where(F.col("created_at").isNull() | (F.col("created_at") >= _cutoff()))
    pipeline = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=TEXT_HASH_SIZE),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=TEXT_HASH_SIZE),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial",
                   smoothing=1.0),
    ])
    model = _fit(pipeline, train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(test).select(
        "review_id", vector_to_array("probability")[1].alias("positive_probability"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
