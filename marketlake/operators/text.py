"""Review text analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.functions.text import words


def review_word_frequency(reviews: DataFrame) -> DataFrame:
    """Word occurrences and the number of reviews containing each word.

    Texts are brought to NFC and lower-cased, so case and composition do not
    matter while accents do. Each review's words are sorted inside the row and
    the first of each run of equal words is flagged, so one explode gives both
    counts without numbering rows or pairing words.
    """
    sorted_words = F.col("_words")
    flagged = F.transform(
        sorted_words,
        lambda w, i: F.struct(
            w.alias("word"),
            ((i == 0) | (w != F.element_at(sorted_words, i))).alias("first"),
        ),
    )
    return (
        reviews.where(F.col("review_comment_message").isNotNull())
        .select(F.array_sort(words("review_comment_message")).alias("_words"))
        .select(F.inline(flagged))
        .groupBy("word")
        .agg(count_rows().alias("occurrences"), F.count_if("first").alias("reviews"))
    )


def review_topic_by_score(reviews: DataFrame) -> DataFrame:
    """Words of low-score (1, 2) against high-score (4, 5) reviews.

    ``weight`` compares the shares of low and high reviews that hold the word, each
    count raised by a half: above 1 it is typical of low scores."""
    low = F.col("review_score").isin(1, 2)
    scored = reviews.where(
        F.col("review_comment_message").isNotNull() & (low | F.col("review_score").isin(4, 5))
    ).select("review_comment_message", low.alias("low"))
    counts = (
        scored.select("low", F.explode(F.array_distinct(words("review_comment_message"))).alias("word"))
        .groupBy("word").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    )
    all_low = scored.select(F.count_if("low")).scalar()
    all_high = scored.select(F.count_if(~F.col("low"))).scalar()
    weight = ((F.col("low_reviews") + 0.5) / (all_low + 1)) / ((F.col("high_reviews") + 0.5) / (all_high + 1))
    return counts.select("word", "low_reviews", "high_reviews", weight.alias("weight"))
