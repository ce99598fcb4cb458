"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b): label is the smallest node
    that it is connected with.

    Each round, nodes take the smallest label among their neighbours and then their
    label's own label, so long chains shrink fast. Labels are written each round, which
    lets Spark split the links of a node that has very many."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select("node", "label", F.least("label", "near").alias("next"))
        via = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        moved = spread.join(via, F.col("next") == F.col("via"), "left").select(
            "node", F.least("next", "beyond").alias("label"), (F.least("next", "beyond") < F.col("label")).alias("changed")
        )
        labels = stored(moved, "labels")
        if labels.where("changed").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
