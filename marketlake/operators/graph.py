"""Connected components of the person-seller purchase graph.

Min-label propagation on the bipartite graph: every seller starts labelled with
its own id; each round a person takes the smallest label of its sellers and a
seller the smallest label of its persons, followed by one pointer-jumping step
on the seller labels (a seller adopts its label's label), which shortens long
chains. Labels only decrease and always name a seller of the same component, so
the loop ends when no label changes and every node then carries the smallest
seller id of its component.

Each round is two joins and two grouped minimums over the edge list. Edges and
labels are written to the shared folder, so a lost executor costs one step only, and
so that both sides of every join are shuffled anew: a giant component gives most
nodes one label, and adaptive execution can split that key only then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.common import count_rows
from marketlake.sources.lake import stored


def purchase_edges(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (person, seller) pairs linked by an order line, any status."""
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select(
        "customer_id", F.col("customer_unique_id").alias("person"))
    return (
        orders.select("order_id", "customer_id")
        .join(persons, "customer_id")
        .join(items.where(F.col("seller_id").isNotNull())
              .select("order_id", F.col("seller_id").alias("seller")), "order_id")
        .select("person", "seller").distinct()
    )


def _min_label_of_neighbours(edges: DataFrame, labels: DataFrame, by: str, of: str) -> DataFrame:
    return (
        edges.join(labels.withColumnRenamed("node", of), of)
        .groupBy(by).agg(F.min("label").alias("label"))
        .withColumnRenamed(by, "node")
    )


def component_labels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final (node, label) frames for persons and sellers."""
    edges = stored(edges, "purchase-edges")
    seller_labels = stored(edges.select(F.col("seller").alias("node")).distinct().withColumn(
        "label", F.col("node")), "seller-labels")
    while True:
        person_labels = stored(
            _min_label_of_neighbours(edges, seller_labels, "person", "seller"), "person-labels")
        propagated = stored(
            _min_label_of_neighbours(edges, person_labels, "seller", "person"), "near-labels")
        hop = propagated.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        jumped = stored(
            propagated.join(hop, propagated["label"] == hop["_via"], "left")
            .select("node", F.least("label", F.coalesce("_hop", "label")).alias("label")),
            "seller-labels")
        changed = (
            jumped.join(seller_labels.withColumnRenamed("label", "_old"), "node")
            .where(F.col("label") != F.col("_old"))
        )
        if changed.isEmpty():
            # no label moved, so the person labels of this round are final too
            return person_labels, jumped
        seller_labels = jumped


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node with an edge: node_type, node_id, component_id (the
    smallest seller id in its component) and component_size."""
    person_labels, seller_labels = component_labels(edges)
    nodes = person_labels.select(
        F.lit("person").alias("node_type"), F.col("node").alias("node_id"),
        F.col("label").alias("component_id"),
    ).unionByName(seller_labels.select(
        F.lit("seller").alias("node_type"), F.col("node").alias("node_id"),
        F.col("label").alias("component_id"),
    ))
    sizes = stored(nodes.groupBy("component_id").agg(count_rows().alias("component_size")),
                   "component-sizes")
    return nodes.join(sizes, "component_id").select(
        "node_type", "node_id", "component_id", "component_size")


def customer_seller_components(orders: DataFrame, customers: DataFrame,
                               items: DataFrame) -> DataFrame:
    return connected_components(purchase_edges(orders, customers, items))
