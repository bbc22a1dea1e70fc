"""Copied review texts across products and the product clusters they link.

Clusters are connected components of the product graph whose edges are
shared long texts. Instead of emitting every product pair of a text, the
text itself stays a node (a bipartite text-product graph) and labels flow
through it: each round takes, per text, the smallest label of its products
and gives every product the smallest label of its texts, then jumps each
label to its own label. Rounds repeat until no label changes; each round's
labels are checkpointed to the shared work folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import strip_ws
from revlens.session import work_dir


def _long_texts(labelled: DataFrame, min_chars: int) -> DataFrame:
    text = strip_ws("review_text")
    return (labelled.where(F.col("review_text").isNotNull())
            .select("product_name", text.alias("text"))
            .where(F.length("text") >= min_chars))


def cross_product_duplicate_texts(labelled: DataFrame, min_chars: int = 30) -> DataFrame:
    """Trimmed texts of at least ``min_chars`` code points found under two or more products."""
    per_product = (_long_texts(labelled, min_chars)
                   .groupBy("text", "product_name").agg(F.count(F.lit(1)).alias("n")))
    return (per_product.groupBy("text")
            .agg(F.count(F.lit(1)).alias("n_products"), F.sum("n").alias("n_rows"))
            .where(F.col("n_products") >= 2))


def shared_text_memberships(labelled: DataFrame, min_chars: int = 30) -> DataFrame:
    """(text_id, product_name) for every long text shared by two or more products."""
    per_product = (_long_texts(labelled, min_chars)
                   .select(F.sha2("text", 256).alias("text_id"), "product_name")
                   .distinct())
    shared = (per_product.groupBy("text_id").agg(F.count(F.lit(1)).alias("n_products"))
              .where(F.col("n_products") >= 2).select("text_id"))
    return per_product.join(shared, "text_id", "left_semi")


def connected_components(memberships: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``memberships`` links nodes to groups; nodes sharing a group are
    connected. Returns ``(node_col, label)``.
    """
    spark = memberships.sparkSession
    work_dir(spark)
    edges = memberships.select(F.col(group_col).alias("g"), F.col(node_col).alias("node")).distinct()
    edges = edges.checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        group_min = (edges.join(labels, "node").groupBy("g").agg(F.min("label").alias("gmin")))
        offered = (edges.join(group_min, "g").groupBy("node").agg(F.min("gmin").alias("offer")))
        merged = (labels.join(offered, "node", "left")
                  .select("node", F.least("label", F.coalesce("offer", "label")).alias("label")))
        hop = merged.select(F.col("node").alias("hop_node"), F.col("label").alias("hop_label"))
        jumped = (merged.join(hop, merged["label"] == hop["hop_node"], "left")
                  .select("node", F.least("label", F.coalesce("hop_label", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.withColumnRenamed("node", node_col)


def duplicate_text_clusters(labelled: DataFrame, min_chars: int = 30) -> DataFrame:
    """Products linked by shared long texts, with their component's smallest product and size."""
    members = shared_text_memberships(labelled, min_chars)
    labels = connected_components(members, "text_id", "product_name")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("product_name", F.col("label").alias("cluster_id"), "cluster_size"))
