"""Connected components of the reviewer-product graph.

Nodes are products and non-empty reviewers; each clean review is an edge. The
component of a product is labelled with the smallest product key in it.

Labels spread by alternating two grouped minimums over the distinct
(user, product) edges: a user takes the smallest label of its products, then a
product takes the smallest label among itself and its users. Each round is a
pair of partially aggregated group-bys and joins, so a reviewer or product with
a huge share of the edges costs one partial row per task. Rounds repeat until
no label changes. Every round's labels are checkpointed to the shared
checkpoint folder, which cuts the growing lineage and lets a lost executor be
replaced without replaying earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.session import shared_dir


def review_edges(clean_reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, parent_asin) edges; the empty user id links nothing."""
    return clean_reviews.filter(F.col("user_id") != "").select("user_id", "parent_asin").distinct()


def product_components(clean_reviews: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Per product of the clean reviews: component_id, component_products, component_users."""
    shared_dir(clean_reviews.sparkSession)
    edges = review_edges(clean_reviews).checkpoint(eager=True)
    labels = clean_reviews.select("parent_asin").distinct().select(
        "parent_asin", F.col("parent_asin").alias("label")
    ).checkpoint(eager=True)
    rounds = 0
    while True:
        user_labels = edges.join(labels, "parent_asin").groupBy("user_id").agg(F.min("label").alias("label"))
        from_users = (
            edges.join(user_labels, "user_id").groupBy("parent_asin").agg(F.min("label").alias("user_label"))
        )
        updated = (
            labels.join(from_users, "parent_asin", "left")
            .select(
                "parent_asin",
                F.least(F.col("label"), F.coalesce(F.col("user_label"), F.col("label"))).alias("label"),
                (F.col("user_label") < F.col("label")).alias("_changed"),
            )
            .checkpoint(eager=True)
        )
        rounds += 1
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0 or (max_rounds is not None and rounds >= max_rounds):
            break
    user_labels = edges.join(labels, "parent_asin").groupBy("user_id").agg(F.min("label").alias("label"))
    users_per = user_labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_users"))
    products_per = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_products"))
    return (
        labels.join(products_per, "label")
        .join(users_per, "label", "left")
        .select(
            "parent_asin",
            F.col("label").alias("component_id"),
            "component_products",
            F.coalesce(F.col("component_users"), F.lit(0)).cast("bigint").alias("component_users"),
        )
    )
