"""Product ratings in which reviewers who keep disagreeing with everyone else count less."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.session import shared_dir


def trusted_product_ratings(clean_reviews: DataFrame, rounds: int = 10) -> DataFrame:
    """Per product: number of reviews, plain mean, and the mean weighted by how well its reviewers agree with others.

    A reviewer's weight is 1 / (1 + d), with d the mean squared distance of their ratings from the weighted means. Both
    are computed in turns, ``rounds`` times, from sums per reviewer and product; reviews are read once. Each round's
    weights are checkpointed.
    """
    shared_dir(clean_reviews.sparkSession)
    rating = F.col("rating").cast("double")
    sums = clean_reviews.groupBy("user_id", "parent_asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")
    ).checkpoint()
    weights = sums.select("user_id", F.lit(1.0).alias("weight")).distinct()
    for i in range(rounds):
        weighted = sums.join(weights, "user_id")
        products = weighted.groupBy("parent_asin").agg(
            F.sum("n").alias("reviews"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
            (F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * F.col("n"))).alias("trusted_rating"),
        )
        if i < rounds - 1:
            mean = F.col("trusted_rating")
            distance = F.sum(F.col("squares") - 2 * mean * F.col("total") + F.col("n") * mean * mean) / F.sum("n")
            weights = sums.join(products, "parent_asin").groupBy("user_id").agg((1 / (1 + F.greatest(distance, F.lit(0.0)))).alias("weight")).checkpoint()
    return products
