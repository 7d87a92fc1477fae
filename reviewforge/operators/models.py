"""Models trained on the feature tables with MLlib's distributed estimators.

Both reuse the job's text features (tokenizer, 1000-bucket hashing, IDF), so a
model sees exactly the vectors the feature tables hold.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.operators import text
from reviewforge.operators.ranking import number_rows
from reviewforge.functions.shipping import ship_with_tasks
from reviewforge.session import shared_dir


def review_split(seed: int = 42, holdout: float = 0.2) -> F.Column:
    """True for held-out reviews: a fixed hash of the review identity, so the split never moves."""
    h = F.xxhash64(F.lit(seed), F.col("user_id"), F.col("parent_asin"), F.col("timestamp"), F.col("text"))
    return F.pmod(h, F.lit(10_000)) < F.lit(int(holdout * 10_000))


def rating_from_text(
    clean_reviews: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, max_iter: int = 50, reg: float = 0.3
) -> DataFrame:
    """Train a logistic regression of 'rating >= 4' on review text TF-IDF; score held-out reviews.

    Returns one row per held-out review with its label, the predicted
    probability of a positive review and the predicted label.
    """
    rows = clean_reviews.select(
        "user_id",
        "parent_asin",
        "timestamp",
        "text",
        (F.col("rating") >= 4.0).cast("double").alias("label"),
        review_split().alias("held_out"),
    )
    terms = text.add_term_frequencies(text.add_tokens(rows, "text"), config)
    train = terms.filter(~F.col("held_out"))
    idf = text.fit_idf(train, out="features")
    model = LogisticRegression(maxIter=max_iter, regParam=reg, featuresCol="features", labelCol="label").fit(
        idf.transform(train)
    )
    scored = model.transform(idf.transform(terms.filter(F.col("held_out"))))
    return scored.select(
        "user_id",
        "parent_asin",
        "timestamp",
        "label",
        vector_to_array("probability")[1].alias("positive_probability"),
        "prediction",
    )


def product_text_clusters(metadata: DataFrame, k: int = 20, seed: int = 42, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Group kept catalogue rows into k topical clusters by k-means on their TF-IDF vectors; no rows give none."""
    if metadata.isEmpty():
        return metadata.select("parent_asin", "title", F.lit(0).alias("cluster"))
    term_rows = text.product_term_frequencies(metadata, config)
    vectors = text.fit_idf(term_rows, config=config).transform(term_rows)
    model = KMeans(k=k, seed=seed, featuresCol="tfidf_features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("parent_asin", "title", F.col("cluster").cast("int").alias("cluster"))


def dense_ids(values: DataFrame, column: str, id_name: str) -> DataFrame:
    """Give each distinct value of ``column`` an integer id 0..n-1, without collecting the values.

    The distinct values are checkpointed so both passes see the same rows in the
    same partitions; a count per partition (one row per partition, a bound set
    by the partitioning) turns into offsets that are broadcast back.
    """
    distinct = values.select(column).distinct().checkpoint(eager=True)
    return number_rows(distinct, id_name).withColumn(id_name, F.col(id_name).cast("int"))


def _top_scores(k: int):
    """A cogrouped pandas step: for each user of a chunk, its best items of one item block.

    Each user keeps ``k`` plus its number of reviewed products, so that after
    reviewed products are removed at least ``k`` remain whenever the block
    allows.
    """
    import numpy as np
    import pandas as pd

    def run(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []}).astype(
                {"user": "int32", "item": "int32", "score": "float64"}
            )
        u = np.stack(users["features"].to_numpy()).astype(np.float64)
        v = np.stack(items["features"].to_numpy()).astype(np.float64)
        item_ids = items["item"].to_numpy()
        rows_per_tile = max(1, 10_000_000 // len(item_ids))
        out_users, out_items, out_scores = [], [], []
        for row, (user, seen) in enumerate(zip(users["user"].to_numpy(), users["_seen"].to_numpy())):
            if row % rows_per_tile == 0:
                tile = u[row : row + rows_per_tile] @ v.T
            scores = tile[row % rows_per_tile]
            keep = min(k + int(seen), len(item_ids))
            # The best of the first items set a floor, which few of the others reach.
            first = scores[: max(keep, len(item_ids) // 50)]
            near = np.flatnonzero(scores >= np.partition(first, len(first) - keep)[len(first) - keep])
            best = near[np.argpartition(-scores[near], keep - 1)[:keep]]
            out_users.append(np.full(keep, user, dtype=np.int32))
            out_items.append(item_ids[best].astype(np.int32))
            out_scores.append(scores[best])
        return pd.DataFrame(
            {"user": np.concatenate(out_users), "item": np.concatenate(out_items), "score": np.concatenate(out_scores)}
        )

    return run


def blocked_top_unseen(
    user_factors: DataFrame,
    item_factors: DataFrame,
    seen: DataFrame,
    k: int = 10,
    users_per_chunk: int = 50_000,
    items_per_block: int = 200_000,
) -> DataFrame:
    """Per user, the k items with the highest factor dot product among items the user has not seen.

    ``user_factors`` (user, features), ``item_factors`` (item, features) and
    ``seen`` (user, item). Returns (user, item, score, rank). Each item row is sent
    to every user chunk and each user row to every item block, so both are large; a
    task scores a few users at a time.
    """
    import math

    from pyspark.sql import Window

    degree = seen.groupBy("user").agg(F.count(F.lit(1)).alias("_seen"))
    cores = seen.sparkSession.sparkContext.defaultParallelism
    user_chunks = max(2 * cores, math.ceil(user_factors.count() / users_per_chunk))
    item_blocks = max(1, math.ceil(item_factors.count() / items_per_block))
    user_rows = (
        user_factors.join(degree, "user", "left")
        .fillna({"_seen": 0})
        .withColumn("_uc", F.pmod(F.col("user"), F.lit(user_chunks)))
        .withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
    )
    item_rows = item_factors.withColumn("_ib", F.pmod(F.col("item"), F.lit(item_blocks))).withColumn(
        "_uc", F.explode(F.sequence(F.lit(0), F.lit(user_chunks - 1)))
    )
    candidates = (
        user_rows.groupBy("_uc", "_ib")
        .cogroup(item_rows.groupBy("_uc", "_ib"))
        .applyInPandas(_top_scores(k), "user int, item int, score double")
    )
    unseen = candidates.join(seen.select("user", "item"), ["user", "item"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    return unseen.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def als_recommendations(
    clean_reviews: DataFrame,
    k: int = 10,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.1,
    seed: int = 42,
    users_per_chunk: int = 50_000,
    items_per_block: int = 200_000,
) -> DataFrame:
    """Top-k products each reviewer has not reviewed, from an explicit-rating ALS model.

    Ratings are the mean clean rating per (reviewer, product). Scoring is a
    blocked product of the factor matrices: users are cut into chunks and items
    into blocks, each user row is sent to every item block and each item row to
    every user chunk, and one cogrouped task scores a chunk against a block with
    numpy, keeping only each user's best candidates. No pair row is shuffled
    and no task holds more than one chunk and one block.
    """
    from pyspark.ml.recommendation import ALS

    shared_dir(clean_reviews.sparkSession)
    ratings = clean_reviews.filter(F.col("user_id") != "").groupBy("user_id", "parent_asin").agg(
        F.avg("rating").alias("rating")
    )
    users = dense_ids(ratings, "user_id", "user")
    items = dense_ids(ratings, "parent_asin", "item")
    coded = ratings.join(users, "user_id").join(items, "parent_asin").checkpoint(eager=True)
    model = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
        coldStartStrategy="drop", seed=seed,
    ).fit(coded)
    top = blocked_top_unseen(
        model.userFactors.select(F.col("id").alias("user"), "features"),
        model.itemFactors.select(F.col("id").alias("item"), "features"),
        coded.select("user", "item"),
        k,
        users_per_chunk,
        items_per_block,
    )
    return top.join(users, "user").join(items, "item").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "parent_asin", F.col("score").cast("double").alias("score")
    )


ship_with_tasks(__name__)
