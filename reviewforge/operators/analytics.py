"""Reports over clean reviews and kept catalogue rows.

Design rules used throughout:

* Reviews are aggregated per product *before* they meet the catalogue, so a
  product holding a large share of all reviews is one row on the join side.
* Top-k per group is ``row_number`` over a window followed by a rank filter;
  Spark inserts a partial per-task group limit before the shuffle, so a huge
  group sends at most k rows per task.
* Divisions use ``try_divide`` so an empty group gives NULL rather than an
  error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.functions.columns import utc_month


def _key_stats(clean_reviews: DataFrame) -> DataFrame:
    """Per product: number of clean reviews and the sum of their ratings."""
    return clean_reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )


def category_store_rollup(clean_reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Review volume and mean rating by (category, store), by category, and overall.

    Each clean review is paired with every kept catalogue row of its product.
    Pairing happens on per-product totals, and the roll-up is one grouping-sets
    aggregate whose grouping id tells a subtotal from a NULL category.
    """
    paired = metadata.select("parent_asin", "main_category", "store").join(_key_stats(clean_reviews), "parent_asin")
    rolled = paired.rollup("main_category", "store").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("parent_asin").alias("products"),
        F.sum("n_reviews").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_reviews")).alias("avg_rating"),
    )
    level = F.when(F.col("_gid") == 0, "category_store").when(F.col("_gid") == 1, "category").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "main_category",
        "store",
        F.col("products").cast("bigint").alias("products"),
        F.col("reviews").cast("bigint").alias("reviews"),
        "avg_rating",
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group in the given order, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k).withColumn(
        rank_name, F.col(rank_name).cast("int")
    )


def top_products_per_category(
    clean_reviews: DataFrame, metadata: DataFrame, k: int = 10, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The k most popular products of each category by review_count x avg_rating x scale."""
    candidates = metadata.select("main_category", "parent_asin").distinct()
    stats = _key_stats(clean_reviews)
    scored = candidates.join(stats, "parent_asin", "left").select(
        "main_category",
        "parent_asin",
        F.coalesce(F.col("n_reviews"), F.lit(0)).alias("review_count"),
        F.coalesce(F.try_divide(F.col("rating_sum"), F.col("n_reviews")), F.lit(0.0)).alias("_avg"),
    )
    scored = scored.withColumn(
        "popularity_score",
        F.col("review_count").cast("double") * F.col("_avg") * F.lit(float(config.popularity_scale)),
    )
    ranked = top_k_per_group(
        scored, ["main_category"], [F.col("popularity_score").desc(), F.col("parent_asin").asc()], k
    )
    return ranked.select("main_category", "rank", "parent_asin", "popularity_score", "review_count")


def most_helpful_reviews(clean_reviews: DataFrame, k: int = 3) -> DataFrame:
    """The k most helpful clean reviews of each product."""
    order = [
        F.col("helpful_vote").desc(),
        F.col("timestamp").desc(),
        F.col("user_id").asc(),
        F.col("text").asc(),
        F.col("rating").desc(),
        F.col("title").asc(),
    ]
    ranked = top_k_per_group(clean_reviews, ["parent_asin"], order, k)
    return ranked.select("parent_asin", "rank", "user_id", "timestamp", "helpful_vote", "rating", "title", "text")


def price_band(price_clean: str | Column = "price_clean") -> Column:
    """Price band of a cleaned price; upper bounds are inclusive and 0.0 means no valid price."""
    p = F.col(price_clean) if isinstance(price_clean, str) else price_clean
    return (
        F.when(p == 0.0, "none")
        .when(p <= 10, "0-10")
        .when(p <= 25, "10-25")
        .when(p <= 50, "25-50")
        .when(p <= 100, "50-100")
        .otherwise("100+")
    )


def price_band_stats(clean_reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Catalogue rows, reviewed rows, reviews and mean product rating per price band."""
    rows = metadata.select("parent_asin", price_band().alias("band")).join(
        _key_stats(clean_reviews), "parent_asin", "left"
    )
    reviewed = F.col("n_reviews").isNotNull()
    return rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("catalogue_rows"),
        F.count_if(reviewed).alias("reviewed_rows"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.avg(F.try_divide(F.col("rating_sum"), F.col("n_reviews"))).alias("avg_user_rating"),
    )


def store_summary(clean_reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per store: products listed, their reviews, mean rating and mean valid price.

    A product listed several times by one store counts its reviews once for it.
    """
    per_listing = metadata.groupBy("store", "parent_asin").agg(
        F.sum(F.when(F.col("price_clean") > 0, F.col("price_clean"))).alias("_price_sum"),
        F.count_if(F.col("price_clean") > 0).alias("_price_n"),
    )
    joined = per_listing.join(_key_stats(clean_reviews), "parent_asin", "left")
    return joined.groupBy("store").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_reviews")).alias("avg_rating"),
        F.try_divide(F.sum("_price_sum"), F.sum("_price_n")).alias("mean_price"),
    )


def product_rating_histogram(clean_reviews: DataFrame) -> DataFrame:
    """Per product and rating value: number of reviews and their share of the product's reviews."""
    counts = clean_reviews.groupBy("parent_asin", "rating").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("parent_asin"))
    return counts.select("parent_asin", "rating", "reviews", (F.col("reviews") / total).alias("share"))


def monthly_product_trend(clean_reviews: DataFrame) -> DataFrame:
    """Per product and UTC month: reviews, mean rating and running total of reviews."""
    monthly = clean_reviews.groupBy("parent_asin", utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
    )
    running = Window.partitionBy("parent_asin").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_reviews", F.sum("reviews").over(running))


def verified_rating_gap(clean_reviews: DataFrame) -> DataFrame:
    """Per product with both kinds: mean rating of verified minus unverified reviews."""
    verified = F.coalesce(F.col("verified_purchase"), F.lit(False))
    per = clean_reviews.groupBy("parent_asin").agg(
        F.count_if(verified).alias("verified_reviews"),
        F.count_if(~verified).alias("unverified_reviews"),
        F.avg(F.when(verified, F.col("rating"))).alias("verified_avg"),
        F.avg(F.when(~verified, F.col("rating"))).alias("unverified_avg"),
    )
    both = per.filter((F.col("verified_reviews") > 0) & (F.col("unverified_reviews") > 0))
    return both.withColumn("gap", F.col("verified_avg") - F.col("unverified_avg"))


def catalog_vs_review_rating(clean_reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each reviewed catalogue row's displayed rating beside what its clean reviews say."""
    stats = _key_stats(clean_reviews)
    joined = metadata.select("parent_asin", "average_rating", "rating_number").join(stats, "parent_asin")
    avg = F.col("rating_sum") / F.col("n_reviews")
    return joined.select(
        "parent_asin",
        "average_rating",
        "rating_number",
        avg.alias("avg_user_rating"),
        F.col("n_reviews").alias("review_count"),
        (avg - F.col("average_rating").cast("double")).alias("rating_diff"),
    )


def user_rating_deviation(clean_reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, mean of (rating - product mean rating) and distinct products.

    Product means are joined back onto reviews by key; adaptive execution
    splits the partition of a very popular product when it is skewed.
    """
    means = _key_stats(clean_reviews).select(
        "parent_asin", (F.col("rating_sum") / F.col("n_reviews")).alias("_product_mean")
    )
    dev = clean_reviews.select("user_id", "parent_asin", "rating").join(means, "parent_asin")
    return dev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double") - F.col("_product_mean")).alias("mean_deviation"),
        F.count_distinct("parent_asin").alias("products"),
    )


def user_review_span(clean_reviews: DataFrame) -> DataFrame:
    """Per reviewer: first and last review day, days between, active days and products."""
    per = clean_reviews.groupBy("user_id").agg(
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
        F.count_distinct("review_date").alias("active_days"),
        F.count_distinct("parent_asin").alias("products"),
    )
    return per.select(
        "user_id",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
        "active_days",
        "products",
    )


def daily_review_counts(clean_reviews: DataFrame) -> DataFrame:
    """Per review day: reviews, distinct reviewers, distinct products and mean rating."""
    return clean_reviews.groupBy("review_date").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("parent_asin").alias("products"),
        F.avg("rating").alias("avg_rating"),
    )


def distinct_reviewers_approx(clean_reviews: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Per product: exact review count and a HyperLogLog++ estimate of distinct reviewers.

    The sketch is a fixed-size aggregation buffer (about 3 KB at 2 % relative
    error), merged map-side, so a product with millions of reviewers costs the
    same shuffle as one with ten.
    """
    return clean_reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", relative_sd).alias("approx_users"),
    )


def review_length_percentiles_approx(clean_reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per review year: exact count and approximate median and 90th percentile of text length."""
    year = F.year(F.col("review_date")).alias("review_year")
    length = F.char_length(F.coalesce(F.col("text"), F.lit("")))
    per = clean_reviews.groupBy(year).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.percentile_approx(length, [0.5, 0.9], accuracy).alias("_p"),
    )
    return per.select(
        F.col("review_year").cast("int").alias("review_year"),
        "reviews",
        F.col("_p")[0].cast("int").alias("p50_length"),
        F.col("_p")[1].cast("int").alias("p90_length"),
    )


def unreviewed_products(clean_reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Kept catalogue rows whose product has no clean review (the cold-start set)."""
    reviewed = clean_reviews.select("parent_asin").distinct()
    return metadata.join(reviewed, "parent_asin", "left_anti").select(
        "parent_asin", "title", "main_category", "price_clean"
    )


def orphan_reviews(clean_reviews: DataFrame, metadata: DataFrame) -> DataFrame:
    """Products with clean reviews but no kept catalogue row, with review and user counts."""
    per = clean_reviews.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    return per.join(metadata.select("parent_asin").distinct(), "parent_asin", "left_anti")
