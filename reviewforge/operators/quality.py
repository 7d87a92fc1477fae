"""Data-quality reports: redeliveries, edits, timestamp problems, duplicate keys,
and invariants of a finished feature build.

Every report is a grouped aggregate with map-side partial aggregation, so hot
keys cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.functions.columns import epoch_millis, single_precision

MILLIS_PER_DAY = 86_400_000


def _row_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def review_redeliveries(review_records: DataFrame) -> DataFrame:
    """Sets of review rows identical in every column (NULL equal to NULL) with 2+ copies.

    Only a 64-bit hash of each row is shuffled to find hashes seen twice; the
    full rows (texts included) are shuffled only for those candidates, where
    an exact grouping on every column gives the sets and their sizes.
    """
    hashed = review_records.withColumn("_h", _row_hash(review_records))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi").drop("_h")
    groups = candidates.groupBy(*review_records.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("user_id", "parent_asin", "timestamp", "received_at", "copies")


def dedup_review_edits(valid_records: DataFrame) -> DataFrame:
    """One current version per (user_id, parent_asin, timestamp) of valid review records.

    ``valid_records`` are the stored rows that pass the review validity test,
    with their stored columns. The current version has the latest received_at,
    then the higher rating, then the greater text (NULL lowest). A NULL
    timestamp is keyed as 0.
    """
    rows = valid_records.select(
        "user_id",
        "parent_asin",
        F.coalesce(F.col("timestamp"), F.lit(0).cast("bigint")).alias("timestamp"),
        single_precision("rating").alias("rating"),
        "title",
        "text",
        "asin",
        "verified_purchase",
        "helpful_vote",
        "received_at",
    )
    payload = F.struct("rating", "title", "text", "asin", "verified_purchase", "helpful_vote", "received_at")
    # Remaining ties (same arrival, rating and text) go to the greater other
    # columns, NULL lowest, so the pick never depends on row order.
    order = F.struct("received_at", "rating", "text", "title", "asin", "verified_purchase", "helpful_vote")
    latest = rows.groupBy("user_id", "parent_asin", "timestamp").agg(
        F.max_by(payload, order).alias("_v"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "user_id",
        "parent_asin",
        "timestamp",
        "_v.rating",
        "_v.title",
        "_v.text",
        "_v.asin",
        "_v.verified_purchase",
        "_v.helpful_vote",
        "_v.received_at",
        "versions",
    )


def timestamp_problem(timestamp: str = "timestamp", received_at: str = "received_at"):
    """The first timestamp problem of a review row, or 'ok'."""
    ts = F.col(timestamp)
    received_ms = epoch_millis(received_at)
    return (
        F.when(ts.isNull(), "null")
        .when(ts == 0, "zero")
        .when(ts < 0, "negative")
        .when(ts < F.lit(100_000_000_000), "seconds")
        .when(ts > received_ms, "future")
        .when(received_ms - ts > F.lit(30 * MILLIS_PER_DAY), "late")
        .otherwise("ok")
    )


def suspect_timestamps(review_records: DataFrame) -> DataFrame:
    """Review rows counted by the kind of timestamp problem they have."""
    return review_records.groupBy(timestamp_problem().alias("category")).agg(F.count(F.lit(1)).alias("reviews"))


def catalog_duplicate_keys(catalog_records: DataFrame) -> DataFrame:
    """Product keys listed more than once, with their row and distinct-version counts."""
    keyed = catalog_records.filter(F.col("parent_asin").isNotNull())
    # Whole rows are grouped only for keys listed more than once.
    repeated = keyed.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= 2)
    keyed = keyed.join(repeated.select("parent_asin"), "parent_asin", "left_semi")
    versions = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy("parent_asin").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )
    return per_key.filter(F.col("row_count") >= 2).select(
        "parent_asin",
        F.col("row_count").cast("bigint").alias("row_count"),
        "distinct_versions",
        (F.col("distinct_versions") == 1).alias("identical"),
    )


def feature_output_checks(
    catalog_kept: int,
    catalog_removed: int,
    catalog_malformed: int,
    catalog_rows: int,
    clean_review_count: int,
    user_stats: DataFrame,
    product_features: DataFrame,
    popularity_scale: float = 0.01,
) -> DataFrame:
    """Five invariants of a finished build, one row per check with its violations.

    ``catalog_kept`` and ``clean_review_count`` are rows of the written tables, the other counts come from the
    inputs; the feature tables are read back from where they were written. A correct build has zero violations everywhere.
    """
    spark = user_stats.sparkSession
    user_sum = user_stats.agg(F.coalesce(F.sum("user_review_count"), F.lit(0))).first()[0]
    pf = product_features
    recency_bad = ~(
        ((F.col("recency_score") == 0) & (F.col("review_count") == 0))
        | ((F.col("recency_score") >= 0.5) & (F.col("recency_score") <= 1.0) & (F.col("review_count") > 0))
    )
    expected = F.col("review_count").cast("double") * F.col("avg_user_rating") * F.lit(popularity_scale)
    popularity_bad = F.abs(F.col("popularity_score") - expected) > F.lit(1e-9) * F.greatest(
        F.abs(expected), F.lit(1e-300)
    )
    row = pf.agg(
        F.count(F.lit(1)).alias("rows"),
        # A missing score makes the comparison NULL, which is a violation too.
        F.count_if(F.coalesce(recency_bad, F.lit(True))).alias("recency"),
        F.count_if(F.coalesce(popularity_bad, F.lit(True))).alias("popularity"),
    ).first()
    checks = [
        ("counts_balance", abs(catalog_rows - (catalog_kept + catalog_removed + catalog_malformed))),
        ("user_counts_sum", abs(int(user_sum) - clean_review_count)),
        ("one_row_per_catalogue_row", abs(row["rows"] - catalog_kept)),
        ("recency_range", row["recency"]),
        ("popularity_formula", row["popularity"]),
    ]
    return spark.createDataFrame(checks, "check_name string, violations bigint")
