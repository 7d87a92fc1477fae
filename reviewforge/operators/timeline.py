"""What came before each review: running totals, and sessions of one reviewer.

Both look back along the reviews of one key, and a single product or reviewer can
have a large share of all reviews. So time is cut into days. Each day of a key is
worked on separately, and one row a day carries over what the days before it add.
No task has to read all reviews of a key in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewforge.functions.columns import MILLIS_PER_DAY

SECONDS_PER_DAY = 86_400


def add_totals_before(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """Add <name>_reviews_before and <name>_rating_before: number and mean rating of the key's earlier reviews.

    Earlier means a smaller ``timestamp``; reviews of the same moment don't count for each other. Without
    earlier reviews the number is 0 and the mean NULL.
    """
    rows = reviews.withColumn("_day", F.floor(F.col("timestamp") / MILLIS_PER_DAY))
    per_day = rows.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_sum"))
    days_before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select(
        key, "_day", F.sum("_n").over(days_before).alias("_n"), F.sum("_sum").over(days_before).alias("_sum")
    )
    that_day = Window.partitionBy(key, "_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    number = zero(F.col("_n")) + F.count(F.lit(1)).over(that_day)
    total = zero(F.col("_sum")) + zero(F.sum(F.col("rating").cast("double")).over(that_day))
    counted = rows.join(carried, [key, "_day"]).withColumns({"_before": number, "_total": total})
    return counted.select(
        *reviews.columns,
        F.col("_before").alias(f"{name}_reviews_before"),
        F.when(F.col("_before") > 0, F.col("_total") / F.col("_before")).alias(f"{name}_rating_before"),
    )


def review_prior_history(clean_reviews: DataFrame) -> DataFrame:
    """Each clean review with what was known of its product and its reviewer before it."""
    reviews = clean_reviews.select("user_id", "parent_asin", "timestamp", "rating")
    return add_totals_before(add_totals_before(reviews, "parent_asin", "product"), "user_id", "user")


def rating_shift_points(clean_reviews: DataFrame) -> DataFrame:
    """Per product, the moment that splits its reviews into the two most different parts.

    The strength of a split grows with the gap between the mean ratings before and after, and with the number of
    reviews on the smaller side. Ties go to the earliest moment. Reviews without a positive timestamp don't count.
    """
    reviews = clean_reviews.filter("timestamp > 0").select("parent_asin", "timestamp", "rating")
    totals = reviews.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    splits = add_totals_before(reviews, "parent_asin", "split").filter("split_reviews_before > 0").join(totals, "parent_asin")
    splits = splits.withColumnsRenamed({"split_reviews_before": "reviews_before", "split_rating_before": "rating_before"})
    after = F.col("n") - F.col("reviews_before")
    splits = splits.withColumns({"reviews_after": after, "rating_after": (F.col("total") - F.col("rating_before") * F.col("reviews_before")) / after})
    size = F.sqrt(F.col("reviews_before") * F.col("reviews_after") / F.col("n"))
    splits = splits.withColumn("strength", F.round(F.abs(F.col("rating_after") - F.col("rating_before")) * size, 6)).filter("strength > 0")
    columns = [F.col("timestamp").alias("shift_at"), "reviews_before", "rating_before", "reviews_after", "rating_after", "strength"]
    best = splits.groupBy("parent_asin").agg(F.max_by(F.struct(*columns), F.struct("strength", -F.col("timestamp"))).alias("best"))
    return best.select("parent_asin", "best.*")


def reviewer_sessions(arrivals: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Sessions of each reviewer: reviews that arrive less than ``gap_seconds`` after the one before.

    Takes user_id, parent_asin and received_at. Per session: first and last arrival, the seconds between
    them, the number of reviews and the distinct products in order.
    """
    gap = gap_seconds * 1_000_000
    rows = arrivals.select("user_id", "parent_asin", F.unix_micros("received_at").alias("at"))
    rows = rows.withColumn("day", F.floor(F.col("at") / (SECONDS_PER_DAY * 1_000_000)))
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    rows = rows.withColumn("before", F.lag("at").over(in_day))
    rows = rows.withColumn("start", F.when(F.col("at") - F.col("before") >= gap, F.col("at")))

    # Whether a day's first review opens a session depends on the last one of an earlier day.
    days = rows.groupBy("user_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("start").alias("start"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = F.lag("last").over(by_day)
    days = days.withColumn("opens", F.when(before.isNull() | (F.col("first") - before >= gap), F.col("first")))
    latest = F.max(F.coalesce("start", "opens")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user_id", "day", F.coalesce("opens", latest).alias("open"))

    latest = F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    sessions = rows.withColumn("latest", latest).join(days, ["user_id", "day"])
    found = sessions.groupBy("user_id", F.coalesce("latest", "open").alias("start")).agg(
        F.max("at").alias("end"), F.count(F.lit(1)).alias("reviews"), F.sort_array(F.collect_set("parent_asin")).alias("products")
    )
    return found.select(
        "user_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        ((F.col("end") - F.col("start")) / 1_000_000).alias("length_seconds"),
        "reviews",
        "products",
    )
