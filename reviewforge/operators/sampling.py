"""Repeatable Bernoulli sample of reviews with a row cap.

Spark's ``DataFrame.sample`` seeds one generator per partition, so the rows it
picks change with the number and boundaries of input splits, which differ
between a laptop and a cluster. Here each row draws a pseudo-random number from
a 64-bit hash of the seed, its contents and its number among equal rows: the same
input and seed give the same sample on any cluster, and equal rows are drawn
independently. Only hashes are shuffled to number equal rows; the cap keeps the
smallest draws, and the rows behind them are then looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig


def uniform_draw(seed: int, *columns: str) -> Column:
    """A number in [0, 1] that is a fixed function of the seed and the columns."""
    return F.abs(F.xxhash64(F.lit(seed), *columns).cast("double")) / F.lit(float(2**63))


def sample_reviews(reviews: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """About ``sample_fraction`` of the reviews, at most ``sample_size`` rows."""
    content = F.xxhash64(*reviews.columns)
    copies = reviews.groupBy(content.alias("_content")).agg(F.count(F.lit(1)).alias("_copies"))
    draws = copies.select("_content", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")).alias("_copy"))
    draws = draws.withColumn("_draw", uniform_draw(config.sample_seed, "_content", "_copy"))
    if config.sample_fraction < 1:
        draws = draws.filter(F.col("_draw") < config.sample_fraction)
    chosen = draws.orderBy("_draw", "_content", "_copy").limit(config.sample_size)
    times = chosen.groupBy("_content").agg(F.count(F.lit(1)).alias("_times"))
    rows = reviews.withColumn("_content", content).join(times, "_content").dropDuplicates(["_content"])
    return rows.withColumn("_time", F.explode(F.sequence(F.lit(1).cast("bigint"), "_times"))).select(*reviews.columns)
