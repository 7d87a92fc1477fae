"""Most reviewed products of a review stream with bounded memory.

A mergeable Misra-Gries summary of at most ``capacity`` counters is folded
with each micro-batch: the batch's exact per-product counts (a partially
aggregated group-by) are added to the stored counters, and when more than
``capacity`` products remain, the (capacity+1)-th largest count is subtracted
from all and non-positive counters are dropped. The total subtracted so far,
``slack``, bounds the undercount of every product and is kept in a row of its
own, without a product, as no counter may be left. So ``count + slack`` is an
estimate that never falls below the true count and exceeds it by at most
n / (capacity + 1) for n reviews.

The summary is a table of at most ``capacity`` + 1 rows written per batch under
the query's folder; a replayed batch id is skipped, so a restart never counts
a batch twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.operators.cleaning import clean_reviews
from reviewforge.session import shared_dir


class HeavyHitterSummary:
    def __init__(self, path: str, capacity: int = 2000):
        self.path = path
        self.capacity = capacity

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p

    def last_batch(self, spark: SparkSession) -> int | None:
        fs, p = self._fs(spark)
        if not fs.exists(p):
            return None
        ids = [
            int(s.getPath().getName().split("=")[1])
            for s in fs.listStatus(p)
            if s.isDirectory() and s.getPath().getName().startswith("batch=")
            and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
        ]
        return max(ids) if ids else None

    def read(self, spark: SparkSession) -> DataFrame:
        """The current counters: (parent_asin, count, slack)."""
        return self._stored(spark).filter(F.col("parent_asin").isNotNull())

    def _stored(self, spark: SparkSession) -> DataFrame:
        last = self.last_batch(spark)
        if last is None:
            return spark.createDataFrame([], "parent_asin string, count bigint, slack bigint")
        return spark.read.parquet(os.path.join(self.path, f"batch={last}"))

    def fold(self, batch: DataFrame, batch_id: int, config: FeatureConfig = DEFAULT_CONFIG) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        last = self.last_batch(spark)
        if last is not None and batch_id <= last:
            return
        current = self.read(spark)
        slack = self._stored(spark).agg(F.max("slack")).first()[0] or 0
        counts = clean_reviews(batch, config).groupBy("parent_asin").agg(F.count(F.lit(1)).alias("count"))
        combined = (
            current.select("parent_asin", "count")
            .unionByName(counts)
            .groupBy("parent_asin")
            .agg(F.sum("count").alias("count"))
            .checkpoint(eager=True)
        )
        cutoff_row = combined.orderBy(F.col("count").desc()).limit(self.capacity + 1).agg(
            F.count(F.lit(1)).alias("n"), F.min("count").alias("c")
        ).first()
        cut = cutoff_row["c"] if cutoff_row["n"] > self.capacity else 0
        kept = combined.filter(F.col("count") > F.lit(cut)).select(
            "parent_asin", (F.col("count") - F.lit(cut)).alias("count"), F.lit(slack + cut).cast("bigint").alias("slack")
        )
        total = spark.createDataFrame([(None, 0, slack + cut)], "parent_asin string, count bigint, slack bigint")
        kept.unionByName(total).coalesce(1).write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def top(self, spark: SparkSession, k: int = 20) -> DataFrame:
        est = self.read(spark).select("parent_asin", (F.col("count") + F.col("slack")).alias("est_reviews"))
        return est.orderBy(F.col("est_reviews").desc(), F.col("parent_asin")).limit(k)


def run_heavy_hitters(
    spark: SparkSession,
    source: str,
    work_dir: str,
    capacity: int = 2000,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> HeavyHitterSummary:
    from reviewforge.streaming.pipelines import review_records_stream, start_query

    summary = HeavyHitterSummary(os.path.join(work_dir, "summary"), capacity)
    stream = review_records_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: summary.fold(df, batch_id))
    query = start_query(writer, os.path.join(work_dir, "checkpoint"), once)
    if once:
        query.awaitTermination()
    return summary
