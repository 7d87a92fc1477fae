"""The batch feature job: clean inputs in, five Parquet feature tables out.

Tables written under one output folder:

* ``reviews`` — clean reviews with their day;
* ``metadata`` — kept catalogue rows with ``price_clean``;
* ``product_features`` — one row per kept catalogue row with review statistics,
  popularity and the TF-IDF vector of its text;
* ``user_stats`` — per-reviewer count and mean rating;
* ``sample_reviews`` — a repeatable 10 % sample of clean reviews, at most 1000 rows.

The clean reviews and catalogue are persisted once and reused by every output.
Each table is first written to a staging folder and then moved into place with
a rename, so a reader sees either the previous complete table or the new one,
never a half-written one, and a job restarted after a stop simply rewrites the
staging folder and publishes again.

Run it from the command line with ``python -m reviewforge.plans.feature_job``.
"""

from __future__ import annotations

import argparse
import os
import sys
import uuid
from dataclasses import fields

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.config import COMPACT_FILE_CAPS, DEFAULT_CONFIG, FeatureConfig
from reviewforge.operators.cleaning import (
    CLEAN_METADATA_COLUMNS,
    CLEAN_REVIEW_COLUMNS,
    add_review_date,
    clean_catalog,
    clean_metadata,
    clean_reviews,
    is_valid_review,
)
from reviewforge.operators.products import product_features
from reviewforge.operators.sampling import sample_reviews
from reviewforge.operators.stats import product_review_stats, user_stats
from reviewforge.operators.text import fit_idf, product_term_frequencies
from reviewforge.functions.columns import price_converts
from reviewforge.sources import json_lines

TABLE_NAMES = ["reviews", "metadata", "product_features", "user_stats", "sample_reviews"]
SUMMARY_COLUMNS = [
    "reviews_loaded",
    "reviews_kept",
    "products_loaded",
    "products_kept",
    "product_rows",
    "user_rows",
    "sample_rows",
]


def build_table(name: str, reviews: DataFrame, metadata: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One of the five tables from clean reviews and clean catalogue rows, with only the steps that it needs.

    Only ``product_features`` runs a job here: the IDF fit, a per-bucket document count reduced to
    ``tfidf_num_features`` numbers.
    """
    if name == "reviews":
        return reviews
    if name == "metadata":
        return metadata
    if name == "user_stats":
        return user_stats(reviews)
    if name == "sample_reviews":
        return sample_reviews(reviews, config)
    if name != "product_features":
        raise ValueError(f"no table {name!r}; there are {', '.join(TABLE_NAMES)}")
    term_rows = product_term_frequencies(metadata, config)
    with_vectors = fit_idf(term_rows, config=config).transform(term_rows)
    return product_features(with_vectors, product_review_stats(reviews, config), config, carry=["tfidf_features"])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish_table(df: DataFrame, out_dir: str, name: str, max_files: int | None = None, run_id: str | None = None) -> str:
    """Write a table to ``out_dir/name`` so that readers never see it half-written.

    The rows go to a staging folder of this run (``out_dir/_staging/<run>/name``);
    the previous table is then moved into the run's staging folder, the new one
    renamed into place, and the run's staging folder removed. A run that stops
    part-way leaves earlier tables whole and its own staging folder behind;
    rerunning publishes every table again.
    """
    spark = df.sparkSession
    run_dir = os.path.join(out_dir, "_staging", run_id or uuid.uuid4().hex)
    staging = os.path.join(run_dir, name)
    final = os.path.join(out_dir, name)
    writer_input = df.repartition(max_files) if max_files else df
    writer_input.write.parquet(staging)

    fs, final_path = _hadoop_fs(spark, final)
    _, staging_path = _hadoop_fs(spark, staging)
    _, run_path = _hadoop_fs(spark, run_dir)
    if fs.exists(final_path):
        _, retired = _hadoop_fs(spark, os.path.join(run_dir, f"{name}.replaced"))
        if not fs.rename(final_path, retired):
            raise OSError(f"could not move {final} aside")
    if not fs.rename(staging_path, final_path):
        raise OSError(f"could not publish {final}")
    fs.delete(run_path, True)
    return final


def write_table(
    name: str, review_records: DataFrame, catalog_records: DataFrame, out_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> str:
    """Build and write one table from typed landing tables; other tables in the folder stay as they are."""
    table = build_table(name, clean_reviews(review_records, config), clean_catalog(catalog_records, config), config)
    return publish_table(table, out_dir, name)


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A written table: the newest one, or the one before while it is just being replaced."""
    fs, final = _hadoop_fs(spark, os.path.join(out_dir, name))
    _, aside = _hadoop_fs(spark, os.path.join(out_dir, "_staging", "*", f"{name}.replaced"))
    for _ in range(3):
        if fs.exists(final):
            break
        if found := fs.globStatus(aside):
            return spark.read.parquet(found[0].getPath().toString())
    return spark.read.parquet(final.toString())


def read_feature_tables(spark: SparkSession, out_dir: str, names: list[str] = TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: read_table(spark, out_dir, name) for name in names}


def table_row_counts(spark: SparkSession, out_dir: str, names: list[str] = TABLE_NAMES) -> DataFrame:
    """One row per written table with its row count, read back from the output folder."""
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in read_feature_tables(spark, out_dir, names).items()
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _summary(spark: SparkSession, out_dir: str, reviews_loaded: int, products_loaded: int) -> DataFrame:
    """The summary row; kept and written counts are read back from the published tables."""
    written = {row["table_name"]: row["row_count"] for row in table_row_counts(spark, out_dir).collect()}
    row = (
        reviews_loaded,
        written["reviews"],
        products_loaded,
        written["metadata"],
        written["product_features"],
        written["user_stats"],
        written["sample_reviews"],
    )
    return spark.createDataFrame([row], ", ".join(f"{c} bigint" for c in SUMMARY_COLUMNS))


def _run(
    spark: SparkSession,
    reviews: DataFrame,
    metadata: DataFrame,
    out_dir: str,
    input_counts,
    config: FeatureConfig,
    file_caps: dict[str, int] | None,
) -> DataFrame:
    reviews = reviews.persist(StorageLevel.MEMORY_AND_DISK)
    metadata = metadata.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        caps, run_id = file_caps or {}, uuid.uuid4().hex
        for name in TABLE_NAMES:
            publish_table(build_table(name, reviews, metadata, config), out_dir, name, caps.get(name), run_id)
        reviews_loaded, products_loaded = input_counts()
        return _summary(spark, out_dir, reviews_loaded, products_loaded)
    finally:
        reviews.unpersist()
        metadata.unpersist()


def run_typed_job(
    spark: SparkSession,
    review_records: DataFrame,
    catalog_records: DataFrame,
    out_dir: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    file_caps: dict[str, int] | None = None,
) -> DataFrame:
    """The feature job over typed landing tables; returns the one-row summary."""

    def input_counts():
        row = review_records.agg(F.count(F.lit(1))).first()
        cat = catalog_records.agg(F.count_if(price_converts("price"))).first()
        return row[0], cat[0]

    return _run(
        spark,
        clean_reviews(review_records, config),
        clean_catalog(catalog_records, config),
        out_dir,
        input_counts,
        config,
        file_caps,
    )


def run_json_job(
    spark: SparkSession,
    review_lines: DataFrame,
    catalog_lines: DataFrame,
    out_dir: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    file_caps: dict[str, int] | None = COMPACT_FILE_CAPS,
) -> DataFrame:
    """The feature job over raw JSON Lines text (a ``value`` column per line).

    Besides the five tables it writes ``quarantine_reviews`` and
    ``quarantine_catalog``: every input line that yields no clean review or no
    kept product, unchanged, with the first reason it fails and any other
    columns of the input (such as a line number or source file).
    """
    parsed_reviews = json_lines.parse_review_fields(review_lines, keep=())
    loaded_products = json_lines.parse_catalog_lines(catalog_lines, keep=())
    reviews = add_review_date(parsed_reviews.filter(is_valid_review(config))).select(*CLEAN_REVIEW_COLUMNS)
    metadata = clean_metadata(loaded_products, config).select(*CLEAN_METADATA_COLUMNS)

    def input_counts():
        return parsed_reviews.count(), loaded_products.count()

    summary = _run(spark, reviews, metadata, out_dir, input_counts, config, file_caps)
    run_id = uuid.uuid4().hex
    publish_table(json_lines.quarantine_review_lines(review_lines, config=config), out_dir, "quarantine_reviews", run_id=run_id)
    catalog_extra = [c for c in catalog_lines.columns if c != "value"]
    publish_table(
        json_lines.quarantine_catalog_lines(catalog_lines, keep=catalog_extra), out_dir, "quarantine_catalog", run_id=run_id
    )
    return summary


def parse_arguments(argv: list[str] | None = None) -> argparse.Namespace:
    """The job's options; every setting of :class:`FeatureConfig` is one, such as ``--min-rating 2``."""
    parser = argparse.ArgumentParser(description="Build the review feature tables.")
    parser.add_argument("--reviews", required=True, help="review input: JSON Lines files or a Parquet table")
    parser.add_argument("--metadata", required=True, help="catalogue input: JSON Lines files or a Parquet table")
    parser.add_argument("--out", required=True, help="output folder for the five tables")
    parser.add_argument("--input-format", choices=["jsonl", "parquet"], default="jsonl")
    parser.add_argument("--compact", action="store_true", help="cap output files at 4, 2, 2, 1, 1")
    parser.add_argument("--table", choices=TABLE_NAMES, help="write only this table, from Parquet input")
    settings = parser.add_argument_group("settings")
    for f in fields(FeatureConfig):
        settings.add_argument(f"--{f.name.replace('_', '-')}", type=type(f.default), default=f.default, help=f"default {f.default}")
    args = parser.parse_args(argv)
    if args.table and args.input_format != "parquet":
        parser.error("--table needs --input-format parquet")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job as its options say; returns the summary, or the row count of a single table."""
    config = FeatureConfig(**{f.name: getattr(args, f.name) for f in fields(FeatureConfig)})
    caps = COMPACT_FILE_CAPS if args.compact else None
    if args.input_format == "jsonl":
        reviews = spark.read.text(args.reviews).withColumn("source_file", F.input_file_name())
        metadata = spark.read.text(args.metadata).withColumn("source_file", F.input_file_name())
        return run_json_job(spark, reviews, metadata, args.out, config, caps)
    reviews, metadata = spark.read.parquet(args.reviews), spark.read.parquet(args.metadata)
    if args.table:
        write_table(args.table, reviews, metadata, args.out, config)
        return table_row_counts(spark, args.out, [args.table])
    return run_typed_job(spark, reviews, metadata, args.out, config, caps)


def main(argv: list[str] | None = None) -> int:
    args = parse_arguments(argv)
    spark = SparkSession.builder.appName("review-features").getOrCreate()
    try:
        run(spark, args).show(truncate=False)
        return 0
    except Exception as exc:  # the exit status is the failure signal for schedulers
        print(f"feature job failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
