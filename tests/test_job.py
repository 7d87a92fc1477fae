"""The batch feature job end to end, its rerun, and the sample."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reviewforge.plans import expected_sql, feature_job
from reviewforge.plans.inputs import clean_review_table
from reviewforge.operators.sampling import sample_reviews
from reviewforge.sources.tables import read_catalog_records, read_review_records
from tests.conftest import duckdb_rows


def test_job_writes_and_rerun_replaces(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    records = read_review_records(spark, sf001)
    catalog = read_catalog_records(spark, sf001)
    first = feature_job.run_typed_job(spark, records, catalog, out).first()
    second = feature_job.run_typed_job(spark, records, catalog, out).first()
    assert first == second
    counts = {r["table_name"]: r["row_count"] for r in feature_job.table_row_counts(spark, out).collect()}
    assert counts["reviews"] == first["reviews_kept"]
    assert counts["product_features"] == counts["metadata"] == first["products_kept"]
    assert counts["sample_reviews"] <= 1000
    assert sorted(os.listdir(out)) == ["_staging"] + sorted(feature_job.TABLE_NAMES)
    features = spark.read.parquet(os.path.join(out, "product_features"))
    assert "tfidf_features" in features.columns
    assert features.filter(F.col("tfidf_features").isNull()).count() == 0


def test_sample_is_repeatable_across_partitionings(spark, sf001):
    reviews = clean_review_table(spark, sf001)
    a = {tuple(r) for r in sample_reviews(reviews.repartition(1)).collect()}
    b = {tuple(r) for r in sample_reviews(reviews.repartition(7)).collect()}
    n = reviews.count()
    assert a == b
    assert abs(len(a) - 0.1 * n) <= 4 * (0.09 * n) ** 0.5


def test_json_job_writes_quarantine_beside_tables(spark, sf001, tmp_path):
    from reviewforge.sources.tables import read_catalog_lines, read_review_lines

    out = str(tmp_path / "json")
    lines = read_review_lines(spark, sf001)
    catalog = read_catalog_lines(spark, sf001)
    summary = feature_job.run_json_job(spark, lines, catalog, out).first()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine_reviews"))
    non_blank = summary["reviews_loaded"]
    blank = quarantined.filter(F.col("reason") == "blank").count()
    assert quarantined.count() + summary["reviews_kept"] == non_blank + blank
    assert set(quarantined.columns) == {"line_no", "value", "reason"}
    products = spark.read.parquet(os.path.join(out, "quarantine_catalog"))
    assert products.count() + summary["products_kept"] == catalog.count()
    for name, cap in [("reviews", 4), ("metadata", 2), ("product_features", 2), ("user_stats", 1), ("sample_reviews", 1)]:
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".parquet")]
        assert 1 <= len(files) <= cap


def test_empty_catalogue_gives_empty_tables_with_schema(spark, sf001, tmp_path):
    out = str(tmp_path / "empty")
    records = read_review_records(spark, sf001)
    catalog = read_catalog_records(spark, sf001).filter(F.lit(False))
    summary = feature_job.run_typed_job(spark, records, catalog, out).first()
    assert summary["products_kept"] == 0 and summary["product_rows"] == 0
    features = spark.read.parquet(os.path.join(out, "product_features"))
    assert features.count() == 0
    assert features.columns[-3:] == ["recency_score", "tfidf_features", "popularity_score"]
    assert spark.read.parquet(os.path.join(out, "reviews")).count() == summary["reviews_kept"] > 0


def test_command_line_job_exit_status(spark, sf001, tmp_path):
    from reviewforge.sources.tables import read_catalog_lines, read_review_lines

    reviews_dir, metadata_dir = str(tmp_path / "reviews_in"), str(tmp_path / "metadata_in")
    read_review_lines(spark, sf001).select("value").write.text(reviews_dir)
    read_catalog_lines(spark, sf001).select("value").write.text(metadata_dir)
    out = str(tmp_path / "out")
    assert feature_job.main(["--reviews", reviews_dir, "--metadata", metadata_dir, "--out", out, "--compact"]) == 0
    assert {"reviews", "metadata", "product_features", "user_stats", "sample_reviews"} <= set(os.listdir(out))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine_reviews"))
    assert "source_file" in quarantined.columns
    missing = str(tmp_path / "missing")
    assert feature_job.main(["--reviews", missing, "--metadata", metadata_dir, "--out", str(tmp_path / "o2")]) == 1


def test_single_table_leaves_the_others_alone(spark, sf001, tmp_path):
    from reviewforge.config import FeatureConfig

    out, inputs = str(tmp_path / "out"), (read_review_records(spark, sf001), read_catalog_records(spark, sf001))
    feature_job.write_table("user_stats", *inputs, out)
    before = sorted(os.listdir(os.path.join(out, "user_stats")))
    feature_job.write_table("sample_reviews", *inputs, out, FeatureConfig(sample_size=7))
    feature_job.write_table("sample_reviews", *inputs, out, FeatureConfig(sample_size=5))
    assert sorted(os.listdir(out)) == ["_staging", "sample_reviews", "user_stats"]
    assert sorted(os.listdir(os.path.join(out, "user_stats"))) == before
    assert spark.read.parquet(os.path.join(out, "sample_reviews")).count() == 5


def test_table_can_be_read_while_it_is_replaced(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "_staging" / "run" / "reviews.replaced"))
    assert feature_job.read_table(spark, str(tmp_path), "reviews").count() == 3
    spark.range(4).write.parquet(str(tmp_path / "reviews"))
    assert feature_job.read_table(spark, str(tmp_path), "reviews").count() == 4


def test_settings_reach_every_table(spark, sf001):
    from reviewforge.plans import batch

    found = batch.feature_tables_with_settings(spark, sf001).first()
    (wanted,) = duckdb_rows(sf001, expected_sql.FEATURE_TABLES_WITH_SETTINGS_SQL)
    assert tuple(found) == pytest.approx(wanted)


def test_each_table_on_demand(spark, sf001):
    from reviewforge.plans import batch

    found = {r.table_name: r for r in batch.feature_table_on_demand(spark, sf001).collect()}
    assert {n: r.row_count for n, r in found.items()} == dict(duckdb_rows(sf001, expected_sql.FEATURE_TABLE_ON_DEMAND_SQL))
    assert found["reviews"].column_names == found["sample_reviews"].column_names
    assert found["user_stats"].column_names == ["user_id", "user_review_count", "user_avg_rating"]


def test_equal_rows_are_drawn_independently(spark):
    rows = spark.range(10_000).select(F.lit("same").alias("text"))
    assert 880 < sample_reviews(rows).count() < 1000
    assert sample_reviews(rows.repartition(3)).count() == sample_reviews(rows.repartition(5)).count()
