"""Text queries on a catalogue without rows give no rows, and feed products weigh nothing."""

from __future__ import annotations

import os

import pytest

from reviewforge.plans import batch, feeds, reports


@pytest.fixture(scope="module")
def empty_catalog(spark, sf001, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("landing"))
    spark.read.parquet(f"{sf001}/catalog_records.parquet").limit(0).write.parquet(f"{folder}/catalog_records.parquet")
    os.symlink(f"{sf001}/catalog_lines.parquet", f"{folder}/catalog_lines.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [batch.join_text_features, batch.similar_products_by_text, batch.similar_products_approx, reports.product_text_clusters],
)
def test_no_rows(spark, empty_catalog, query):
    assert query(spark, empty_catalog).collect() == []


def test_feed_products_have_no_weight(spark, empty_catalog):
    weights = {r["weight"] for r in feeds.tfidf_feed_products(spark, empty_catalog).collect()}
    assert weights == {0.0}
