"""Tokens, hash buckets and TF-IDF weights."""

from __future__ import annotations

import math

from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from reviewforge.functions.columns import tokenize
from reviewforge.operators import text
from reviewforge.plans.inputs import clean_catalog_table


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([("Red  Soap, ",), (" a\tB\nc",), ("",), ("  ",)], "t string")
    got = [r[0] for r in df.select(tokenize("t")).collect()]
    assert got == [["red", "", "soap,"], ["", "a", "b", "c"], [""], []]


def test_tokenize_matches_mllib_tokenizer(spark, sf001):
    rows = text.add_product_text(clean_catalog_table(spark, sf001))
    ours = rows.select("combined_text", tokenize("combined_text").alias("ours"))
    both = Tokenizer(inputCol="combined_text", outputCol="mllib").transform(ours)
    assert both.filter(F.col("ours") != F.col("mllib")).count() == 0


def _metadata(spark):
    # Four made-up catalogue rows with their joined feature and description text.
    rows = [
        ("P1", "Red Soap", "mild soap", "soft"),
        ("P2", "Soap", "", "mild"),
        ("P3", "Unknown Product", "", ""),
        ("P4", None, "soft brush", ""),
    ]
    return spark.createDataFrame(rows, "parent_asin string, title string, features_text string, description_text string")


def test_buckets_and_weights(spark):
    term_rows = text.product_term_frequencies(_metadata(spark))
    cells = {(r["parent_asin"], r["bucket"]): r["weight"] for r in text.tfidf_cells(term_rows, ["parent_asin"]).collect()}
    one, two = math.log(5 / 2), math.log(5 / 3)
    expected = {
        ("P1", 50): 2 * two, ("P1", 52): one, ("P1", 99): two, ("P1", 575): two,
        ("P2", 50): two, ("P2", 372): one, ("P2", 575): two,
        ("P3", 115): one, ("P3", 447): one,
        ("P4", 99): two, ("P4", 936): one,
    }
    assert cells.keys() == expected.keys()
    for k, v in expected.items():
        assert math.isclose(cells[k], v, rel_tol=1e-12)


def test_idf_table_matches_mllib(spark, sf001):
    term_rows = text.product_term_frequencies(clean_catalog_table(spark, sf001))
    model = text.fit_idf(term_rows)
    mllib = model.idf.toArray()
    for r in text.idf_table(term_rows).collect():
        assert math.isclose(r["idf"], mllib[r["bucket"]], rel_tol=1e-12)
        assert r["df"] == model.docFreq[r["bucket"]]


def test_bucket_in_every_row_has_zero_weight(spark):
    df = spark.createDataFrame([("A", "soap a"), ("B", "soap b")], "parent_asin string, combined_text string")
    term_rows = text.add_term_frequencies(text.add_tokens(df))
    weights = {r["bucket"]: r["weight"] for r in text.tfidf_cells(term_rows, ["parent_asin"]).collect()}
    assert weights[50] == 0.0
