"""Queries of the batch feature job over a folder of landing tables.

The tables of the job (reviews, metadata, product statistics, user statistics,
product features, sample) can each be computed on their own, and the whole job
can be run end to end, writing its five tables under the session's shared
folder and reporting counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.functions.columns import price_converts
from reviewforge.operators import cleaning, products, quality, sampling, stats, text
from reviewforge.plans import feature_job
from reviewforge.plans.inputs import clean_catalog_table, clean_review_table
from reviewforge.session import scratch_path
from reviewforge.sources.tables import CATALOG_RECORDS, REVIEW_RECORDS, read_catalog_records, read_review_records, table_path


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review record in the nine typed, defaulted review columns."""
    return cleaning.normalize_reviews(read_review_records(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table: valid reviews with their UTC day."""
    return clean_review_table(spark, data_dir)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata table: loaded, keyed catalogue rows with price_clean."""
    return clean_catalog_table(spark, data_dir)


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product review statistics over clean reviews."""
    return stats.product_review_stats(clean_review_table(spark, data_dir)).select(*stats.PRODUCT_STATS_COLUMNS)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user_stats table."""
    return stats.user_stats(clean_review_table(spark, data_dir))


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product feature table without its vector column (see the feature job for the vector)."""
    reviews = clean_review_table(spark, data_dir)
    return products.product_features(clean_catalog_table(spark, data_dir), stats.product_review_stats(reviews))


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable tenth of the clean reviews, at most 1000 rows."""
    return sampling.sample_reviews(clean_review_table(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, kept, removed and malformed per input."""
    return cleaning.cleaning_audit(read_review_records(spark, data_dir), read_catalog_records(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of clean reviews, clean catalogue rows and product feature rows, as one row.

    The three counts are scalar subqueries of a one-row relation, so each is a
    separate global count and nothing is joined.
    """
    reviews = clean_review_table(spark, data_dir)
    metadata = clean_catalog_table(spark, data_dir)
    features = products.product_features(metadata, stats.product_review_stats(reviews))
    return spark.range(1).select(
        reviews.select(F.count(F.lit(1))).scalar().alias("reviews_processed"),
        metadata.select(F.count(F.lit(1))).scalar().alias("products_processed"),
        features.select(F.count(F.lit(1))).scalar().alias("feature_rows"),
    )


def feature_tables_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole typed feature job into a new folder and return its summary row."""
    out_dir = scratch_path(spark, "feature-tables")
    return feature_job.run_typed_job(
        spark, read_review_records(spark, data_dir), read_catalog_records(spark, data_dir), out_dir
    )


class FeatureCheckError(RuntimeError):
    """A finished feature build broke one of its invariants."""


def feature_output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature tables, read them back and evaluate five invariants.

    Raises :class:`FeatureCheckError` when any check has violations.
    """
    out_dir = scratch_path(spark, "feature-tables")
    records = read_review_records(spark, data_dir)
    catalog = read_catalog_records(spark, data_dir)
    summary = feature_job.run_typed_job(spark, records, catalog, out_dir).first()
    converts = price_converts("price")
    counts = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(converts & F.col("parent_asin").isNull()).alias("removed"),
        F.count_if(~converts).alias("malformed"),
    ).first()
    written = feature_job.read_feature_tables(spark, out_dir)
    checks = quality.feature_output_checks(
        catalog_kept=summary["products_kept"],
        catalog_removed=counts["removed"],
        catalog_malformed=counts["malformed"],
        catalog_rows=counts["rows"],
        clean_review_count=summary["reviews_kept"],
        user_stats=written["user_stats"],
        product_features=written["product_features"],
    )
    failed = [r["check_name"] for r in checks.collect() if r["violations"]]
    if failed:
        raise FeatureCheckError(f"feature build in {out_dir} failed checks: {', '.join(failed)}")
    return checks


def _kept_term_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.product_term_frequencies(clean_catalog_table(spark, data_dir), DEFAULT_CONFIG)


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined text of each kept catalogue row."""
    return text.add_product_text(clean_catalog_table(spark, data_dir)).select("parent_asin", "combined_text")


def tokenize_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept catalogue row and token position."""
    rows = text.add_tokens(text.add_product_text(clean_catalog_table(spark, data_dir)))
    return rows.select("parent_asin", F.posexplode("tokens").alias("position", "token"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per kept catalogue row and hash bucket."""
    return text.term_count_cells(_kept_term_rows(spark, data_dir), ["parent_asin"])


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency per hash bucket."""
    return text.idf_table(_kept_term_rows(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The TF-IDF vectors of kept catalogue rows in long form."""
    return text.tfidf_cells(_kept_term_rows(spark, data_dir), ["parent_asin"])


def join_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows left-joined to separately computed (parent_asin, vector) pairs by key.

    Returns, per joined row, the number of stored cells of the vector and the
    sum of their weights.
    """
    term_rows = _kept_term_rows(spark, data_dir)
    vectors = text.fit_idf(term_rows).transform(term_rows).select("parent_asin", "tfidf_features")
    joined = products.join_text_features(clean_catalog_table(spark, data_dir).select("parent_asin", "title"), vectors)
    cells = F.unwrap_udt(F.col("tfidf_features"))
    return joined.select(
        "parent_asin",
        "title",
        F.size(cells.getField("indices")).cast("int").alias("cells"),
        F.aggregate(cells.getField("values"), F.lit(0.0), lambda acc, v: acc + v).alias("weight_sum"),
    )


def top_document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 tokens found in the most kept catalogue rows."""
    rows = text.add_tokens(text.add_product_text(clean_catalog_table(spark, data_dir)))
    return text.top_document_terms(rows)



def _kept_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    term_rows = _kept_term_rows(spark, data_dir)
    return text.fit_idf(term_rows).transform(term_rows).select("parent_asin", "tfidf_features")


def similar_products_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's ten most similar other products by cosine of TF-IDF text vectors."""
    from reviewforge.operators.pairs import similar_products

    return similar_products(_kept_vectors(spark, data_dir))


def similar_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate text neighbours found through random-hyperplane signature bands."""
    from reviewforge.operators.pairs import similar_products_approx as approx

    return approx(_kept_vectors(spark, data_dir))


# Single steps of the job, each as a query of its own over the landing tables.


def scan_metadata_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue feed, one row per line as received."""
    from reviewforge.sources.tables import read_catalog_lines

    return read_catalog_lines(spark, data_dir).select("line_no", "value")


def drop_malformed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue feed lines that load: JSON objects with convertible numbers and real lists."""
    from reviewforge.sources import json_lines
    from reviewforge.sources.tables import read_catalog_lines

    fields = json_lines.parse_catalog_fields(read_catalog_lines(spark, data_dir))
    loaded = fields.filter(F.col("reason").isNull() | (F.col("reason") == "no_key"))
    return loaded.select("line_no", "value")


def filter_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised reviews with a user, a product and a rating within bounds."""
    return cleaning.filter_valid_reviews(cleaning.normalize_reviews(read_review_records(spark, data_dir)))


def filter_keyed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded catalogue rows that have a product key."""
    return cleaning.filter_keyed_products(cleaning.load_catalog(read_catalog_records(spark, data_dir)))


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept catalogue row's price and its cleaned price."""
    return clean_catalog_table(spark, data_dir).select("parent_asin", "price", "price_clean")


def review_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean review's key, timestamp and UTC review day."""
    return clean_review_table(spark, data_dir).select("user_id", "parent_asin", "timestamp", "review_date")


def flatten_text_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept catalogue row's feature and description lists joined into text."""
    return clean_catalog_table(spark, data_dir).select("parent_asin", "features_text", "description_text")


def product_recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the mean recency weight of its clean reviews."""
    return stats.product_review_stats(clean_review_table(spark, data_dir)).select("parent_asin", "recency_score")


def join_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept catalogue rows left-joined to per-product statistics (NULL for unreviewed products)."""
    reviews = clean_review_table(spark, data_dir)
    joined = products.join_review_stats(clean_catalog_table(spark, data_dir), stats.product_review_stats(reviews))
    return joined.select(*products.CATALOG_FEATURE_COLUMNS, *stats.PRODUCT_STATS_COLUMNS[1:])


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept catalogue row's popularity score."""
    return product_features(spark, data_dir).select("parent_asin", "review_count", "avg_user_rating", "popularity_score")


def write_parquet_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five feature tables into a new folder and count the rows read back."""
    out_dir = scratch_path(spark, "feature-tables")
    feature_job.run_typed_job(spark, read_review_records(spark, data_dir), read_catalog_records(spark, data_dir), out_dir)
    return feature_job.table_row_counts(spark, out_dir)


def feature_table_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write each feature table alone into a new folder; its rows and columns as read back.

    The sample takes all reviews up to its cap, so its size is known.
    """
    out_dir = scratch_path(spark, "feature-table")
    config = FeatureConfig(sample_fraction=1.0)
    for name in feature_job.TABLE_NAMES:
        feature_job.write_table(name, read_review_records(spark, data_dir), read_catalog_records(spark, data_dir), out_dir, config)
    columns = {name: table.columns for name, table in feature_job.read_feature_tables(spark, out_dir).items()}
    names = F.create_map(*[x for name, c in columns.items() for x in (F.lit(name), F.array(*map(F.lit, c)))])
    return feature_job.table_row_counts(spark, out_dir).withColumn("column_names", names[F.col("table_name")])


def feature_tables_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the typed job with options other than the defaults, and describe the tables that it wrote."""
    out_dir = scratch_path(spark, "feature-tables")
    inputs = ["--reviews", table_path(data_dir, REVIEW_RECORDS), "--metadata", table_path(data_dir, CATALOG_RECORDS), "--out", out_dir]
    options = (
        "--input-format parquet --min-rating 2.0 --max-rating 4.0 --max-price 50.0 --tfidf-num-features 256 "
        "--popularity-scale 0.1 --sample-fraction 1.0 --sample-size 50"
    )
    feature_job.run(spark, feature_job.parse_arguments([*inputs, *options.split()]))
    written = feature_job.read_feature_tables(spark, out_dir)
    rows = lambda name: written[name].select(F.count(F.lit(1))).scalar()
    vector = F.unwrap_udt(F.col("tfidf_features"))
    return written["product_features"].agg(
        F.first(rows("reviews")).alias("reviews_kept"),
        F.first(rows("user_stats")).alias("user_rows"),
        F.count(F.lit(1)).alias("product_rows"),
        F.count_if(F.col("price_clean") > 0).alias("priced_products"),
        F.max(F.coalesce(vector["size"], F.size(vector["values"]))).alias("vector_width"),
        F.coalesce(F.sum("popularity_score"), F.lit(0.0)).alias("total_popularity"),
        F.first(rows("sample_reviews")).alias("sample_rows"),
    )
