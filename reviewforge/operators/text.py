"""Hashed TF-IDF vectors of catalogue text.

The text of a catalogue row is its title, feature bullets and description.
Tokens come from a built-in split expression that reproduces MLlib's
``Tokenizer`` (lower case, split at each white-space character, trailing
empties dropped). Buckets come from MLlib's ``HashingTF`` (MurmurHash3 x86-32,
seed 42, over UTF-8 bytes), which SQL ``hash`` does not reproduce.

Two equivalent forms are offered:

* the vector form (``VectorUDT``), fitted with MLlib's ``IDF`` estimator, which
  the product feature table stores;
* the long form ``(key, bucket, value)``, computed with a grouped count per
  bucket, which SQL engines and joins can use directly.

Document frequencies are a per-bucket aggregate, so the fitted state is at most
``num_features`` numbers whatever the catalogue size.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.functions.columns import combined_text, tokenize


def add_product_text(metadata: DataFrame, out: str = "combined_text") -> DataFrame:
    """Add the combined title, features and description text of each catalogue row."""
    return metadata.withColumn(out, combined_text("title", "features_text", "description_text"))


def add_tokens(df: DataFrame, text_col: str = "combined_text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tokenize(text_col))


def hashing_tf(num_features: int, tokens_col: str = "tokens", out: str = "raw_features") -> HashingTF:
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features)


def add_term_frequencies(
    df: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, tokens_col: str = "tokens", out: str = "raw_features"
) -> DataFrame:
    """Add the sparse hashed term-count vector of each row's tokens."""
    return hashing_tf(config.tfidf_num_features, tokens_col, out).transform(df)


def product_term_frequencies(metadata: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Catalogue rows with ``combined_text``, ``tokens`` and ``raw_features`` added."""
    return add_term_frequencies(add_tokens(add_product_text(metadata)), config)


def vector_cells(df: DataFrame, vector_col: str, keys: list[str], index_name: str, value_name: str) -> DataFrame:
    """Long form of a sparse vector column: one row per stored entry, with ``keys`` carried."""
    unwrapped = df.select(*keys, F.unwrap_udt(F.col(vector_col)).alias("_v"))
    return unwrapped.select(
        *keys,
        F.inline(
            F.arrays_zip(
                F.col("_v.indices").alias(index_name),
                F.col("_v.values").alias(value_name),
            )
        ),
    )


def term_count_cells(tf_rows: DataFrame, keys: list[str], tf_col: str = "raw_features") -> DataFrame:
    """(keys..., bucket, term_count) for each row and non-empty bucket."""
    return vector_cells(tf_rows, tf_col, keys, "bucket", "term_count")


def idf_table(tf_rows: DataFrame, tf_col: str = "raw_features") -> DataFrame:
    """(bucket, df, idf) for every bucket present in at least one row.

    df counts rows holding the bucket, N counts all rows and
    idf = ln((N + 1) / (df + 1)). N is a scalar subquery over the same rows.
    """
    n_docs = tf_rows.select(F.count(F.lit(1))).scalar()
    buckets = tf_rows.select(F.explode(F.unwrap_udt(F.col(tf_col)).getField("indices")).alias("bucket"))
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("df")).select(
        "bucket",
        "df",
        F.log((n_docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0))).alias("idf"),
    )


def tfidf_cells(tf_rows: DataFrame, keys: list[str], tf_col: str = "raw_features") -> DataFrame:
    """(keys..., bucket, weight) with weight = term count x idf, zeros kept.

    The idf table has at most ``num_features`` rows, a bound fixed by the
    configuration rather than the data, so it is broadcast.
    """
    cells = term_count_cells(tf_rows, keys, tf_col)
    weights = F.broadcast(idf_table(tf_rows, tf_col).select("bucket", "idf"))
    return cells.join(weights, "bucket").select(
        *keys, "bucket", (F.col("term_count") * F.col("idf")).alias("weight")
    )


def fit_idf(
    tf_rows: DataFrame, tf_col: str = "raw_features", out: str = "tfidf_features", config: FeatureConfig = DEFAULT_CONFIG
) -> IDFModel:
    """Fit MLlib's IDF (no minimum document frequency) on the rows' term vectors.

    MLlib can't fit on no rows. One row that holds every term gives the weights that the formula has for
    them, ln((0 + 1) / (0 + 1)) = 0.
    """
    if tf_rows.isEmpty():
        every_term = Vectors.dense([1.0] * config.tfidf_num_features)
        tf_rows = tf_rows.sparkSession.createDataFrame([(every_term,)], [tf_col])
    return IDF(inputCol=tf_col, outputCol=out, minDocFreq=0).fit(tf_rows)


def top_document_terms(tokens_rows: DataFrame, limit: int = 100, tokens_col: str = "tokens") -> DataFrame:
    """The tokens found in the most rows, ties by token in code-point order.

    Each row's tokens are de-duplicated before exploding, so a token counts once
    per row; the count is a partially aggregated group-by on the token and the
    final ranking keeps only ``limit`` rows per task before merging.
    """
    per_token = tokens_rows.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("token"))
    counts = per_token.groupBy("token").agg(F.count(F.lit(1)).alias("documents"))
    top = counts.orderBy(F.col("documents").desc(), F.col("token").asc()).limit(limit)
    return top.select(
        "token",
        "documents",
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
    )


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("documents").desc(), F.col("token").asc())
