"""Review feature tables on Spark.

Turns product reviews and a product catalogue (typed landing tables or raw JSON
Lines feeds) into clean tables, per-product and per-user statistics, hashed
TF-IDF text vectors, samples and reports, as DataFrame jobs that run unchanged
from a laptop to a large cluster.
"""

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig

__all__ = ["DEFAULT_CONFIG", "FeatureConfig"]
