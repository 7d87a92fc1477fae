"""Tunable parameters of the review feature job.

Every value is a plain keyword so that a caller can change one setting without
subclassing anything. The defaults are the values the feature tables are
specified with.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters shared by the cleaning, statistics, text and sampling steps."""

    # Inclusive bounds a single-precision rating must fall in to be a clean review.
    min_rating: float = 1.0
    max_rating: float = 5.0
    # Prices strictly between 0 and this bound are kept as price_clean, others become 0.0.
    max_price: float = 10000.0
    # Reviews after this epoch-millisecond instant weigh recent_weight in the recency
    # score, the rest old_weight (2020-09-13 12:26:40 UTC).
    recency_cutoff_ms: int = 1600000000000
    recent_weight: float = 1.0
    old_weight: float = 0.5
    # popularity_score = review_count * avg_user_rating * popularity_scale
    popularity_scale: float = 0.01
    # Width of the hashed term-frequency vectors.
    tfidf_num_features: int = 1000
    # Bernoulli sample of clean reviews: probability, seed and row cap.
    sample_fraction: float = 0.1
    sample_seed: int = 42
    sample_size: int = 1000


DEFAULT_CONFIG = FeatureConfig()

# File caps the feature job uses when asked to keep outputs small, in the order
# reviews, metadata, product_features, user_stats, sample_reviews.
COMPACT_FILE_CAPS = {
    "reviews": 4,
    "metadata": 2,
    "product_features": 2,
    "user_stats": 1,
    "sample_reviews": 1,
}
