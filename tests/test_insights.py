"""Comparisons, recommendations and history: the same rows as DuckDB, also with many reviews of one key."""

from __future__ import annotations

import datetime
import random

import pytest

from reviewforge.operators import timeline
from tests.conftest import assert_same_rows


def test_history_of_one_busy_product(spark):
    rng = random.Random(1)
    rows = [(f"U{rng.randint(0, 3)}", "P", rng.choice([-5, 0, rng.randint(0, 5) * 43_200_000 + rng.randint(0, 3)]), float(rng.randint(1, 5))) for _ in range(300)]
    reviews = spark.createDataFrame(rows, "user_id string, parent_asin string, timestamp long, rating float")
    wanted = []
    for user, product, at, rating in rows:
        earlier = [r for *_, t, r in rows if t < at]
        own = [r for u, _, t, r in rows if t < at and u == user]
        mean = lambda x: sum(x) / len(x) if x else None
        wanted.append((user, product, at, rating, len(earlier), mean(earlier), len(own), mean(own)))
    assert_same_rows([tuple(r) for r in timeline.review_prior_history(reviews).collect()], wanted)


def test_sessions_cross_midnight_and_end_after_an_hour(spark):
    midnight = datetime.datetime(2023, 1, 2)
    seconds = [-90_000, -7200, -3600.000001, -0.000001, 0, 3599, 3599, 7198.999999, 10_799, 200_000]
    rows = [("U", f"P{i % 2}", midnight + datetime.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    arrivals = spark.createDataFrame(rows, "user_id string, parent_asin string, received_at timestamp")
    found = sorted(timeline.reviewer_sessions(arrivals).collect())
    assert [r.reviews for r in found] == [1, 2, 5, 1, 1]
    assert [r.length_seconds for r in found] == pytest.approx([0, 3599.999999, 7199, 0, 0])
    assert found[2].products == ["P0", "P1"] and found[2].session_start == midnight - datetime.timedelta(microseconds=1)
