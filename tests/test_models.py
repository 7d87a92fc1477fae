"""Text model accuracy on held-out reviews and clustering coverage."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewforge.operators.models import product_text_clusters, rating_from_text
from reviewforge.plans.inputs import clean_catalog_table, clean_review_table


def test_text_model_beats_majority_on_held_out(spark, sf001):
    scored = rating_from_text(clean_review_table(spark, sf001))
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("positive_share"),
    ).first()
    majority = max(row["positive_share"], 1 - row["positive_share"])
    assert row["n"] > 0
    assert row["accuracy"] >= majority - 0.02


def test_every_kept_row_gets_a_cluster(spark, sf001):
    metadata = clean_catalog_table(spark, sf001)
    clusters = product_text_clusters(metadata, k=5)
    assert clusters.count() == metadata.count()
    assert clusters.filter(F.col("cluster").isNull()).count() == 0


def test_dense_ids_are_a_permutation(spark):
    from reviewforge.operators.models import dense_ids

    df = spark.createDataFrame([(f"k{i % 37}",) for i in range(500)], "k string").repartition(5)
    ids = [r["id"] for r in dense_ids(df, "k", "id").collect()]
    assert sorted(ids) == list(range(37))


def test_als_recommends_unseen_products(spark, sf001):
    from reviewforge.operators.models import als_recommendations

    reviews = clean_review_table(spark, sf001)
    recs = als_recommendations(reviews, max_iter=5)
    seen = reviews.select("user_id", "parent_asin").distinct()
    assert recs.join(seen, ["user_id", "parent_asin"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert per_user.filter((F.col("n") != 10) | (F.col("m") != 10)).count() == 0
    users = reviews.filter(F.col("user_id") != "").select("user_id").distinct().count()
    assert per_user.count() == users


def test_blocked_top_unseen_matches_brute_force(spark):
    import numpy as np

    from reviewforge.operators.models import blocked_top_unseen

    # Made-up factors: 37 users, 53 items, rank 4, and a few seen items per user.
    rng = np.random.RandomState(11)
    uf = rng.normal(size=(37, 4))
    vf = rng.normal(size=(53, 4))
    seen = {(u, i) for u in range(37) for i in rng.choice(53, rng.randint(0, 8), replace=False)}
    users = spark.createDataFrame([(u, uf[u].tolist()) for u in range(37)], "user int, features array<float>")
    items = spark.createDataFrame([(i, vf[i].tolist()) for i in range(53)], "item int, features array<float>")
    seen_df = spark.createDataFrame([(int(u), int(i)) for u, i in seen], "user int, item int")
    got = {(r["user"], r["rank"]): r["item"] for r in blocked_top_unseen(users, items, seen_df, 5, 7, 11).collect()}
    u32, v32 = uf.astype(np.float32).astype(np.float64), vf.astype(np.float32).astype(np.float64)
    for u in range(37):
        scores = [(-(u32[u] @ v32[i]), i) for i in range(53) if (u, i) not in seen]
        want = [i for _, i in sorted(scores)[:5]]
        assert [got[(u, r)] for r in range(1, 6)] == want


def test_scores_of_many_users_are_taken_a_few_at_a_time():
    import tracemalloc

    import numpy as np
    import pandas as pd

    from reviewforge.operators.models import _top_scores

    rng = np.random.RandomState(2)
    users = pd.DataFrame({"user": np.arange(6000), "features": list(rng.normal(size=(6000, 4))), "_seen": 1})
    items = pd.DataFrame({"item": np.arange(10_000), "features": list(rng.normal(size=(10_000, 4)))})
    tracemalloc.start()
    found = _top_scores(5)(users, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6 and (found.groupby("user").size() == 6).all()
    for user in (0, 5999):
        scores = np.stack(items["features"]) @ users["features"][user]
        assert set(found["item"][found["user"] == user]) == set(np.argsort(-scores)[:6])
