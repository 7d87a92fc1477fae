"""Components against a union-find, and streaming reports against their batch forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewforge.operators.graph import product_components
from reviewforge.plans.inputs import clean_review_table
from reviewforge.sources.tables import REVIEW_RECORDS, read_review_records, table_stream_path
from reviewforge.streaming import heavy_hitters
from tests.conftest import assert_same_rows


def _union_find_components(edges, products):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in products:
        find(("p", p))
    for u, p in edges:
        a, b = find(("u", u)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = []
    for members in groups.values():
        prods = sorted(n[1] for n in members if n[0] == "p")
        users = [n for n in members if n[0] == "u"]
        for p in prods:
            out.append((p, prods[0], len(prods), len(users)))
    return out


def test_components_match_union_find(spark, sf001):
    reviews = clean_review_table(spark, sf001)
    edges = [(r[0], r[1]) for r in reviews.filter(F.col("user_id") != "").select("user_id", "parent_asin").collect()]
    products = [r[0] for r in reviews.select("parent_asin").distinct().collect()]
    got = [tuple(r) for r in product_components(reviews).collect()]
    assert_same_rows(got, _union_find_components(edges, products))


def test_heavy_hitter_bounds(spark, sf001, tmp_path):
    summary = heavy_hitters.run_heavy_hitters(
        spark, table_stream_path(sf001, REVIEW_RECORDS), str(tmp_path / "w"), capacity=50
    )
    top = {r["parent_asin"]: r["est_reviews"] for r in summary.top(spark, 20).collect()}
    exact = {r[0]: r[1] for r in clean_review_table(spark, sf001).groupBy("parent_asin").count().collect()}
    n = sum(exact.values())
    for key, est in top.items():
        assert exact[key] <= est <= exact[key] + n / 51
    for key, count in exact.items():
        if count > 0.05 * n:
            assert key in top


def _greedy_first_deliveries(rows):
    """Brute force: per key, walk rows in arrival order and pass one on every 30 days."""
    horizon = 30 * 86_400_000
    ordered = sorted(
        rows,
        key=lambda r: (
            r["received_at"].timestamp(),
            -(r["rating"] if r["rating"] is not None else float("-inf")),
            r["text"] is None,
            tuple(-ord(c) for c in (r["text"] or "")),
        ),
    )
    last = {}
    out = []
    for r in ordered:
        key = (r["user_id"], r["parent_asin"], r["timestamp"])
        arrival = int(r["received_at"].timestamp() * 1000)
        if key not in last or arrival - last[key] >= horizon:
            last[key] = arrival
            out.append(tuple(r))
    return out


def test_stream_dedup_matches_brute_force(spark, sf001, tmp_path):
    from reviewforge.streaming.dedup import run_stream_dedup

    out = run_stream_dedup(spark, table_stream_path(sf001, REVIEW_RECORDS), str(tmp_path / "w"))
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = _greedy_first_deliveries(read_review_records(spark, sf001).collect())
    assert_same_rows(got, want)


def test_stream_dedup_restart_matches_brute_force(spark, sf001, tmp_path):
    from pyspark.sql import Window

    from reviewforge.streaming.dedup import run_stream_dedup

    landing = str(tmp_path / "landing")
    # Three landing folders in arrival order: two before the stop, one after.
    records = read_review_records(spark, sf001).withColumn("_part", F.ntile(3).over(Window.orderBy("received_at")))
    for part in (1, 2):
        records.filter(F.col("_part") == part).drop("_part").write.parquet(f"{landing}/batch={part}")
    work = str(tmp_path / "w")
    run_stream_dedup(spark, f"{landing}/*", work)
    records.filter(F.col("_part") == 3).drop("_part").write.parquet(f"{landing}/batch=3")
    out = run_stream_dedup(spark, f"{landing}/*", work)
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    want = _greedy_first_deliveries(read_review_records(spark, sf001).collect())
    assert_same_rows(got, want)


def test_stats_store_folds_each_batch_once(spark, sf001, tmp_path):
    from reviewforge.operators.incremental import StatsStore
    from reviewforge.sources import json_lines
    from reviewforge.sources.tables import read_review_lines
    from reviewforge.operators.stats import product_review_stats, user_stats

    store = StatsStore(str(tmp_path / "store"))
    history = clean_review_table(spark, sf001)
    store.initialize(history)
    feed = json_lines.kept_feed_reviews(read_review_lines(spark, sf001))
    first, second = feed.filter(F.col("line_no") <= 300), feed.filter(F.col("line_no") > 300)
    store.fold(second, "late lines")
    store.fold(second, "late lines")  # a rerun of the same feed changes nothing
    store.fold(first, "early lines")  # a feed with smaller line numbers still counts
    both = history.select(*feed.columns[1:]).unionByName(feed.drop("line_no"))
    want = [tuple(r) for r in product_review_stats(both).select(
        "parent_asin", "avg_user_rating", "review_count", "avg_helpful_votes", "recency_score").collect()]
    got = [tuple(r) for r in store.product_stats(spark).select(
        "parent_asin", "avg_user_rating", "review_count", "avg_helpful_votes", "recency_score").collect()]
    assert_same_rows(got, want, rel=1e-9)
    assert_same_rows([tuple(r) for r in store.user_stats(spark).collect()], [tuple(r) for r in user_stats(both).collect()], rel=1e-9)


def test_incremental_refresh_equals_full_rebuild_and_reruns(spark, sf001, tmp_path):
    from reviewforge.plans import expected_sql
    from reviewforge.plans.incremental_job import FEATURE_COLUMNS, IncrementalFeatures
    from reviewforge.sources.tables import read_catalog_lines, read_catalog_records, read_review_lines
    from tests.conftest import duckdb_rows

    job = IncrementalFeatures(str(tmp_path / "inc"))
    job.initialize(read_review_records(spark, sf001), read_catalog_records(spark, sf001))
    lines, catalog = read_review_lines(spark, sf001), read_catalog_lines(spark, sf001)
    job.refresh(lines, catalog, "monday")
    job.refresh(lines, catalog, "monday")  # the same refresh again changes nothing
    got = [tuple(r) for r in job.product_features(spark).select(*FEATURE_COLUMNS).collect()]
    assert_same_rows(got, duckdb_rows(sf001, expected_sql.FEATURE_TABLES_INCREMENTAL_SQL))


def test_heavy_hitter_summary_skips_replayed_batches(spark, sf001, tmp_path):
    summary = heavy_hitters.HeavyHitterSummary(str(tmp_path / "s"), capacity=50)
    records = read_review_records(spark, sf001)
    first, second = records.filter(F.col("helpful_vote") % 2 == 0), records.filter(~(F.col("helpful_vote") % 2 == 0))
    summary.fold(first, 0)
    summary.fold(first, 0)  # a replay of batch 0 is skipped
    summary.fold(second, 1)
    top = {r["parent_asin"]: r["est_reviews"] for r in summary.top(spark, 20).collect()}
    from reviewforge.operators.cleaning import clean_reviews

    both = records.filter(F.col("helpful_vote").isNotNull())  # the rows the two batches hold
    exact = {r[0]: r[1] for r in clean_reviews(both).groupBy("parent_asin").count().collect()}
    n = sum(exact.values())
    for key, est in top.items():
        assert exact[key] <= est <= exact[key] + n / 51


def _review(user, received_at, product="ZPRODUCT00"):
    """A made-up review record."""
    return (5.0, "t", "x", "A1", product, user, 1, True, 0, received_at)


def test_stream_dedup_passes_late_files_and_keeps_times(spark, tmp_path):
    from reviewforge.sources.tables import REVIEW_RECORDS_SCHEMA
    from reviewforge.streaming.dedup import run_stream_dedup

    landing, work = str(tmp_path / "landing"), str(tmp_path / "w")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # June lands first, then January, then a row in the hour that New York has twice.
        for part, second in enumerate((1_686_000_000, 1_673_000_000, 1_699_165_800)):
            rows = spark.createDataFrame([_review(f"USER{part}", None)], REVIEW_RECORDS_SCHEMA)
            rows = rows.withColumn("received_at", F.timestamp_seconds(F.lit(second)))
            rows.write.parquet(f"{landing}/batch={part}")
            out = run_stream_dedup(spark, f"{landing}/*", work)
        got = spark.read.parquet(out).select("user_id", F.unix_seconds("received_at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {tuple(r) for r in got} == {("USER0", 1_686_000_000), ("USER1", 1_673_000_000), ("USER2", 1_699_165_800)}


def test_heavy_hitters_keep_the_slack_when_no_counter_is_left(spark, tmp_path):
    import datetime

    from reviewforge.sources.tables import REVIEW_RECORDS_SCHEMA

    at = datetime.datetime(2023, 11, 14, tzinfo=datetime.timezone.utc)
    summary = heavy_hitters.HeavyHitterSummary(str(tmp_path / "s"), capacity=2)
    one_each = [_review("U", at, product) for product in ("ZA", "ZB", "ZC")]
    summary.fold(spark.createDataFrame(one_each, REVIEW_RECORDS_SCHEMA), 0)
    summary.fold(spark.createDataFrame([_review("U", at, "ZA")] * 3, REVIEW_RECORDS_SCHEMA), 1)
    assert [tuple(r) for r in summary.top(spark).collect()] == [("ZA", 4)]
