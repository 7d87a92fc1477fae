"""Physical plans: no Python on executors, filters and columns pushed to the scan, one join per feature row."""

from __future__ import annotations

import contextlib
import io
import re

from reviewforge.plans import batch, feeds


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_loaders_run_without_python(spark, sf001):
    for query in (feeds.scan_reviews_jsonl, feeds.parse_catalog_lines, batch.clean_reviews, batch.clean_catalog):
        plan = _plan(query(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, query.__name__


def test_review_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(batch.user_stats(spark, sf001))
    read_schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "received_at" not in read_schema and "text" not in read_schema
    assert "IsNotNull(user_id)" in plan and "IsNotNull(parent_asin)" in plan


def test_product_features_has_one_join(spark, sf001):
    plan = _plan(batch.product_features(spark, sf001))
    joins = re.findall(r"^\(\d+\) (\w*Join)", plan, flags=re.MULTILINE)
    assert len(joins) == 1


def test_product_stats_shuffle_once(spark, sf001):
    plan = _plan(batch.product_review_stats(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.MULTILINE)) == 1
    assert "partial_avg" in plan
