"""Each query with a plain-SQL statement of its result gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from reviewforge.plans import batch, expected_sql
from tests.conftest import assert_same_rows, duckdb_rows


def test_feature_output_checks_all_zero(spark, sf001):
    from reviewforge.plans import batch

    got = [tuple(r) for r in batch.feature_output_checks(spark, sf001).collect()]
    assert_same_rows(got, duckdb_rows(sf001, expected_sql.FEATURE_OUTPUT_CHECKS_SQL))
