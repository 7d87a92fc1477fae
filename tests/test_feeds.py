"""Parsing of the raw JSON Lines feeds on hand-made lines."""

from __future__ import annotations

import datetime

import pytest

from reviewforge.sources import json_lines
from tests.fixtures import CATALOG_LINES, REVIEW_LINES


@pytest.fixture
def review_lines(spark):
    return spark.createDataFrame(list(enumerate(REVIEW_LINES, start=1)), "line_no bigint, value string")


@pytest.fixture
def catalog_lines(spark):
    return spark.createDataFrame(list(enumerate(CATALOG_LINES, start=1)), "line_no bigint, value string")


def test_review_lines_load_with_defaults(review_lines):
    rows = {r["line_no"]: r for r in json_lines.parse_review_fields(review_lines).collect()}
    assert 11 not in rows  # blank line gives no row
    assert len(rows) == len(REVIEW_LINES) - 1
    assert rows[2]["helpful_vote"] == 0 and rows[2]["title"] == "" and rows[2]["verified_purchase"] is False
    assert rows[6]["rating"] == 0.0  # explicit null rating takes the default
    broken = rows[10]
    assert broken["user_id"] is None and broken["rating"] == 0.0 and broken["timestamp"] == 0
    typed = rows[13]
    assert typed["rating"] == 4.0 and typed["verified_purchase"] is True
    assert typed["helpful_vote"] == 2 and typed["timestamp"] == 17
    assert rows[14]["rating"] is None  # present but unconvertible stays NULL


def test_review_quarantine_reasons(review_lines):
    reasons = {r["line_no"]: r["reason"] for r in json_lines.quarantine_review_lines(review_lines).collect()}
    assert reasons == {
        6: "bad_rating",
        7: "bad_rating",
        8: "no_user",
        9: "no_product",
        10: "malformed",
        11: "blank",
        12: "malformed",
        14: "bad_rating",
    }
    kept = json_lines.kept_feed_reviews(review_lines).collect()
    assert sorted(r["line_no"] for r in kept) == [1, 2, 3, 4, 5, 13]
    assert len(kept) + len(reasons) == len(REVIEW_LINES)


def test_catalog_lines_parse(catalog_lines):
    rows = {r["line_no"]: r for r in json_lines.parse_catalog_lines(catalog_lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 10, 13]
    assert rows[1]["features_text"] == "mild soap" and rows[1]["description_text"] == "soft"
    assert rows[2]["main_category"] == "Unknown" and rows[2]["store"] == "Unknown Store"
    assert rows[3]["store"] is None and rows[3]["title"] == "Unknown Product"
    assert rows[3]["price"] == pytest.approx(12.5)
    assert rows[4]["title"] is None
    assert rows[5]["parent_asin"] is None
    assert rows[10]["rating_number"] == 3  # a JSON number truncates
    assert rows[13]["price"] == 2.0  # a repeated key takes its last value


def test_catalog_quarantine_reasons(catalog_lines):
    reasons = {r["line_no"]: r["reason"] for r in json_lines.quarantine_catalog_lines(catalog_lines).collect()}
    assert reasons == {
        5: "no_key",
        6: "bad_number",
        7: "malformed",
        8: "malformed",
        9: "blank",
        11: "bad_number",
        12: "bad_list",
    }


def test_field_profile_counts_types(spark):
    lines = spark.createDataFrame(
        [(1, '{"a": 1, "b": "x", "c": null}'), (2, '{"a": "1", "b": [1], "d": {"e": true}}'), (3, "[1]"), (4, '{"a": true}'), (5, '{"a": 1, "a": "x"}')],
        "line_no bigint, value string",
    )
    prof = {r["field"]: r for r in json_lines.review_field_profile(lines).collect()}
    assert prof["a"]["lines_present"] == 4  # a key repeated in one object counts once, with its last value
    assert (prof["a"]["number_count"], prof["a"]["string_count"], prof["a"]["boolean_count"]) == (1, 2, 1)
    assert prof["b"]["array_count"] == 1 and prof["c"]["null_count"] == 1 and prof["d"]["object_count"] == 1


def test_review_dates_from_feed(review_lines):
    from reviewforge.operators.cleaning import add_review_date

    rows = {r["line_no"]: r["review_date"] for r in add_review_date(json_lines.kept_feed_reviews(review_lines)).collect()}
    assert rows[1] == datetime.date(2020, 9, 13)
    assert rows[4] == datetime.date(2020, 9, 14)
    assert rows[5] == datetime.date(1970, 1, 1)


def test_every_line_is_kept_or_rejected_by_standard_json(spark):
    review = '{"user_id": "U", "parent_asin": "P", "rating": 4.0%s}%s'
    good = [review % x for x in ((', "n": 1, "n": 2', ""), (', "deep": {"a": [1]}', " "), (', "text": "\\ud83d"', "\t"))]
    bad = [review % x for x in ((', "n": NaN', ""), (', "n": {"m": -Infinity}', ""), ("", " x"), ("", "]"), ("", "}"), ("", ',{"a": 1}'))]
    bad += [good[0].replace('"', "'"), review % (", // note\n", ""), review % (', "n": 01', "")]
    unreadable = [good[0].replace("4.0", rating) for rating in ('"4d"', '"NaN"', '"0x4"', "true", '"4,0"')]
    lines = spark.createDataFrame(list(enumerate(good + bad + unreadable)), "line_no bigint, value string")
    kept = {r.line_no for r in json_lines.kept_feed_reviews(lines).collect()}
    rejected = {r.line_no: r.reason for r in json_lines.quarantine_review_lines(lines).collect()}
    assert kept == set(range(len(good)))
    assert rejected == {len(good) + i: "malformed" if i < len(bad) else "bad_rating" for i in range(len(bad + unreadable))}
    assert {r.lines_present for r in json_lines.review_field_profile(lines.filter("line_no = 0")).collect()} == {1}
    assert json_lines.review_field_profile(lines.filter(f"line_no between {len(good)} and {len(good + bad) - 1}")).collect() == []


def test_rating_number_takes_numbers_only(spark):
    values = {"3.7": 3, "17": 17, '"17"': 17, '" 17 "': 17, "null": 0, '"NaN"': None, '"Infinity"': None, '"3.7"': None, "true": None}
    rows = [(i, f'{{"parent_asin": "P", "rating_number": {v}}}') for i, v in enumerate(values)]
    lines = spark.createDataFrame([*rows, (99, rows[0][1] + " x")], "line_no bigint, value string")
    loaded = {r.line_no: r.rating_number for r in json_lines.parse_catalog_lines(lines).collect()}
    assert loaded == {i: n for i, n in enumerate(values.values()) if n is not None}
    rejected = {r.line_no: r.reason for r in json_lines.quarantine_catalog_lines(lines).collect()}
    assert rejected == {99: "malformed"} | {i: "bad_number" for i, n in enumerate(values.values()) if n is None}
