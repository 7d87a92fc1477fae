"""Parsing of raw JSON Lines feeds inside the JVM.

Each line is parsed with ``from_json`` against a declared schema in which every
scalar is read as a string. That keeps a quoted ``"4.0"`` and a bare ``4.0``
alike, makes bad values visible instead of failing the row, and means no
schema inference pass over the input. Only standard JSON counts: a line with
single quotes, a bare NaN or anything after its object is not an object.
``json_object_keys`` tells an absent key from an explicit ``null``. A second,
typed parse of three fields tells JSON numbers from numeric strings where the
catalogue rules need it. No Python runs on the executors.

Field names match exactly: a key that differs only in case from a declared one
(``Rating`` beside ``rating``) is ignored, and when a key repeats in one object
the last value wins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewforge.config import DEFAULT_CONFIG, FeatureConfig
from reviewforge.functions.columns import (
    INTEGER_PATTERN,
    is_decimal_text,
    join_list,
    trim_whitespace,
)
from reviewforge.operators.cleaning import REVIEW_COLUMNS, is_valid_review

REVIEW_RAW_SCHEMA = ", ".join(f"{c} string" for c in REVIEW_COLUMNS)

CATALOG_FIELDS = [
    "main_category",
    "title",
    "average_rating",
    "rating_number",
    "price",
    "store",
    "parent_asin",
    "features",
    "description",
]
CATALOG_RAW_SCHEMA = ", ".join(f"{c} string" for c in CATALOG_FIELDS)
# Typed reading of the fields whose JSON type matters: a number (not a string)
# for rating_number, and real lists for features and description.
CATALOG_TYPED_SCHEMA = "rating_number double, features array<string>, description array<string>"

CATALOG_LINE_COLUMNS = [
    "line_no",
    "main_category",
    "title",
    "average_rating",
    "rating_number",
    "price",
    "store",
    "parent_asin",
    "features_text",
    "description_text",
]


def has_content(value: str | Column = "value") -> Column:
    """The line holds at least one non-white-space character."""
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(f"[^ \\t\\n\\x0B\\f\\r]")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(schema: str, value: str = "value") -> Column:
    """The line's fields as a struct; NULL when the line is not one JSON object and nothing else.

    The parser ignores what follows a complete value. Inside brackets, anything that follows the object either
    breaks the array or adds to it; only a closing bracket doesn't, and that breaks an enclosing object.
    """
    line = F.col(value)
    items = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{schema}>>", STRICT)
    closed = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()
    return F.when(closed & (F.size(items) == 1), F.get(items, F.lit(0)))


def as_number(text: Column) -> Column:
    """The text without outer white space if it is a decimal number, else NULL."""
    return F.when(is_decimal_text(text), trim_whitespace(text))


def _defaulted(raw: Column, converted: Column, default) -> Column:
    """Absent or null gives the default; a present value that does not convert gives NULL."""
    return F.when(raw.isNull(), F.lit(default)).otherwise(converted)


def _to_long(raw: Column) -> Column:
    return F.coalesce(as_number(raw).try_cast("bigint"), as_number(raw).try_cast("double").try_cast("bigint"))


def _to_int(raw: Column) -> Column:
    return F.coalesce(as_number(raw).try_cast("int"), as_number(raw).try_cast("double").try_cast("int"))


def parse_review_fields(lines: DataFrame, value: str = "value", keep: Iterable[str] = ("line_no",)) -> DataFrame:
    """The nine typed, defaulted review fields of every non-blank line.

    A line that is not a JSON object loads with every field absent. Numeric
    strings and numbers such as 2.0 convert, 'true'/'false' strings convert, and
    a present value that does not convert is NULL rather than the default.
    """
    keep = list(keep)
    parsed = lines.filter(has_content(value)).select(
        *keep, parse_object(REVIEW_RAW_SCHEMA, value).alias("_j")
    )

    def j(name: str) -> Column:
        return F.col(f"_j.{name}")

    return parsed.select(
        *keep,
        _defaulted(j("rating"), as_number(j("rating")).try_cast("float"), 0.0).cast("float").alias("rating"),
        F.coalesce(j("title"), F.lit("")).alias("title"),
        F.coalesce(j("text"), F.lit("")).alias("text"),
        j("asin").alias("asin"),
        j("parent_asin").alias("parent_asin"),
        j("user_id").alias("user_id"),
        _defaulted(j("timestamp"), _to_long(j("timestamp")), 0).cast("bigint").alias("timestamp"),
        _defaulted(j("verified_purchase"), j("verified_purchase").try_cast("boolean"), False).alias(
            "verified_purchase"
        ),
        _defaulted(j("helpful_vote"), _to_int(j("helpful_vote")), 0).cast("int").alias("helpful_vote"),
    )


def review_line_status(lines: DataFrame, value: str = "value", config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every review line with the first reason it yields no clean review (NULL when it does).

    Reasons, in order: blank, malformed (not a JSON object), no_user,
    no_product, bad_rating (absent, null, unconvertible or out of range).
    """
    with_parts = lines.select("*", parse_object(REVIEW_RAW_SCHEMA, value).alias("_j"))
    rating = as_number(F.col("_j.rating")).try_cast("float")
    reason = (
        F.when(~has_content(value), "blank")
        .when(F.col("_j").isNull(), "malformed")
        .when(F.col("_j.user_id").isNull(), "no_user")
        .when(F.col("_j.parent_asin").isNull(), "no_product")
        .when(
            rating.isNull() | (rating < F.lit(config.min_rating)) | (rating > F.lit(config.max_rating)),
            "bad_rating",
        )
    )
    return with_parts.withColumn("reason", reason).drop("_j")


def quarantine_review_lines(lines: DataFrame, value: str = "value", config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Review lines that yield no clean review, each with its first failing reason."""
    return review_line_status(lines, value, config).filter(F.col("reason").isNotNull())


def parse_catalog_fields(lines: DataFrame, value: str = "value", keep: Iterable[str] = ("line_no",)) -> DataFrame:
    """Every catalogue line with its parsed fields and a ``reason`` it is rejected.

    Columns: the kept columns, the nine typed metadata columns and ``reason``,
    which is NULL for a loadable line and otherwise the first of blank,
    malformed, bad_number, bad_list or no_key. Absent strings take the
    placeholders 'Unknown', 'Unknown Product', 'Unknown Store' and an explicit
    null stays NULL; absent or null numbers give 0.
    """
    keep = list(keep)
    parts = lines.select(
        *keep,
        F.col(value).alias("_value"),
        F.json_object_keys(value).alias("_keys"),
        parse_object(CATALOG_RAW_SCHEMA, value).alias("_j"),
        F.from_json(F.col(value), CATALOG_TYPED_SCHEMA).alias("_t"),
    )

    def j(name: str) -> Column:
        return F.col(f"_j.{name}")

    def present(name: str) -> Column:
        return F.array_contains(F.col("_keys"), name)

    def decimal_ok(name: str) -> Column:
        return j(name).isNull() | is_decimal_text(j(name))

    # The typed parse reads the string "NaN" as a number, too.
    number_seen = F.coalesce(F.abs("_t.rating_number") < float("inf"), F.lit(False))
    rating_number_ok = j("rating_number").isNull() | number_seen | trim_whitespace(j("rating_number")).rlike(
        INTEGER_PATTERN
    )
    rating_number = F.when(number_seen, F.col("_t.rating_number").try_cast("int")).otherwise(
        trim_whitespace(j("rating_number")).try_cast("int")
    )

    def list_ok(name: str) -> Column:
        return j(name).isNull() | F.col(f"_t.{name}").isNotNull()

    reason = (
        F.when(~has_content("_value"), "blank")
        .when(F.col("_j").isNull(), "malformed")
        .when(~(decimal_ok("average_rating") & decimal_ok("price") & rating_number_ok), "bad_number")
        .when(~(list_ok("features") & list_ok("description")), "bad_list")
        .when(j("parent_asin").isNull(), "no_key")
    )

    def placeholder(name: str, default: str) -> Column:
        return F.when(present(name), j(name)).otherwise(F.lit(default))

    def number(name: str) -> Column:
        return F.coalesce(trim_whitespace(j(name)).try_cast("float"), F.lit(0.0).cast("float"))

    return parts.select(
        *keep,
        F.col("_value").alias(value),
        placeholder("main_category", "Unknown").alias("main_category"),
        placeholder("title", "Unknown Product").alias("title"),
        number("average_rating").alias("average_rating"),
        F.coalesce(rating_number, F.lit(0)).alias("rating_number"),
        number("price").alias("price"),
        placeholder("store", "Unknown Store").alias("store"),
        j("parent_asin").alias("parent_asin"),
        join_list("_t.features").alias("features_text"),
        join_list("_t.description").alias("description_text"),
        reason.alias("reason"),
    )


def parse_catalog_lines(lines: DataFrame, value: str = "value", keep: Iterable[str] = ("line_no",)) -> DataFrame:
    """Loadable catalogue lines as typed product records; parent_asin may be NULL.

    A line loads when it is a JSON object whose present, non-null numbers
    convert and whose lists are lists.
    """
    fields = parse_catalog_fields(lines, value, keep)
    loaded = fields.filter(F.col("reason").isNull() | (F.col("reason") == "no_key"))
    return loaded.select(*keep, *[c for c in CATALOG_LINE_COLUMNS if c != "line_no"])


def quarantine_catalog_lines(lines: DataFrame, value: str = "value", keep: Iterable[str] = ("line_no",)) -> DataFrame:
    """Catalogue lines that give no kept product, each with its first failing reason."""
    keep = list(keep)
    fields = parse_catalog_fields(lines, value, keep)
    return fields.filter(F.col("reason").isNotNull()).select(*keep, value, "reason")


def kept_feed_reviews(lines: DataFrame, config: FeatureConfig = DEFAULT_CONFIG, keep: Iterable[str] = ("line_no",)) -> DataFrame:
    """Feed lines that yield a clean review, as the nine typed review columns."""
    return parse_review_fields(lines, keep=keep).filter(is_valid_review(config))


# JSON value types reported by the field profile, keyed by the leading word of
# the Variant type name that schema_of_variant returns.
_VARIANT_KINDS = {
    "null": ["VOID"],
    "string": ["STRING"],
    "number": ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def review_field_profile(lines: DataFrame, value: str = "value") -> DataFrame:
    """Per top-level key of the JSON-object lines: presence, nulls and JSON value types.

    Each object is parsed into a map of Variant values, which keeps every JSON
    type apart (a quoted "4.0" is a string, 4.0 a number). When a key repeats in
    an object its last value is the one profiled; that choice is made inside the
    row, so the only shuffle is the partially aggregated count per key.
    """
    objects = lines.filter(parse_object("line string", value).isNotNull()).select(
        F.from_json(F.col(value), "map<string,variant>").alias("_m")
    )
    entries = F.map_entries(F.col("_m"))
    last_values = F.transform(
        F.array_distinct(F.map_keys(F.col("_m"))),
        lambda k: F.struct(
            k.alias("field"),
            F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].alias("val"),
        ),
    )
    fields = objects.select(F.inline(last_values))
    kind = F.when(F.col("val").isNull(), F.lit("VOID")).otherwise(
        F.regexp_extract(F.schema_of_variant("val"), r"^([A-Z]+)", 1)
    )
    aggs = [F.count(F.lit(1)).alias("lines_present")]
    for name, kinds in _VARIANT_KINDS.items():
        aggs.append(F.count_if(kind.isin(kinds)).alias(f"{name}_count"))
    return fields.groupBy("field").agg(*aggs)
