"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM. None depends on the session time zone:
days, months and hours are computed from epoch values by integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

# The six characters Java's \s matches; token splitting and trimming use them.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A decimal number with optional sign, fraction and exponent, e.g. 12, -1, 9.5,
# .5, 5., 1e3, 2.5E-2. Text such as '', 'None', 'n/a', '12,99' or '$4.20' is not one.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer with optional sign, e.g. '17' or '-3'; '3.7' is not one.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single_precision(c: str | Column) -> Column:
    """Round a number to single precision, the type ratings and prices are kept in."""
    return col_(c).cast("float")


def trim_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space (space, tab, newlines, form feed)."""
    return F.regexp_replace(col_(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_decimal_text(c: str | Column) -> Column:
    """True when the text, once trimmed, is a decimal number; NULL for NULL input."""
    return trim_whitespace(c).rlike(DECIMAL_NUMBER_PATTERN)


def is_integer_text(c: str | Column) -> Column:
    return trim_whitespace(c).rlike(INTEGER_PATTERN)


def price_converts(c: str | Column) -> Column:
    """A catalogue price is loadable when it is NULL or decimal text."""
    return col_(c).isNull() | is_decimal_text(c)


def price_as_float(c: str | Column) -> Column:
    """Price text to single precision; NULL (absent) becomes 0.0."""
    return F.coalesce(trim_whitespace(c).try_cast("float"), F.lit(0.0).cast("float"))


def clean_price(price: str | Column, max_price: float) -> Column:
    """price widened to double when 0 < price < max_price, else 0.0."""
    p = col_(price)
    return F.when((p > 0) & (p < F.lit(max_price)), p.cast("double")).otherwise(F.lit(0.0))


def utc_day(millis: str | Column) -> Column:
    """Calendar day (UTC) of an epoch-millisecond value; zero, negative or NULL give 1970-01-01."""
    m = F.coalesce(col_(millis), F.lit(0))
    days = F.when(m > 0, F.floor(m / F.lit(MILLIS_PER_DAY))).otherwise(F.lit(0))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_month(millis: str | Column) -> Column:
    return F.trunc(utc_day(millis), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """A timestamp truncated to the start of its UTC hour, independent of the session zone."""
    secs = F.unix_seconds(col_(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def epoch_millis(ts: str | Column) -> Column:
    return F.unix_millis(col_(ts))


def join_list(c: str | Column) -> Column:
    """Join a list of strings with single spaces; a NULL or empty list gives ''."""
    return F.coalesce(F.concat_ws(" ", col_(c)), F.lit(""))


def combined_text(title: str | Column, features_text: str | Column, description_text: str | Column) -> Column:
    """Title, features and description joined with single spaces; a NULL title is skipped."""
    return F.concat_ws(" ", col_(title), col_(features_text), col_(description_text))


def tokenize(text: str | Column) -> Column:
    """Lower-case the text and split it at each white-space character.

    Leading and inner empty tokens stay, trailing ones go; '' gives [''] and
    all-space text gives []. This is the tokenization the TF-IDF vectors use.
    """
    lowered = F.lower(col_(text))
    stripped = F.regexp_replace(lowered, f"{WHITESPACE_CLASS}+$", "")
    return F.when(
        (F.length(lowered) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, WHITESPACE_CLASS, -1))


def recency_weight(timestamp: str | Column, cutoff_ms: int, recent: float, old: float) -> Column:
    """recent for reviews strictly after the cutoff, old for the rest (NULL counts as old)."""
    return F.when(F.coalesce(col_(timestamp), F.lit(0)) > F.lit(cutoff_ms), F.lit(float(recent))).otherwise(
        F.lit(float(old))
    )
