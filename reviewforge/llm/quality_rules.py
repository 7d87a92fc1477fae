"""Quality rules: a table of thresholds compiled into one projection.

Words are runs of characters other than the six ASCII white-space characters.
The measures of a text and the verdict on it are built-in column expressions,
so a text is judged where it lies, without user functions or a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# The most frequent function words of English, French, German and Spanish, in lower case. Running text in
# these languages is a quarter to a half such words; lists, tables, shouted or garbled text have few.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou son aux "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als auch es werden aus er hat dass sie nach "
    "el y los las por con no su para al lo como más pero sus o este sí porque esta entre cuando muy sin sobre"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when the measure lies within [low, high]; a bound of None is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("enough_words", "n_words", low=50),
    Rule("repeated_phrases", "repeat_ratio", high=0.5),
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("function_words", "stop_ratio", low=0.08),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row with a struct column `_m` of its text's counts and ratios; a null text has no words and no lines.

    n_repeat_words counts the words that lie in a three-word window found at least twice, the first included.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(content, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    w, h, s = F.col("_words"), F.col("_windows"), F.col("_sorted")
    step = docs.withColumns({"_words": words, "_lines": lines})
    step = step.withColumn(
        "_windows",
        F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)),
            )
        ),
    )
    step = step.withColumn("_sorted", F.array_sort(h))
    # Most texts repeat no window, and stop here; the others sort their windows with positions.
    repeats = F.exists(F.sequence(F.lit(1), F.size(s) - 1), lambda i: F.get(s, i) == F.get(s, i - 1))
    step = step.withColumn(
        "_placed",
        F.when(
            (F.size(s) > 1) & repeats, F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        ),
    )
    p = F.col("_placed")
    same = lambda x, i: F.coalesce(F.get(p, i)["h"] == x["h"], F.lit(False))
    twice = F.filter(p, lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    without = lambda chars: F.length(F.translate(content, chars, ""))
    plain = F.filter(w, lambda word: F.rtrim(word, F.lit(".,;:")).isin(STOP_WORDS))
    step = step.withColumn(
        "_m",
        F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            without(SPACE).cast("bigint").alias("word_chars"),
            (F.length(content) - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
            F.size("_lines").cast("bigint").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
            F.coalesce(F.size(covered), F.lit(0)).cast("bigint").alias("n_repeat_words"),
            F.size(plain).cast("bigint").alias("n_stop_words"),
        ),
    )
    return step.drop("_words", "_lines", "_windows", "_sorted", "_placed")


def ratio(measure: str) -> Column:
    """A measure of `_m`, or one of the ratios derived from it; 0 for a text without words."""
    parts = {
        "repeat_ratio": ("n_repeat_words", "n_words"),
        "mean_word_chars": ("word_chars", "n_words"),
        "symbol_ratio": ("n_symbols", "word_chars"),
        "stop_ratio": ("n_stop_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
    }
    if measure not in parts:
        return F.col(f"_m.{measure}")
    top, bottom = (F.col(f"_m.{x}") for x in parts[measure])
    return F.when(bottom > 0, top / bottom).otherwise(0.0)


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression over `_m`."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= ratio(rule.measure) >= rule.low
        if rule.high is not None:
            verdict &= ratio(rule.measure) <= rule.high
    return verdict


def good_texts(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes every rule, unchanged. A null or empty text fails."""
    # The optimizer would copy the measures into a filter once for each use. A verdict that involves the row's
    # number, which is never negative, is computed once and stays below the filter.
    verdict = passes(rules) & (F.monotonically_increasing_id() >= 0)
    return measures(docs, text).withColumn("_keep", verdict).drop("_m").filter("_keep").drop("_keep")
