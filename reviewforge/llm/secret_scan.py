"""Find secrets with regular expressions, behind a trigram index.

Each rule's pattern is turned into a Boolean query over trigrams that any match
must contain. One pass over the texts records which of the rules' trigrams each
text holds, as the bits of a number: the postings, kept with the row they
belong to. Intersecting postings is then a test of bits, and only texts that
satisfy a rule's query are searched with its pattern. A rule without mandatory
trigrams searches every text. Everything is a built-in column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as C
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One conjunct of a query: alternatives, of which one must have all its trigrams in the text.
Clause = frozenset[frozenset[str]]


@dataclass(frozen=True)
class SecretRule:
    """A pattern, the group that holds the secret (0: the match) and the characters it needs at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=16),
    SecretRule("hex", r"[0-9a-f]+", least=32),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]+", least=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
)


def trigram_query(pattern: str, most: int = 64) -> frozenset[Clause]:
    """Clauses that every text with a match satisfies, in lower case; empty when no trigram is mandatory.

    Walks the parsed pattern and keeps the set of strings that the part read so far can end in. Where that
    set would pass `most` strings or becomes unbounded, the strings so far give a clause and a new set begins.
    """
    clauses: set[Clause] = set()

    def flush(strings: set[str]) -> None:
        if all(len(s) > 2 for s in strings):
            clauses.add(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))

    def finite(items) -> set[str] | None:
        """All strings that the items match, or None if there are too many."""
        strings = {""}
        for item in items:
            more = one(item)
            if more is None or len(strings) * len(more) > most:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    def one(item) -> set[str] | None:
        op, value = item
        if op is C.LITERAL:
            return {chr(value).lower()}
        if op is C.IN and all(kind is C.LITERAL for kind, _ in value):
            return {chr(x).lower() for _, x in value}
        if op is C.SUBPATTERN:
            return finite(value[3])
        if op is C.BRANCH:
            found = [finite(x) for x in value[1]]
            return None if None in found else set().union(*found)
        if op is C.MAX_REPEAT and value[1] == 1:
            found = finite(value[2])
            return found if value[0] == 1 or found is None else found | {""}
        return None

    strings = {""}
    for item in _parser.parse(pattern):
        more = one(item)
        if more is None or len(strings) * len(more) > most:
            flush(strings)
            strings = {""} if more is None else more
        else:
            strings = {a + b for a in strings for b in more}
    flush(strings)
    return frozenset(clauses)


def find_spans(content: Column, rule: SecretRule) -> Column:
    """Array of (kind, start, end) of a rule's matches, leftmost first, without those too short.

    Offsets count code points. They come from the lengths of the matches and of the text between them.
    """
    whole = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(0))
    secret = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(rule.group))
    between = F.split(content, rule.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["between"])
        end = begin + F.length(x["whole"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        long_enough = F.length(x["secret"]) >= rule.least
        return F.struct(
            end.alias("at"), F.when(long_enough, F.concat(state["found"], span)).otherwise(state["found"]).alias("found")
        )

    # There is one more piece between matches than matches; the last has no match after it.
    zipped = F.filter(
        F.arrays_zip(between.alias("between"), whole.alias("whole"), secret.alias("secret")),
        lambda x: x["whole"].isNotNull(),
    )
    return F.aggregate(
        zipped,
        start,
        add,
        lambda state: F.transform(
            state["found"], lambda x: F.struct(F.lit(rule.kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
        ),
    )


def scan_secrets(
    docs: DataFrame, text: str = "text", out: str = "secrets", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """Add an array of the secrets' spans (kind, start, end), ordered by start and then by the rules' order.

    A null or empty text has none. Spans of different kinds may overlap. A column named like `out` is replaced.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    words = [trigrams[i : i + 62] for i in range(0, len(trigrams), 62)]
    lower = F.col("_lower")
    posting = [
        reduce(Column.bitwiseOR, [F.when(F.contains(lower, F.lit(t)), 1 << i).otherwise(0).cast("bigint") for i, t in enumerate(part)])
        for part in words
    ]
    indexed = docs.withColumn("_lower", F.lower(F.coalesce(F.col(text), F.lit(""))))
    indexed = indexed.withColumns({f"_posting{k}": x for k, x in enumerate(posting)}).drop("_lower")

    def holds(option: frozenset[str]) -> Column:
        masks = [sum(1 << i for i, t in enumerate(part) if t in option) for part in words]
        tests = [F.col(f"_posting{k}").bitwiseAND(F.lit(m).cast("bigint")) == m for k, m in enumerate(masks) if m]
        return reduce(Column.__and__, tests)

    content, none = F.coalesce(F.col(text), F.lit("")), F.array().cast("array<struct<kind:string,start:int,end:int>>")
    found = []
    for rule, query in queries.items():
        possible = [reduce(Column.__or__, map(holds, clause)) for clause in query]
        if not query:
            # A full search, which may stop at the first match that is long enough when the pattern allows it.
            possible = [content.rlike(rule.pattern)] if rule.least == 1 or rule.group else [
                F.exists(F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(0)), lambda m: F.length(m) >= rule.least)
            ]
        found.append(F.when(reduce(Column.__and__, possible), find_spans(content, rule)).otherwise(none))
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    ranked = F.transform(
        F.concat(*found), lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("rank"), x.alias("span"))
    )
    spans = F.transform(F.array_sort(ranked), lambda x: x["span"])
    return indexed.withColumn(out, spans).drop(*[f"_posting{k}" for k in range(len(words))])


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put a mark in the place of every secret; overlapping secrets give one mark. Other texts stay as they are."""
    content = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, x: Column) -> Column:
        gap = F.concat(state["done"], F.substring(content, state["at"] + 1, x["start"] - state["at"]), F.lit(mark))
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"), F.when(x["start"] >= state["at"], gap).otherwise(state["done"]).alias("done")
        )

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(content, state["at"] + 1, F.length(content)))

    scanned = scan_secrets(docs, text, "_secrets")
    clean = F.when(F.size("_secrets") > 0, F.aggregate("_secrets", start, cut, finish)).otherwise(content)
    return scanned.withColumn(text, clean).drop("_secrets")
