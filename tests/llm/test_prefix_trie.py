"""The trie of conversations is the one that plain dictionaries give."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reviewforge.llm import prefix_trie as trie

# Made-up turns: conversation, turn, role, text.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (3, 2, "user", "é🎉"), (4, 0, "user", "bye"),
    (5, None, None, None), (5, 0, "user", "hi"), (6, 0, "", ""), (6, 1, "user", "hi"), (6, 1, "user", "hi"),
    (7, 0, "userh", "i"), (8, 5, "user", "hi"), (None, 0, "user", "hi"), (-9, 0, "user", "hi"),
]


def expected(turns: list[tuple], named: list[int] = ()) -> list[tuple]:
    talks: dict[int, list] = {c: [] for c in named}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for *_, role, text in sorted(rows)) for c, rows in talks.items()}
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children = {p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members) for p in members}
    out = []
    for p, inside in members.items():
        below = [q for q in members if q[: len(p)] == p]
        out.append((
            min(inside), len(p), min(members[p[:-1]]) if p else None, len(inside), children[p],
            sum(children[q] == 0 for q in below), sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q),
            hashlib.sha256(",".join(map(str, sorted(c for c in inside if paths[c] == p))).encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def found(spark, turns: list[tuple], named: list[int] | None = None) -> list[tuple]:
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, depth string")
    ids = None if named is None else spark.createDataFrame([(c,) for c in named], "conv_id long")
    return sorted(map(tuple, trie.end_digests(*trie.prefix_trie(table, ids)).collect()), key=repr)


@pytest.mark.parametrize("shard_turns", [1, 3, 500_000])
def test_nodes_whatever_the_size_of_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    many = [(c, t, rng.choice("ab"), rng.choice(["x", "yy"])) for c in range(100, 250) for t in range(rng.choice([1, 2, 3, 7]))]
    same = [(1000 + c, t, "a", "same") for c in range(70) for t in range(3)]
    long = [(2000 + c, t, "a", "x") for c in range(2) for t in range(60 + c)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        assert found(spark, TURNS) == expected(TURNS)
        assert found(spark, many + same + long + TURNS) == expected(many + same + long + TURNS)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_without_turns_count_when_named(spark):
    assert found(spark, TURNS, [1, 50, 60, 60, None]) == expected(TURNS, [50, 60])
    assert found(spark, [], [50]) == expected([], [50]) == [(50, 0, None, 1, 0, 1, 0, hashlib.sha256(b"50").hexdigest())]
    assert found(spark, []) == []


def test_pairs_close_where_a_stack_closes_them():
    rng = random.Random(5)
    for n in (1, 2, 31, 32, 33, 3000):
        depths = [0]
        while len(depths) < n:
            depths.append(rng.randint(max(1, depths[-1] - 40), depths[-1] + 1) if rng.random() < 0.1 else depths[-1] + 1)
        tree = trie.Parentheses(np.array(depths))
        stack, closes, position = [], {}, 0
        for i, d in enumerate([*depths, 0]):
            while len(stack) > d or (i == n and stack):
                closes[stack.pop()] = position
                position += 1
            stack.append(i)
            position += 1
        assert tree.find_close().tolist() == [closes[i] for i in range(n)]
