"""The similarity join finds the same components as comparing all pairs."""

from __future__ import annotations

import random

import pytest

from reviewforge.llm.components import components
from reviewforge.llm.similarity_join import link_similar

from .samples import ODD_TEXTS, lower_ascii, prose, words_of


def shingles(text: str | None, words: int) -> frozenset:
    found = words_of(lower_ascii(text))
    if len(found) < words:
        return frozenset([tuple(found)] if found else [])
    return frozenset(zip(*(found[k:] for k in range(words))))


def all_pairs(rows: list[tuple], words: int, percent: int) -> dict[int, tuple[int, int, int]]:
    sets, root, links = {i: shingles(t, words) for i, t in rows}, {i: i for i, _ in rows}, dict.fromkeys((i for i, _ in rows), 0)
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], links[i]) for i in sets}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_same_as_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = [*ODD_TEXTS, *ODD_TEXTS[:9]]
    for _ in range(12):
        text = prose(rng)
        texts.append(text)
        for _ in range(rng.randint(0, 6)):
            # Each version changes the one before, so that chains of links occur.
            changed = text.split(" ")
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = "other"
            text = " ".join(changed)
            texts.append(text)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    # The added columns have names that the join uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, part int")
    found = link_similar(docs, words=words, percent=percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == all_pairs(rows, words, percent)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert link_similar(spark.createDataFrame([], schema)).collect() == []
    rows = link_similar(spark.createDataFrame([(None, "a b c d e"), (3, "a b c d e"), (None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_links) for r in rows) == [(0, 0, 0), (0, 3, 1), (3, 3, 1)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("(id * 7) % 41 as a", "((id + 1) * 7) % 41 as b")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(i, 0) for i in range(41)}
