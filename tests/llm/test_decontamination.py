"""Benchmark passages are found with their true number of edits, and nothing else is."""

from __future__ import annotations

import random

from reviewforge.llm.decontamination import find_leaks

from .samples import ODD_TEXTS, prose


def fewest_edits(passage: bytes, text: bytes) -> int:
    """Edits between the passage and the part of the text that is nearest to it."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(passage, 1):
        above, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
    return min(row)


def test_same_as_full_alignment(spark):
    rng = random.Random(5)
    items = [(k, prose(rng, 25)) for k in range(6)]
    texts = list(ODD_TEXTS)
    for k in range(40):
        passage = list(items[k % 6][1])
        for _ in range(rng.choice([0, 0, 1, 3, 6, 9, 14])):
            at = rng.randrange(len(passage))
            passage[at : at + rng.randint(0, 1)] = rng.choice(["", "q", "zz"])
        texts.append(f"{prose(rng, 12)} {''.join(passage)} {prose(rng, 12)}")
    texts += [items[0][1].upper().replace(" ", "\n"), items[1][1] + items[2][1], prose(rng, 60)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([*items, (7, None), (None, "text without an id"), (8, "short")], "item_id long, text string")
    flat = lambda t: " ".join((t or "").lower().splitlines()).encode()
    for blocks in (16_000_000, 500):
        found = {r.doc_id: [tuple(x) for x in r.leaks] for r in find_leaks(docs, benchmark, block_bytes=blocks).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            if i < len(ODD_TEXTS):
                assert found[i] == []
                continue
            edits = [(k, fewest_edits(p.encode(), flat(text))) for k, p in items]
            assert found[i] == [(k, e) for k, e in edits if e <= int(0.05 * len(items[k][1]))], i


def test_long_items_leak_in_passages_of_one_length(spark):
    rng = random.Random(8)
    item = {n: prose(rng, 400)[:n].strip().ljust(n, "x") for n in (390, 490, 510, 3000)}
    parts = [(390, 0, 390), (390, 0, 300), (490, 0, 400), (490, 0, 350), (510, 0, 400), (510, 100, 356), (3000, 1111, 1711), (3000, 900, 1270)]
    texts = [f"{prose(rng, 30)} {item[n][a:b]} {prose(rng, 30)}" for n, a, b in parts]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, found string")
    benchmark = spark.createDataFrame(list(item.items()), "item_id long, text string")
    for blocks in (16_000_000, 1500):
        found = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs, benchmark, block_bytes=blocks).collect()}
        assert found == {i: [n] if b - a >= min(n, 400) else [] for i, (n, a, b) in enumerate(parts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text of some length")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a text of some length")], "item_id long, text string")
    assert find_leaks(docs.limit(0), benchmark).collect() == []
    assert [r.leaks for r in find_leaks(docs, benchmark.limit(0)).collect()] == [[]]
    assert [len(r.leaks) for r in find_leaks(docs, benchmark).collect()] == [1]
