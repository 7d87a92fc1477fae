"""The neighbours found are those of comparing all pairs, exactly for few vectors and mostly for many."""

from __future__ import annotations

import numpy as np
import pytest

from reviewforge.llm import jobs, neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows: list[tuple], every: int, k: int) -> dict[int, list[tuple]]:
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64)
    found = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), round(float(scores[j]), 9)) for j in order]
    return found


def collected(found) -> dict[int, list[tuple]]:
    lists: dict[int, list[tuple]] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        lists.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
        assert r["rank"] == len(lists[r.query_id])
    return lists


@pytest.mark.parametrize("task_values", [8_000_000, 60])
def test_few_vectors_with_ties_copies_and_odd_rows(spark, monkeypatch, task_values):
    monkeypatch.setattr(neighbours, "TASK_VALUES", task_values)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-2, 3, 4).tolist()) for i in range(90)] + [(i, [1, 2, 0, 1]) for i in range(100, 160)]
    rows = [(i, [float(a) for a in v]) for i, v in rows if any(v)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 4, [1.0, None, 1.0, 1.0], [nan, 1.0, 1.0, 1.0], [inf, 1.0, 1.0, 1.0], [9.0] * 5]
    more = [(1000 + 10 * i, v) for i, v in enumerate(odd)] + [(None, [9.0] * 4), *rows[:20], (rows[0][0], [-9.0] * 4)]
    table = spark.createDataFrame([(*r, "extra") for r in rows + more], SCHEMA)
    for k in (1, 7, 500):
        assert collected(neighbours.nearest_neighbours(table, "vec_id % 10 = 0", k=k)) == brute_force(rows, 10, k)
    assert neighbours.nearest_neighbours(table.limit(0), "vec_id % 10 = 0").collect() == []


def test_most_neighbours_are_found_among_many_vectors(spark, tmp_path):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 24))
    x = centres[rng.integers(0, 40, 8000)] + 0.7 * rng.standard_normal((8000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found, wanted = collected(jobs.nearest_vectors(spark, str(tmp_path))), brute_force(rows, 20, 20)
    assert found.keys() == wanted.keys() and all(len(f) == 20 for f in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.9 * 20 * len(wanted)


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(7)
    x = np.repeat(np.eye(8), 50, axis=0) + 0.05 * rng.standard_normal((400, 8))
    part = neighbours.balanced_parts(neighbours.nearest(x, x, 10), 3)
    assert set(np.bincount(part)) == {50}
    assert all(len(set(part[i : i + 50])) == 1 for i in range(0, 400, 50))
