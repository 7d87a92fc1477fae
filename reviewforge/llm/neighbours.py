"""Approximate nearest neighbours with partitions learned from a neighbour graph.

A bounded sample of the vectors is linked to its nearest neighbours. The graph is cut
into parts of equal size that separate few neighbours, and a small classifier learns
which parts a vector's neighbours lie in. Every vector is then stored in its most
probable part. A query looks into its most probable parts and is compared there with
all vectors, exactly.

How many parts a query needs is measured on sampled vectors that took no part in
learning, so recall does not depend on a setting tuned to one table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewforge.session import shared_dir

# Numbers in the vectors, and in the queries, that one task compares at most; and inner products held at once.
TASK_VALUES = 8_000_000
HELD_PRODUCTS = 4_000_000


def nearest(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k points with the largest inner product for each query, in no order."""
    rows = [np.argpartition(-(queries[i : i + 500] @ points.T), k - 1, axis=1)[:, :k] for i in range(0, len(queries), 500)]
    return np.concatenate(rows)


def bisect(a: np.ndarray, b: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a graph of n nodes and edges a-b in halves that few edges cross; True for one of them."""
    degree = np.bincount(a, minlength=n) + np.bincount(b, minlength=n) + 1.0
    spread = lambda x: np.bincount(a, x[b], n) + np.bincount(b, x[a], n)
    # The second eigenvector of the random walk changes least along edges.
    x = rng.standard_normal(n)
    for _ in range(60):
        x = (x + (x + spread(x)) / degree) / 2
        x -= (x * degree).sum() / degree.sum()
        x /= np.abs(x).max() + 1e-30
    side = np.zeros(n, dtype=bool)
    side[np.argsort(x, kind="stable")[n // 2 :]] = True
    for _ in range(10):
        # Exchange equally many nodes that have more edges to the other side.
        gain = -spread(np.where(side, 1.0, -1.0)) * np.where(side, 1, -1)
        left, right = (np.flatnonzero(side == s) for s in (False, True))
        left, right = (s[np.argsort(-gain[s], kind="stable")] for s in (left, right))
        m = min(len(left), len(right))
        swap = np.flatnonzero(gain[left[:m]] + gain[right[:m]] > 0)[: max(1, n // 50)]
        if not len(swap):
            break
        side[left[swap]], side[right[swap]] = True, False
    return side


def balanced_parts(links: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """A part below 2 ** levels for each node, given each node's neighbours; parts differ by few nodes in size."""
    rng = np.random.default_rng(seed)
    part = np.zeros(len(links), dtype=np.int64)
    a, b = np.repeat(np.arange(len(links)), links.shape[1]), links.ravel()
    for _ in range(levels):
        halves = np.zeros(len(links), dtype=np.int64)
        for p in np.unique(part):
            nodes = np.flatnonzero(part == p)
            place = np.full(len(links), -1)
            place[nodes] = np.arange(len(nodes))
            inside = (place[a] >= 0) & (place[b] >= 0)
            halves[nodes] = bisect(place[a[inside]], place[b[inside]], len(nodes), rng)
        part = 2 * part + halves
    return part


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class Router:
    """Tells in which parts of the index a vector's neighbours are probable."""

    hidden: np.ndarray
    output: np.ndarray
    looks: int

    @property
    def parts(self) -> int:
        return self.output.shape[1]

    @staticmethod
    def features(vectors: np.ndarray) -> np.ndarray:
        norm = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.append(vectors / norm, np.ones((len(vectors), 1)), axis=1)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts, most probable first."""
        inner = np.maximum(self.features(vectors) @ self.hidden, 0)
        return np.argsort(-np.append(inner, np.ones((len(inner), 1)), axis=1) @ self.output, axis=1, kind="stable")

    @classmethod
    def learn(cls, sample: np.ndarray, levels: int, recall: float, k: int, seed: int = 0) -> Router:
        """Fit 2 ** levels parts and a classifier to four fifths of the sample, and the number of looks to the rest.

        A sample of fewer than ten vectors a part gives a single part.
        """
        if len(sample) < 10 << levels:
            return cls(np.zeros((sample.shape[1] + 1, 1)), np.zeros((2, 1)), 1)
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(sample))
        held, known = sample[order[: len(sample) // 5]], sample[order[len(sample) // 5 :]]
        links = nearest(known, known, min(k, len(known)))
        part = balanced_parts(links, levels, seed)
        wanted = np.zeros((len(known), 1 << levels))
        np.add.at(wanted, (np.repeat(np.arange(len(known)), links.shape[1]), part[links].ravel()), 1 / links.shape[1])
        x = cls.features(known)
        model = cls(rng.standard_normal((x.shape[1], 128)) * x.shape[1] ** -0.5 * 4, np.zeros((129, 1 << levels)), 1 << levels)
        model.train(x, wanted, rng)
        # Held-out vectors look for their neighbours where the classifier has stored them.
        home = model.ranked(known)[:, 0]
        place = np.argsort(model.ranked(held), axis=1)
        needed = np.take_along_axis(place, home[nearest(held, known, min(k, len(known)))], axis=1)
        model.looks = int(np.quantile(needed, recall, method="higher")) + 1
        return model

    def train(self, x: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, rounds: int = 30, rate: float = 0.01) -> None:
        """Minimise cross-entropy by gradient steps with Adam."""
        state = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.hidden, self.output)]
        step = 0
        for _ in range(rounds):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 250)):
                step += 1
                inner = np.maximum(x[rows] @ self.hidden, 0)
                full = np.append(inner, np.ones((len(rows), 1)), axis=1)
                error = (softmax(full @ self.output) - wanted[rows]) / len(rows)
                back = (error @ self.output[:-1].T) * (inner > 0)
                for w, g, (m, v) in zip((self.hidden, self.output), (x[rows].T @ back, full.T @ error), state):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def matrix(table: pa.Table | pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    lists = table[column] if isinstance(table, pa.RecordBatch) else table[column].combine_chunks()
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def best_in_block(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """The k vectors of the block nearest to each query: key, id and score, with ties for the last place kept fairly.

    A point has the smallest ids of all copies of its vector.
    """
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    if not len(queries) or not len(points):
        return schema.empty_table()
    x, y = matrix(queries), matrix(points)
    ids = points["ids"].combine_chunks()
    counts, flat = np.array(ids.value_lengths(), dtype=np.int64), ids.flatten().to_numpy()
    first, out = np.cumsum(counts) - counts, []
    step = max(1, HELD_PRODUCTS // len(y))
    for at in range(0, len(x), step):
        scores = x[at : at + step] @ y.T
        least = np.partition(scores, max(0, len(y) - k), axis=1)[:, max(0, len(y) - k)]
        query, point = np.nonzero(scores >= least[:, None])
        n = counts[point]
        entry = np.repeat(first[point] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        query, id, score = np.repeat(query, n), flat[entry], np.repeat(scores[query, point], n)
        order = np.lexsort((id, -score, query))
        query = query[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append((query[keep] + at, id[order][keep], score[order][keep]))
    query, id, score = (np.concatenate(c) for c in zip(*out))
    return pa.table([queries["key"].combine_chunks().take(pa.array(query)), pa.array(id), pa.array(score)], schema=schema)


def nearest_neighbours(
    vectors: DataFrame, asks: str, k: int = 20, id: str = "vec_id", vector: str = "embedding",
    levels: int = 5, sample: int = 10_000, recall: float = 0.94,
) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank from 1, vec_id and score, the inner product.

    `asks` is an SQL condition that tells which rows are queries; all rows but a query's own are its candidates. Equal
    scores go by smaller id. A query with fewer candidates gets all.

    Rows take no part if their id is null, or if the vector is null, empty, zero, or holds a null or non-finite
    number, or if it isn't as long as most vectors. Of rows with equal ids, the one with the greatest vector counts. An
    empty table gives no rows.

    The index has 2 ** levels parts. It is fitted to at most `sample` distinct vectors and holds all vectors. Queries
    look into as many parts as gave `recall` on sampled vectors. Copies of a vector are compared once, so a very common one costs
    no more than a rare one.
    """
    spark, kind = vectors.sparkSession, vectors.schema[vector].dataType.simpleString()
    shared_dir(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.expr(asks).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.filter(F.size("vector") == common.n).groupBy("id").agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    rows = rows.withColumn("key", F.xxhash64("vector")).checkpoint()

    # A query finds at most k copies of one vector besides itself.
    copies = Window.partitionBy("key").orderBy("id")
    points = rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    points = points.groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    chosen = points.orderBy(F.xxhash64("key")).limit(sample).select("vector").toArrow()
    router = Router.learn(matrix(chosen), levels, recall, k)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = router.ranked(matrix(batch))[:, 0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home)], [*batch.schema.names, "part"])

    stored = points.mapInArrow(store, f"key bigint, vector {kind}, ids array<bigint>, part int")
    most = max(1, TASK_VALUES // common.n)
    queries = rows.filter("asks").groupBy("key").agg(F.first("vector").alias("vector")).checkpoint()
    slices = queries.count() // most + 1
    blocks = np.zeros(router.parts, dtype=np.int64)
    for part, n in stored.groupBy("part").count().collect():
        blocks[part] = n // most + 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                parts = router.ranked(matrix(some))[:, : router.looks].ravel()
                row = np.repeat(np.repeat(np.arange(some.num_rows), router.looks), blocks[parts])
                block = np.arange(len(row)) - np.repeat(np.cumsum(blocks[parts]) - blocks[parts], blocks[parts])
                sent = some.take(pa.array(row))
                extra = [pa.array(np.repeat(parts, blocks[parts]).astype(np.int32)), pa.array(block)]
                yield pa.RecordBatch.from_arrays([*sent.columns, *extra], [*some.schema.names, "part", "block"])

    routed = queries.mapInArrow(route, f"key bigint, vector {kind}, part int, block bigint")
    routed = routed.withColumn("slice", F.pmod("key", F.lit(slices)))
    held = F.element_at(F.lit(blocks.tolist()), F.col("part") + 1)
    every_slice = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint")))
    stored = stored.withColumn("block", F.pmod("key", held)).withColumn("slice", every_slice)
    place = ["part", "block", "slice"]
    met = routed.groupBy(*place).cogroup(stored.groupBy(*place))
    found = met.applyInArrow(lambda q, p: best_in_block(q, p, k + 1), "key bigint, id bigint, score double")

    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    lists = found.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("near"))
    # Many queries can have one vector; adaptive execution splits such keys.
    answers = rows.filter("asks").select("key", F.col("id").alias("query_id")).join(lists, "key")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    ranked = answers.select("query_id", F.posexplode(others).alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("vec_id"), "x.score")

