"""Find passages of a benchmark in texts, also when lightly edited.

By the q-gram lemma, a passage of n bytes that differs by at most e edits still
shares n - q + 1 - q * e of its q-grams with the text, all near one diagonal
(text position less passage position). Shared q-grams are counted in diagonal
bands that overlap by half. Only regions that reach the bound are aligned, and
only within the band. Case of A-Z and the kind of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewforge.llm.arrow import unused_name, with_columns
from reviewforge.llm.words import mix
from reviewforge.session import shared_dir

Q = 12
TABLE_BITS = 22
FOLDED = np.frombuffer(bytes(32 if b in b" \t\n\x0b\f\r" else b for b in bytes(range(256)).lower()), dtype=np.uint8)
LEAK = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType())]))


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of the Q bytes from each position on."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    at = lambda offset: np.ndarray(n, np.uint64, data, offset, (1,))
    return at(0) * np.uint64(0x9E3779B97F4A7C15) + (at(Q - 8) ^ (at(0) >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Passages:
    """An index of all q-grams of some passages."""

    ids: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    codes: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]], edit_rate: float, passage_bytes: int = 400) -> Passages:
        """Longer items give passages of this length that overlap by half or more, each of which is a leak of its own."""
        ids, texts = [], []
        for item, text in items:
            data = FOLDED[np.frombuffer(text.strip().encode(), dtype=np.uint8)]
            steps = -(-max(0, len(data) - passage_bytes) // (passage_bytes // 2))
            for at in np.linspace(0, max(0, len(data) - passage_bytes), steps + 1).astype(int):
                if len(data) >= Q:
                    ids.append(item)
                    texts.append(np.ascontiguousarray(data[at : at + passage_bytes]))
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - Q) // Q)
        codes = np.concatenate([grams(t) for t in texts] or [np.empty(0, dtype=np.uint64)])
        owner = np.repeat(np.arange(len(texts)), sizes - Q + 1)
        offset = np.arange(len(codes)) - np.repeat(np.cumsum(sizes - Q + 1) - (sizes - Q + 1), sizes - Q + 1)
        order = np.argsort(codes, kind="stable")
        table = np.zeros(1 << TABLE_BITS, dtype=bool)
        table[mix(codes) >> np.uint64(64 - TABLE_BITS)] = True
        return cls(ids, texts, edits, sizes - Q + 1 - Q * edits, codes[order], owner[order], offset[order], table)

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All shared q-grams: position in the data, passage, and position in the passage."""
        found = []
        for at in range(0, len(data), 1 << 20):
            codes = grams(data[at : at + (1 << 20) + Q - 1])
            near = np.flatnonzero(self.table[mix(codes) >> np.uint64(64 - TABLE_BITS)])
            first = np.searchsorted(self.codes, codes[near], side="left")
            times = np.searchsorted(self.codes, codes[near], side="right") - first
            rows = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            found.append((np.repeat(near + at, times), self.owner[rows], self.offset[rows]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 3

    def search(self, data: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, int]]:
        """Per text that holds a passage: the items and their fewest edits. bounds: where texts start, and the last end."""
        at, passage, offset = self.hits(data)
        text = np.searchsorted(bounds, at, side="right") - 1
        keep = at + Q <= bounds[text + 1] if len(at) else np.empty(0, dtype=bool)
        at, passage, offset, text = at[keep], passage[keep], offset[keep], text[keep]
        half = self.edits[passage] + 1
        band = (at - offset + max(map(len, self.texts), default=0)) // half
        keys = np.stack([np.tile(text, 2), np.tile(passage, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        starts = np.flatnonzero(np.any(np.diff(keys, axis=1, prepend=-2), axis=0)) if keys.size else np.empty(0, dtype=int)
        counts = np.diff(starts, append=keys.shape[1])
        leaks: dict[int, dict[int, int]] = {}
        for k in starts[counts >= self.least[keys[1, starts]]] if len(starts) else []:
            t, p, b = (int(x) for x in keys[:, k])
            item, most = self.ids[p], int(self.edits[p])
            known = leaks.get(t, {}).get(item)
            if known == 0:
                continue
            low = b * (most + 1) - max(map(len, self.texts))
            edits = banded_edits(self.texts[p], data, low - most, low + 3 * most + 2, int(bounds[t]), int(bounds[t + 1]))
            if edits <= most:
                leaks.setdefault(t, {})[item] = edits if known is None else min(known, edits)
        return leaks


def banded_edits(passage: np.ndarray, data: np.ndarray, low: int, high: int, begin: int, end: int) -> int:
    """Fewest edits that turn the passage into some part of data[begin:end], on diagonals low to high."""
    diagonals = np.arange(low, high + 1)
    far = len(passage) + 1
    # cost[d]: edits so far when the passage's next byte lies at data position next + d.
    cost = np.where((diagonals >= begin) & (diagonals <= end), 0, far)
    ramp = np.arange(len(diagonals))
    for i, byte in enumerate(passage):
        at = diagonals + i
        inside = (at >= begin) & (at < end)
        same = np.where(inside, cost + (data[np.clip(at, 0, len(data) - 1)] != byte), far)
        left_out = np.append(cost[1:], far) + 1
        # A step to the right takes in one more byte of the data.
        cost = np.minimum.accumulate(np.minimum(same, left_out) - ramp) + ramp
    return int(cost.min())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "leaks", edit_rate: float = 0.05,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Add an array of the benchmark items in each text (item_id, edits), ordered by item.

    Takes benchmark columns item_id and text. Edits are counted in bytes. A null text or item and an item of
    fewer than 12 bytes match nothing. An item of up to 400 bytes is found when the text holds all of it. Longer
    ones are found by any of their passages of 400 bytes; whatever quotes 600 bytes in a row holds one. Tasks get the
    benchmark in blocks of about `block_bytes`. Each further block takes a pass over the texts, which are written in
    between so that workers hold one block at a time. A column already named like `out` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    docs = docs.drop(out)
    temp = unused_name([*docs.columns, out], "found")
    if blocks > 1:
        shared_dir(docs.sparkSession)
    result = docs.withColumn(out, F.array().cast(LEAK))
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast(Passages.of([tuple(r) for r in rows], edit_rate))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(text).fill_null("")
                _, offsets, data = texts.buffers()
                bounds = np.frombuffer(offsets, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
                raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, dtype=np.uint8)
                leaks = shared.value.search(FOLDED[raw], bounds - bounds[0])
                found = [[{"item_id": i, "edits": e} for i, e in sorted(leaks.get(t, {}).items())] for t in range(len(texts))]
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
                yield with_columns(batch, set(), **{temp: pa.array(found, kind)})

        result = result.mapInArrow(search, T.StructType(list(result.schema.fields)).add(temp, LEAK))
        result = result.withColumn(out, F.array_sort(F.concat(out, temp))).drop(temp)
        if k < blocks - 1:
            result = result.checkpoint()
    return result
