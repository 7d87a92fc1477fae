"""Byte-level BPE: texts to token ids and back.

A text is cut by the split pattern. Each pre-token is looked up in two tiers.
A minimal perfect hash over the vocabulary answers for pre-tokens that are
tokens themselves. The rest are merged, lowest rank first, with a heap over
linked bytes. A worker remembers the pre-tokens it has met lately, up to a bound.

Texts are encoded where they lie, so nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewforge.llm.arrow import text_blocks, with_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What Python needs for an entry of a dictionary besides the characters.
ENTRY_BYTES = 170


class PerfectHash:
    """Maps each of n distinct keys to its own slot of n; answers -1 for any other key.

    Keys fall into buckets by a first hash. The largest buckets first, a seed is
    searched for each that sends all its keys to free slots. Buckets of one key
    take a slot that is left over and store it as a negative number.
    """

    def __init__(self, keys: list[bytes], bucket_keys: int = 2):
        self.n = len(keys)
        self.seeds = [0] * (self.n // bucket_keys + 1)
        self.keys: list[bytes | None] = [None] * self.n
        self.values = [-1] * self.n
        buckets: list[list[int]] = [[] for _ in self.seeds]
        for i, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % len(buckets)].append(i)
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in order:
            if len(buckets[b]) < 2:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(keys[i], seed) % self.n for i in buckets[b]}
                if len(slots) == len(buckets[b]) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for i in buckets[b]:
                self._put(xxhash.xxh3_64_intdigest(keys[i], seed) % self.n, keys[i], i)
        free = (s for s in range(self.n) if self.keys[s] is None)
        for b in order:
            if len(buckets[b]) == 1:
                slot = next(free)
                self.seeds[b] = -slot - 1
                self._put(slot, keys[buckets[b][0]], buckets[b][0])

    def _put(self, slot: int, key: bytes, value: int) -> None:
        self.keys[slot], self.values[slot] = key, value

    def get(self, key: bytes) -> int:
        """The position of the key in the list it was built from, or -1."""
        if not self.n:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.n
        return self.values[slot] if self.keys[slot] == key else -1


class BytePairCodec:
    """Encodes and decodes with a vocabulary of byte strings and their ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remember: int = 80_000_000):
        self.ranks, self.pattern, self.remember = ranks, pattern, remember
        tokens = list(ranks)
        self.whole, self.ids = PerfectHash(tokens), [ranks[t] for t in tokens]
        lengths = np.zeros(max(ranks.values(), default=-1) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), dtype=np.uint8)
        # Pre-tokens met lately, and those met before, with their ids; `remember` bounds the bytes of both together.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0

    @classmethod
    def from_text(cls, lines: str, **settings) -> BytePairCodec:
        """From the text of a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in lines.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, **settings)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one pre-token: join the adjacent pair of lowest rank, leftmost first, until none is left."""
        n, rank = len(word), self.ranks.get
        shift = n.bit_length()
        mask = (1 << shift) - 1
        # after[i]: where the piece that starts at i ends; 0 once another piece has taken it in.
        after, before = list(range(1, n + 1)), list(range(-1, n))
        heap = []
        for i in range(n - 1):
            r = rank(word[i : i + 2])
            if r is not None:
                heap.append((r << shift | i) << shift | i + 2)
        heapify(heap)
        while heap:
            top = heappop(heap)
            end, i = top & mask, top >> shift & mask
            middle = after[i]
            if middle == 0 or middle >= n or after[middle] != end:
                continue
            after[i], after[middle], before[end] = end, 0, i
            if end < n:
                r = rank(word[i : after[end]])
                if r is not None:
                    heappush(heap, (r << shift | i) << shift | after[end])
            left = before[i]
            if left >= 0:
                r = rank(word[left:end])
                if r is not None:
                    heappush(heap, (r << shift | left) << shift | end)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i : after[i]]])
            i = after[i]
        return ids

    def ids_of(self, piece: str) -> bytes:
        """Ids of one pre-token, remembered; when half of the bound is reached, what was not met since is forgotten."""
        ids = self.older.get(piece)
        if ids is None:
            word = piece.encode()
            at = self.whole.get(word)
            ids = np.array([self.ids[at]] if at >= 0 else self.merge(word), dtype=np.int32).tobytes()
        self.held += len(piece) + len(ids) + ENTRY_BYTES
        if self.held > self.remember // 2:
            self.recent, self.older, self.held = {}, self.recent, 0
        self.recent[piece] = ids
        return ids

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start and the last end. Null counts as empty."""
        split, parts, ends = regex.compile(self.pattern).findall, [], [0]
        for text in texts:
            pieces = split(text) if text else []
            try:
                ids = b"".join(map(self.recent.__getitem__, pieces))
            except KeyError:
                ids = b"".join([self.recent.get(piece) or self.ids_of(piece) for piece in pieces])
            parts.append(ids)
            ends.append(ends[-1] + len(ids) // 4)
        return np.frombuffer(b"".join(parts), dtype=np.int32), np.array(ends, dtype=np.int64)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inverse of encode: bytes of all rows, and where each row's bytes start and the last end."""
        lengths = self.lengths[ids]
        to = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[ids] - to[:-1], lengths) + np.arange(to[-1])
        return self.bytes[source], to[ends]


def encode_texts(docs: DataFrame, codec: BytePairCodec, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the text column by an array of token ids. A null text has no ids, like an empty one.

    Other columns pass through; one already named like `ids` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    drop = {text, ids}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            flat, ends = shared.value.encode(block.column(text).to_pylist())
            yield with_columns(block, drop, **{ids: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))})

    schema = T.StructType([f for f in docs.schema if f.name not in drop]).add(ids, T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, codec: BytePairCodec, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the decoded bytes of each row's ids; a null array gives empty bytes. A column named like `out` is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A token has a few bytes, but repeated to 8 bytes of position each; small runs keep that bounded.
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                lists = rows.column(ids)
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())])
                data, to = shared.value.decode(lists.flatten().to_numpy(), ends.astype(np.int64))
                buffers = [None, pa.py_buffer(to.astype(np.int32)), pa.py_buffer(data)]
                yield with_columns(rows, {out}, **{out: pa.Array.from_buffers(pa.binary(), rows.num_rows, buffers)})

    schema = T.StructType([f for f in encoded.schema if f.name != out]).add(out, T.BinaryType())
    return encoded.mapInArrow(decode, schema)
