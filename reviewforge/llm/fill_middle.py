"""Fill-in-the-middle examples: cut a text in three and move its middle to the end.

Cuts fall between characters, but texts are stored as UTF-8, so the byte offset of
the k-th character has to be found. Over a block of texts, that offset grows almost
linearly with k. An index keeps straight segments that stay within 127 bytes of all
offsets and what is left over as one byte a character. A cut is predicted from its
segment and corrected by that byte, which gives the exact offset. The index takes an
eighth of the memory of the offsets themselves, which matters for very long texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewforge.llm.arrow import text_blocks

# Characters fitted at once, and the longest segment to begin with.
CHUNK_BYTES = 1 << 20
SEGMENT = 4096


@dataclass
class OffsetIndex:
    """Byte offsets of all characters of some UTF-8 text, as line segments and one-byte residuals."""

    first: np.ndarray
    base: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> OffsetIndex:
        """Index the starts of characters, and the end of the data as one more."""
        parts, count = [], 0
        for at in range(0, len(data) + 1, CHUNK_BYTES):
            # Bytes 10xxxxxx go on with a character, all others start one.
            offsets = np.flatnonzero((data[at : at + CHUNK_BYTES] & 0xC0) != 0x80) + at
            if at + CHUNK_BYTES > len(data):
                offsets = np.append(offsets, len(data))
            if len(offsets):
                first, slope, residual = fit_segments(offsets)
                parts.append((first + count, offsets[first], slope, residual))
                count += len(offsets)
        return cls(*(np.concatenate(x) for x in zip(*parts)))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Where the characters of these ranks start."""
        k = np.searchsorted(self.first, ranks, side="right") - 1
        return predict(self.base[k], self.slope[k], ranks - self.first[k]) + self.residual[ranks]

    def ranks(self, offsets: np.ndarray) -> np.ndarray:
        """Ranks of the characters that start at these offsets."""
        low, high = np.zeros(len(offsets), dtype=np.int64), np.full(len(offsets), len(self.residual) - 1)
        while (low < high).any():
            middle = (low + high) // 2
            right = self.offsets(middle) < offsets
            low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
        return low


def predict(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return base + np.rint(slope * steps).astype(np.int64)


def fit_segments(offsets: np.ndarray, most: int = 127) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where segments start, their slopes, and what each offset differs from its segment.

    A segment is the line between its first and last point. One that misses any of its points by more than
    `most` is cut in two.
    """
    first = np.arange(0, len(offsets), SEGMENT)
    while True:
        size = np.diff(first, append=len(offsets))
        slope = (offsets[first + size - 1] - offsets[first]) / np.maximum(size - 1, 1)
        steps = np.arange(len(offsets)) - np.repeat(first, size)
        residual = offsets - predict(np.repeat(offsets[first], size), np.repeat(slope, size), steps)
        wide = np.maximum.reduceat(np.abs(residual), first) > most
        if not wide.any():
            return first, slope, residual.astype(np.int8)
        first = np.sort(np.append(first, (first + size // 2)[wide]))


@dataclass(frozen=True)
class FillMiddle:
    """How examples are made: the marks before prefix, suffix and middle, and the shares in percent.

    `change` of all texts are rearranged, and `suffix_first` of these begin with the suffix. `seed` chooses
    other cuts. A mark may not begin with what another one, or itself, ends with.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    change: int = 90
    suffix_first: int = 20
    seed: int = 1

    def __post_init__(self):
        marks = [self.prefix, self.suffix, self.middle]
        for a in marks:
            for b in marks:
                if not a or (a is not b and a in b) or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
                    raise ValueError(f"marks {a!r} and {b!r} could be confused")

    def draws(self, id: str) -> Column:
        """Four random numbers below 2 ** 32 that depend on the row's id and the seed only; a null id counts as ''."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
        return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)])


def rearrange(docs: DataFrame, how: FillMiddle = FillMiddle(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace each row's text by n, form, prefix_chars, middle_chars and output.

    n is the text's number of characters. form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain. Plain outputs are the text itself: a part chosen at random, empty and null texts, and texts that
    hold a mark. They have no prefix_chars and middle_chars. Any two cuts are equally likely, so each part can
    be empty. Rows with equal ids get the same draws. Columns already named like the new ones are replaced. An
    empty table gives none.
    """
    new = T.StructType.fromDDL("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    marks = [m.encode() for m in (how.prefix, how.suffix, how.middle)]
    kept = [c for c in docs.columns if c not in (text, *new.names)]
    source = docs.select(F.struct(*kept).alias("row"), F.coalesce(text, F.lit("")).alias("text"), how.draws(id).alias("draws"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = block.column("text")
            _, ends, data = texts.buffers()
            ends = np.frombuffer(ends, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data = memoryview(data)[ends[0] : ends[-1]] if data else memoryview(b"")
            ends -= ends[0]
            index = OffsetIndex.of(np.frombuffer(data, dtype=np.uint8))
            ranks = index.ranks(ends)
            n = np.diff(ranks)
            draws = block.column("draws").flatten().to_numpy().reshape(-1, 4)
            cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
            at = index.offsets((ranks[:-1, None] + cuts).ravel()).reshape(-1, 2)
            forms, outputs = [], []
            for start, end, (a, b), (_, _, change, order) in zip(ends, ends[1:], at.tolist(), draws.tolist()):
                whole = bytes(data[start:end])
                if not whole or change % 100 >= how.change or any(m in whole for m in marks):
                    forms.append("plain")
                    outputs.append(whole)
                    continue
                head, middle, tail = whole[: a - start], whole[a - start : b - start], whole[b - start :]
                forms.append("spm" if order % 100 < how.suffix_first else "psm")
                parts = [marks[0], head, marks[1], tail] if forms[-1] == "psm" else [marks[1], tail, marks[0], head]
                outputs.append(b"".join([*parts, marks[2], middle]))
            plain = np.array([f == "plain" for f in forms], dtype=bool)
            columns = [
                pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[:, 0], mask=plain),
                pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([block.column("row"), *columns], ["row", *new.names])

    made = source.mapInArrow(cut, T.StructType([source.schema["row"], *new.fields]))
    return made.select(*[F.col("row")[c].alias(c) for c in kept], *new.names)


def restore(output: Column, form: Column, how: FillMiddle = FillMiddle()) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(re.escape(m) for m in (how.prefix, how.suffix, how.middle)), -1)
    psm, spm = (F.concat(*[F.get(parts, F.lit(i)) for i in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
