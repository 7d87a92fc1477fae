"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than the six ASCII white-space characters. Hashes
are the same in every process. Two of n distinct words share a hash with a
chance of about n * n / 2**65.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes of text to turn into words at once; about 50 bytes of memory each.
WORD_BLOCK = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of some texts: where each starts and ends in the joined bytes, and the text it belongs to."""

    n_texts: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    sums: np.ndarray = field(repr=False)
    unshift: np.ndarray = field(repr=False)

    @classmethod
    def of(cls, texts: list[bytes]) -> Words:
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True))
        start, end = edges[::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        text = np.searchsorted(np.cumsum(lengths + 1), start, side="right")
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
        return cls(len(texts), data, start, end, text, sums, powers(INVERSE, len(data) + 1))

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the words, or of any spans of the joined bytes."""
        start, end = self.start if start is None else start, self.end if end is None else end
        return mix((self.sums[end] - self.sums[start]) * self.unshift[start])

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def lower_ascii(texts: list[str | None]) -> list[bytes]:
    """UTF-8 bytes with A-Z in lower case and other letters unchanged; null gives no bytes."""
    return [(t or "").encode().lower() for t in texts]
