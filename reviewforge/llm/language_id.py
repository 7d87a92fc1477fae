"""Language identification by unigram models over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which
a forward pass over its bytes gives without listing them. Expectation
maximisation learns the piece probabilities from labelled texts. A text gets
the language under which its words are most probable.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from reviewforge.llm.arrow import text_blocks, with_columns
from reviewforge.llm.words import Words

# Longer words are cut into parts of up to so many bytes, between characters.
WORD_BYTES = 32


class Segmenter:
    """Sums over the segmentations of words into pieces of a vocabulary of byte strings."""

    def __init__(self, pieces: list[bytes]):
        pieces = sorted(set(pieces) | {bytes([b]) for b in range(256)})
        self.lengths = np.array([len(p) for p in pieces])
        self.most = int(self.lengths.max())
        ends = np.cumsum(self.lengths)
        joined = Words.of([b"".join(pieces)])
        hashes = joined.hashes(ends - self.lengths, ends)
        order = np.argsort(hashes)
        self.hashes, self.lengths = hashes[order], self.lengths[order]

    @classmethod
    def from_text(cls, lines: str) -> Segmenter:
        """From the text of a rank file; spaces before words don't count."""
        return cls([base64.b64decode(line.split()[0]).strip() or b" " for line in lines.splitlines() if line])

    def cut(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of all words, long ones in several parts, and each part's text."""
        parts = (words.end - words.start - 1) // WORD_BYTES + 1
        which = np.repeat(np.arange(len(parts)), parts)
        offset = (np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)) * WORD_BYTES
        start = words.start[which] + offset
        for _ in range(3):
            # Bytes 10xxxxxx go on with a character.
            start -= (words.data[start] & 0xC0) == 0x80
        last = np.append(which[1:] != which[:-1], True)[: len(which)]
        return start, np.where(last, words.end[which], np.append(start[1:], 0)[: len(start)]), words.text[which]

    def lattice(self, words: Words, start: np.ndarray, end: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(from, to, words, pieces): which words have which piece between two offsets. Offsets ascend."""
        size, found = end - start, []
        for to in range(1, int(size.max(initial=0)) + 1):
            active = np.flatnonzero(size >= to)
            for begin in range(max(0, to - self.most), to):
                hashes = words.hashes(start[active] + begin, start[active] + to)
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                hit = self.hashes[at] == hashes
                if hit.any():
                    found.append((begin, to, active[hit], at[hit]))
        return found

    def forward(self, lattice: list, size: np.ndarray, p: np.ndarray) -> np.ndarray:
        """For each offset, word and language: the probability of the word up to there."""
        alpha = np.zeros((int(size.max(initial=0)) + 1, len(size), p.shape[1]))
        alpha[0] = 1
        for begin, to, which, piece in lattice:
            alpha[to, which] += alpha[begin, which] * p[piece]
        return alpha

    def learn(self, texts: list[str], rounds: int = 4, prior: float = 0.1) -> np.ndarray:
        """Piece probabilities of one language, by expectation maximisation over its distinct words."""
        words = Words.of([t.lower().encode() for t in texts])
        start, end, _ = self.cut(words)
        _, first, times = np.unique(words.hashes(start, end), return_index=True, return_counts=True)
        p = np.full((len(self.hashes), 1), 1 / len(self.hashes))
        expected = np.zeros(len(p))
        pieces = []
        for at in range(0, len(first), 50_000):
            s, e = start[first[at : at + 50_000]], end[first[at : at + 50_000]]
            pieces.append((self.lattice(words, s, e), e - s, times[at : at + 50_000]))
        for _ in range(rounds):
            expected[:] = prior
            for lattice, size, count in pieces:
                alpha = self.forward(lattice, size, p)[:, :, 0]
                beta = np.zeros_like(alpha)
                rows = np.arange(len(size))
                beta[size, rows] = count / alpha[size, rows]
                for begin, to, which, piece in reversed(lattice):
                    onward = p[piece, 0] * beta[to, which]
                    np.add.at(expected, piece, alpha[begin, which] * onward)
                    beta[begin, which] += onward
            p = (expected / expected.sum())[:, None]
        return p[:, 0]

    def score(self, texts: list[str], p: np.ndarray) -> np.ndarray:
        """Natural log probability of each text's words under each language."""
        words = Words.of([t.lower().encode() for t in texts])
        start, end, text = self.cut(words)
        _, first, which = np.unique(words.hashes(start, end), return_index=True, return_inverse=True)
        logs = np.empty((len(first), p.shape[1]))
        for at in range(0, len(first), 20_000):
            s, e = start[first[at : at + 20_000]], end[first[at : at + 20_000]]
            alpha = self.forward(self.lattice(words, s, e), e - s, p)
            logs[at : at + 20_000] = np.log(alpha[e - s, np.arange(len(s))])
        return np.stack([np.bincount(text, logs[which, k], minlength=len(texts)) for k in range(p.shape[1])], axis=1)


def learn_languages(
    labelled: DataFrame, segmenter: Segmenter, text: str = "text", lang: str = "lang", most_texts: int = 400
) -> tuple[list[str], np.ndarray]:
    """Languages in order, and their piece probabilities as columns.

    Learns from at most `most_texts` texts of each language, those with the smallest hashes. Rows without a
    text or language don't count. One task learns one language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    # Hashes are ranked without the texts; ties are texts that are equal.
    order = Window.partitionBy("lang").orderBy("h")
    last = (
        rows.select("lang", F.xxhash64("text").alias("h")).distinct().withColumn("k", F.row_number().over(order))
        .filter(F.col("k") <= most_texts).groupBy("lang").agg(F.max("h").alias("last"))
    )
    # One row for each language, so texts are filtered where they lie.
    chosen = rows.join(F.broadcast(last), "lang").filter(F.xxhash64("text") <= F.col("last")).dropDuplicates(["lang", "text"])
    shared = labelled.sparkSession.sparkContext.broadcast(segmenter)

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": pdf["lang"][:1], "p": [shared.value.learn(list(pdf["text"]))]})

    models = chosen.groupBy("lang").applyInPandas(learn, "lang string, p array<double>").orderBy("lang").collect()
    return [m.lang for m in models], np.array([m.p for m in models]).reshape(len(models), len(segmenter.hashes)).T


def identify(docs: DataFrame, segmenter: Segmenter, langs: list[str], p: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text by lang_pred and score, the language's share of the probability, equal before seeing the text.

    A text that is null or has no letter, or any text when no language is known, gets `und` and score 0. Ties
    go to the first language. Columns already named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((segmenter, p))
    drop = {text, "lang_pred", "score"}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, probabilities = shared.value
        for block in text_blocks(batches, text, 4_000_000):
            texts = [t or "" for t in block.column(text).to_pylist()]
            names, scores = ["und"] * len(texts), np.zeros(len(texts))
            if langs:
                logs = model.score(texts, probabilities)
                best = logs.argmax(axis=1)
                share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
                for i, t in enumerate(texts):
                    if any(map(str.isalpha, t)):
                        names[i], scores[i] = langs[best[i]], share[i]
            yield with_columns(block, drop, lang_pred=pa.array(names, pa.string()), score=pa.array(scores))

    schema = T.StructType([f for f in docs.schema if f.name not in drop]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(predict, schema)
