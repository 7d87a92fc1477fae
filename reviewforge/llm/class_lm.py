"""A class-based bigram language model, learned from and applied to whole tables.

Exchange clustering puts every word that occurs a few times into a class. It
starts with the most frequent words, which move one by one. Then all words move
at once, each to the class that best predicts its neighbours, whose classes are
counted over all texts in each round. Rarer words share one further class, and
the end of a text has its own. A text's probability is the product over its
tokens of the class transition and of the word's probability within its class.

Word counts are exact over all training texts. Each task gets the clustered
words with their counts and classes, 18 bytes a word; the counts of rarer words
are joined by key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewforge.llm.arrow import text_blocks, with_columns
from reviewforge.llm.words import WORD_BLOCK, Words, lower_ascii
from reviewforge.session import shared_dir


# Clustered words whose neighbours one task holds at once.
PART_WORDS = 20_000


@dataclass(frozen=True)
class Sizes:
    """Occurrences that a word needs to be clustered, classes at most, words that start the classes, and rounds for all words."""

    least: int = 5
    classes: int = 50
    first: int = 1000
    rounds: int = 3


def summed(found: Iterator[np.ndarray], most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct values of the arrays and how often each occurs, given out whenever there are more than `most`."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        values, which = np.unique(np.concatenate([v for v, _ in held]), return_inverse=True)
        return values, np.bincount(which, np.concatenate([n for _, n in held]), minlength=len(values)).astype(np.int64)

    for values in found:
        held.append(np.unique(values, return_counts=True))
        if sum(len(v) for v, _ in held[1:]) > most // 2:
            held = [merged()]
            if len(held[0][0]) > most:
                yield held.pop()
    if held:
        yield merged()


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Columns word (a hash) and n: how often each lower-cased word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches, text, WORD_BLOCK)
        for words, n in summed(Words.of(lower_ascii(b.column(text).to_pylist())).hashes() for b in blocks):
            yield counts_batch(words, n)

    return texts.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def counts_batch(words: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])


def frequent_words(counts: DataFrame, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The words that occur at least so often, by hash, with their counts."""
    table = counts.filter(F.col("n") >= least).select("word", "n").toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table["n"].to_numpy()[order]


def look_up(table: np.ndarray, words: np.ndarray, other: int) -> np.ndarray:
    """Positions of words in a sorted table, or `other`."""
    if not len(table):
        return np.full(len(words), other)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[at] == words, at, other)


def token_rows(words: Words, ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all tokens with an end after each text's words, those of the tokens before, and each token's text."""
    at = np.searchsorted(words.text, np.arange(words.n_texts), side="right")
    now, text = np.insert(ids, at, end), np.insert(words.text, at, np.arange(words.n_texts))
    return now, np.concatenate([[end], now[:-1]]), text


def bigram_counts(texts: DataFrame, vocabulary: np.ndarray, ids: np.ndarray, size: int, text: str = "text") -> np.ndarray:
    """Counts of adjacent ids as a square matrix; the last two ids are those of other words and of the end of a text."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, np.append(ids, size - 2)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, ids = shared.value
        total = np.zeros(size * size, dtype=np.int64)
        for block in text_blocks(batches, text, WORD_BLOCK):
            words = Words.of(lower_ascii(block.column(text).to_pylist()))
            now, before, _ = token_rows(words, ids[look_up(vocabulary, words.hashes(), len(vocabulary))], size - 1)
            total += np.bincount(before * size + now, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield counts_batch(pairs, total[pairs])

    pairs = texts.select(text).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    table = pairs.toPandas()
    matrix = np.zeros(size * size, dtype=np.int64)
    matrix[table["word"].to_numpy(dtype=np.int64)] = table["n"].to_numpy(dtype=np.int64)
    return matrix.reshape(size, size)


def exchange(bigrams: np.ndarray, frequency: np.ndarray, classes: int, rounds: int = 5) -> np.ndarray:
    """Class of each vocabulary word: each word in turn moves to where the class bigrams become most probable.

    Words start dealt out by falling frequency. Other words and ends keep classes of their own, the last two.
    """
    n = len(bigrams) - 2
    classes = max(1, min(classes, n))
    of = np.empty(n + 2, dtype=np.int64)
    of[np.argsort(-frequency, kind="stable")] = np.arange(n) % classes
    of[n], of[n + 1] = classes, classes + 1
    size = classes + 2
    pairs = np.zeros((size, size))
    np.add.at(pairs, (of[:, None], of[None, :]), bigrams)
    entropy = lambda x: x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for w in np.argsort(-frequency, kind="stable"):
            own = of[w]
            twice = float(bigrams[w, w])
            after = np.bincount(of, bigrams[w], minlength=size)
            after[own] -= twice
            before = np.bincount(of, bigrams[:, w], minlength=size)
            before[own] -= twice
            pairs[own] -= after
            pairs[:, own] -= before
            pairs[own, own] -= twice
            # What the log probability gains when the word joins class k: its row, its column, less their crossing.
            gain = (entropy(pairs + after) - entropy(pairs)).sum(axis=1) + (entropy(pairs + before[:, None]) - entropy(pairs)).sum(axis=0)
            d = np.diagonal(pairs)
            gain += entropy(d + after + before + twice) + entropy(d) - entropy(d + after) - entropy(d + before)
            rows, columns, f_row, f_column = pairs.sum(axis=1), pairs.sum(axis=0), after.sum() + twice, before.sum() + twice
            gain -= entropy(rows + f_row) - entropy(rows) + entropy(columns + f_column) - entropy(columns)
            best = int(np.argmax(gain[:classes]))
            best = own if gain[own] >= gain[best] - 1e-9 else best
            pairs[best] += after
            pairs[:, best] += before
            pairs[best, best] += twice
            of[w] = best
            moved += best != own
        if not moved:
            break
    return of


def deflated(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int64).tobytes(), codec="zstd", asbytes=True)


def inflated(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), dtype=np.int64)


def neighbour_counts(texts: DataFrame, words: np.ndarray, classes: np.ndarray, size: int, text: str = "text") -> DataFrame:
    """How often each word stands before and after each class, in a row for each part of the words.

    Word i is in part i % parts. A key is (2 * word + side) * size + class, with side 0 for the class after the
    word; the word after the last stands for all others, the next one for the end of a text. Keys are kept as
    differences. pairs: the part's share of the matrix of class bigrams.
    """
    parts = len(words) // PART_WORDS + 1
    shared = texts.sparkSession.sparkContext.broadcast((words, np.concatenate([classes, [size - 2, size - 1]]).astype(np.int16)))
    packed = "part int, length bigint, keys binary, n binary"

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        vocabulary, of = shared.value
        other = len(vocabulary)
        for block in text_blocks(batches, text, WORD_BLOCK):
            found = Words.of(lower_ascii(block.column(text).to_pylist()))
            now, before, _ = token_rows(found, look_up(vocabulary, found.hashes(), other), other + 1)
            yield np.concatenate([2 * before * size + of[now], (2 * now + 1) * size + of[before]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, n in summed(keys(batches), 4_000_000):
            part = found // (2 * size) % parts
            rows = []
            for p in np.unique(part):
                own = part == p
                rows.append((int(p), int(own.sum()), deflated(np.diff(found[own], prepend=0)), deflated(n[own])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "length", "keys", "n"])

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([np.cumsum(inflated(k, m)) for k, m in zip(pdf["keys"], pdf["length"])])
        n = np.concatenate([inflated(k, m) for k, m in zip(pdf["n"], pdf["length"])])
        found, which = np.unique(found, return_inverse=True)
        n = np.bincount(which, n).astype(np.int64)
        word, side, near = found // (2 * size), found // size % 2, found % size
        after = side == 0
        pairs = np.bincount(shared.value[1][word[after]].astype(np.int64) * size + near[after], n[after], minlength=size * size)
        row = (pdf["part"].iloc[0], len(found), deflated(np.diff(found, prepend=0)), deflated(n), pairs.tobytes())
        return pd.DataFrame([row], columns=["part", "length", "keys", "n", "pairs"])

    return texts.select(text).mapInArrow(count, packed).groupBy("part").applyInPandas(merge, f"{packed}, pairs binary")


def log_transitions(pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of each class (column) after each class (row).

    A transition seen rarely leans on how frequent the next class is; every class has some probability.
    """
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + len(pairs))
    return np.log10((pairs + 10 * share) / (pairs.sum(axis=1, keepdims=True) + 10))


def likelihood(pairs: np.ndarray) -> float:
    """Log probability of the training texts under their class bigrams, but for a term that no clustering changes."""
    entropy = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return entropy(pairs) - entropy(pairs.sum(axis=0)) - entropy(pairs.sum(axis=1))


def move_all(near: DataFrame, pairs: np.ndarray, n_words: int) -> np.ndarray:
    """The class of each word that makes the classes around it and the word itself most probable."""
    size, parts = len(pairs), n_words // PART_WORDS + 1
    step, frequency = log_transitions(pairs), np.log10(pairs.sum(axis=0) + 1)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, n = np.cumsum(inflated(row["keys"], row["length"])), inflated(row["n"], row["length"])
                word = found // (2 * size)
                found, n = found[word < n_words], n[word < n_words]
                local = len(range(row["part"], n_words, parts))
                at = found // (2 * size) // parts * (2 * size) + found % (2 * size)
                counts = np.bincount(at, n, minlength=local * 2 * size).reshape(local, 2, size)
                after, before = counts[:, 0], counts[:, 1]
                gain = after @ step.T + before @ step - after.sum(axis=1, keepdims=True) * frequency
                best = gain[:, : size - 2].argmax(axis=1).astype(np.int16)
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]], pa.int32()), pa.array([best.tobytes()])], ["part", "classes"])

    classes = np.empty(n_words, dtype=np.int64)
    for row in near.select("part", "length", "keys", "n").mapInArrow(move, "part int, classes binary").collect():
        classes[row.part :: parts] = np.frombuffer(row.classes, dtype=np.int16)
    return classes


def cluster(texts: DataFrame, words: np.ndarray, n: np.ndarray, sizes: Sizes, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Class of each word, and the matrix of class bigrams, whose last two classes are other words and ends."""
    top = np.sort(np.argsort(-n, kind="stable")[: sizes.first])
    of = exchange(bigram_counts(texts, words[top], np.arange(len(top)), len(top) + 2, text), n[top], sizes.classes)
    size = int(of.max()) + 1
    classes = np.full(len(words), size - 2)
    classes[top] = of[:-2]
    best = None
    for _ in range(sizes.rounds if len(words) else 0):
        near = neighbour_counts(texts, words, classes, size, text).checkpoint()
        pairs = sum(np.frombuffer(r.pairs) for r in near.select("pairs").collect()).reshape(size, size)
        # The start leaves most words without a class, so only later rounds can be the result.
        if (classes < size - 2).all() and (best is None or likelihood(pairs) > likelihood(best[1])):
            best = classes, pairs
        classes = move_all(near, pairs, len(words))
    pairs = bigram_counts(texts, words, classes, size, text).astype(float)
    return best if best and likelihood(best[1]) > likelihood(pairs) else (classes, pairs)


@dataclass
class ClassModel:
    """The clustered words, which occur at least `least` times, and log10 sizes and transitions of their classes."""

    words: np.ndarray
    counts: np.ndarray
    least: int
    classes: np.ndarray
    class_sizes: np.ndarray
    transitions: np.ndarray
    rare_total: float
    train_texts: int
    train_tokens: int
    train_types: int


def learn(train: DataFrame, text: str = "text", sizes: Sizes = Sizes()) -> tuple[ClassModel, DataFrame]:
    """The model, and the table of all word counts. Null texts count as empty; no rows at all are allowed."""
    shared_dir(train.sparkSession)
    counts = word_counts(train, text).checkpoint()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("types")).first()
    texts = train.count()
    words, n = frequent_words(counts, sizes.least)
    classes, pairs = cluster(train, words, n, sizes, text)
    class_sizes = np.log10(np.maximum(np.bincount(classes, n, minlength=len(pairs)), 1))
    rare_total = float(sums.n - n.sum() + sums.types - len(words) + 1)
    model = ClassModel(
        words, n, sizes.least, classes.astype(np.int16), class_sizes, log_transitions(pairs), rare_total,
        texts, sums.n + texts, sums.types + (texts > 0),
    )
    return model, counts


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by n_tokens, n_known, base_score and score, a row for each row.

    base_score is the log10 probability of the tokens under add-one smoothed word frequencies, score that
    under the class model. Columns already named like these are replaced. An unseen word is as probable as
    one more rare word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    drop = {text, "_rare", *added}
    floor = np.log10(model.train_tokens + model.train_types + 1)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        known = len(m.words)
        other, end = len(m.transitions) - 2, len(m.transitions) - 1
        classes = np.append(m.classes, other)
        base, emission = np.append(np.log10(m.counts + 1.0), 0.0), np.append(np.log10(m.counts) - m.class_sizes[m.classes], 0.0)
        for block in text_blocks(batches, text, WORD_BLOCK):
            words = Words.of(lower_ascii(block.column(text).to_pylist()))
            hashes, size = words.hashes(), words.n_texts
            at = look_up(m.words, hashes, known)
            now, before, of = token_rows(words, classes[at], end)
            add = lambda which, values=None: np.bincount(which, values, minlength=size)
            rare = at == known
            ends = np.concatenate([[0], np.cumsum(add(words.text[rare]))]).astype(np.int32)
            yield with_columns(
                block,
                drop,
                n_tokens=pa.array(add(of)),
                n_known=pa.array(add(words.text[~rare]) + (m.train_texts > 0)),
                base_score=pa.array(add(words.text, base[at]) + np.log10(m.train_texts + 1) - add(of) * floor),
                score=pa.array(add(of, m.transitions[before, now]) + add(words.text, emission[at])),
                _rare=pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64))),
            )

    schema = T.StructType([f for f in docs.schema if f.name not in drop])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    # The row numbers below must not change when a lost task runs again, so this is written first.
    rows = docs.mapInArrow(tokens, schema.add("_rare", T.ArrayType(T.LongType()))).withColumn("_row", F.monotonically_increasing_id())
    rows = rows.checkpoint()
    seen = counts.filter(F.col("n") < model.least)
    found = (
        rows.select("_row", F.explode("_rare").alias("word")).join(seen, "word")
        .groupBy("_row").agg(F.count(F.lit(1)).alias("_found"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    )
    hits, logs = F.coalesce("_found", F.lit(0)), F.coalesce("_logs", F.lit(0.0))
    return rows.join(found, "_row", "left").select(
        *[f.name for f in docs.schema if f.name not in drop],
        "n_tokens",
        (F.col("n_known") + hits).alias("n_known"),
        (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs - F.size("_rare") * float(np.log10(model.rare_total))).alias("score"),
    )
