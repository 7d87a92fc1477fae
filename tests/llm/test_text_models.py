"""Language identification and the class language model: exact parts by brute force, the rest on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewforge.llm import class_lm, language_id
from reviewforge.llm.jobs import tokenizer_file
from reviewforge.llm.words import Words

from .samples import ODD_TEXTS, lower_ascii, words_of


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")


def test_forward_pass_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"bab"]
    segmenter = language_id.Segmenter(pieces)
    rng = np.random.default_rng(0)
    p = rng.random((len(segmenter.hashes), 2))
    of = {x: p[np.searchsorted(segmenter.hashes, Words.of([x]).hashes()[0])] for x in pieces}

    def total(word: bytes) -> np.ndarray:
        if not word:
            return np.ones(2)
        return sum((of[x] * total(word[len(x) :]) for x in pieces if word.startswith(x)), np.zeros(2))

    scores = segmenter.score(["abab ba", "", "babba"], p)
    assert np.allclose(scores, [np.log(total(b"abab") * total(b"ba")), [0, 0], np.log(total(b"babba"))])


def test_long_pieces_count():
    word = b"internationally"
    segmenter = language_id.Segmenter([word])
    p = np.where(segmenter.hashes == Words.of([word]).hashes()[0], 0.5, 0.0)[:, None]
    assert np.allclose(segmenter.score([word.decode()], p), np.log(0.5))


def test_held_out_languages(spark, documents):
    segmenter = language_id.Segmenter.from_text(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    langs, p = language_id.learn_languages(documents.filter("doc_id % 5 <> 0"), segmenter, most_texts=60)
    assert np.allclose(p.sum(axis=0), 1)
    found = language_id.identify(documents.filter("doc_id % 5 = 0 and lang is not null and text rlike '[a-z]{3}'"), segmenter, langs, p)
    right = [r.lang == r.lang_pred for r in found.collect()]
    assert len(right) > 100 and sum(right) >= 0.95 * len(right)

    odd = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD_TEXTS, "123 !?"])], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in language_id.identify(odd, segmenter, langs, p).collect()}
    assert [i for i, r in sorted(rows.items()) if r.lang_pred == "und"] == [0, 1, 2, len(ODD_TEXTS)]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_no_labelled_texts_give_no_language(spark):
    segmenter = language_id.Segmenter([b"a"])
    none = spark.createDataFrame([("text", None), (None, "en")], "text string, lang string")
    langs, p = language_id.learn_languages(none, segmenter)
    assert [(r.lang_pred, r.score) for r in language_id.identify(none, segmenter, langs, p).collect()] == [("und", 0)] * 2


@pytest.mark.parametrize("sizes", [class_lm.Sizes(), class_lm.Sizes(least=2, classes=2, first=5)])
def test_base_score_and_counts(spark, sizes):
    texts = [*ODD_TEXTS, "the cat and the dog", "The end of the line", "a b a b b c"]
    train, rows = texts[:-2], list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_tokens int")
    model, counts = class_lm.learn(docs.filter(F.col("doc_id") < len(train)), sizes=sizes)
    tokens = lambda t: [*words_of(lower_ascii(t)), None]
    seen = Counter(w for t in train for w in tokens(t))
    total = sum(seen.values())
    assert model.train_tokens == total
    for r in class_lm.score(docs, model, counts).collect():
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in seen for w in own))
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_model_beats_word_frequencies_on_held_out_texts(documents):
    model, counts = class_lm.learn(documents.filter("doc_id % 7 <> 2"))
    assert np.allclose((10**model.transitions).sum(axis=1), 1)
    held_out = class_lm.score(documents.filter("doc_id % 7 = 2"), model, counts)
    base, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_every_repeated_word_has_a_class_of_its_kind(spark):
    rng = np.random.default_rng(1)
    kinds = [[f"{kind}{i}" for i in range(1500)] for kind in "ab"]
    # Each word occurs five times at least, the first ones far more often, and the two kinds take turns.
    share = 1 / np.arange(1, 1501)
    columns = [rng.permutation(kind * 5 + rng.choice(kind, 22_500, p=share / share.sum()).tolist()) for kind in kinds]
    texts = [(" ".join(np.stack([c[i : i + 100] for c in columns], axis=1).ravel()),) for i in range(0, 30_000, 100)]
    train = spark.createDataFrame(texts, "text string")
    model, _ = class_lm.learn(train)
    assert len(model.words) == 3000 and model.classes.max() < len(model.transitions) - 2

    # From the kinds of one word in three, the neighbours tell those of all others.
    kind = np.isin(model.words, Words.of([w.encode() for w in kinds[1]]).hashes()).astype(int)
    classes = np.where(np.arange(3000) % 3 == 0, kind, 2)
    for _ in range(2):
        near = class_lm.neighbour_counts(train, model.words, classes, 4)
        pairs = sum(np.frombuffer(r.pairs) for r in near.collect()).reshape(4, 4)
        classes = class_lm.move_all(near, pairs, 3000)
    assert (classes == kind).all()


def test_learning_from_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model, counts = class_lm.learn(docs.limit(0))
    rows = class_lm.score(docs, model, counts).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in rows] == [(3, 0, 0.0), (1, 0, 0.0)]


def test_long_words_are_cut_between_characters():
    texts = ["漢字" * 40, "aé" * 50 + "🎉" * 9, "x" * 32, "ab cd", ""]
    words = Words.of([t.encode() for t in texts])
    start, end, text = language_id.Segmenter([b"a"]).cut(words)
    parts = [bytes(words.data[a:b]).decode() for a, b in zip(start, end)]
    assert ["".join(p for p, t in zip(parts, text) if t == i) for i in range(5)] == [t.replace(" ", "") for t in texts]
    assert max(len(p.encode()) for p in parts) <= language_id.WORD_BYTES + 3


def test_numbers_are_not_letters(spark):
    docs = spark.createDataFrame([(0, "½ ² Ⅷ 12"), (1, "½ a")], "doc_id long, text string")
    segmenter = language_id.Segmenter([b"a"])
    p = np.full((len(segmenter.hashes), 1), 1 / len(segmenter.hashes))
    assert [r.lang_pred for r in sorted(language_id.identify(docs, segmenter, ["en"], p).collect())] == ["und", "en"]
