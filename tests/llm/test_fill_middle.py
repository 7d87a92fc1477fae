"""Fill-in-the-middle outputs are those of plain string slices, and give the texts back."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from reviewforge.llm import jobs
from reviewforge.llm.fill_middle import FillMiddle, OffsetIndex, rearrange, restore

from .samples import ODD_TEXTS, prose

TEXTS = [*ODD_TEXTS, "a <P> b", "<M>", "<<P", "S>M>", *(prose(random.Random(i), 30) + "<é漢🎉>" * i for i in range(60))]


def expected(id: int | None, text: str | None) -> tuple:
    text = text or ""
    n, digest = len(text), hashlib.sha256(f"1:{'' if id is None else id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_and_texts_restored_from_them(spark):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3]), (3, "another text")]
    docs = spark.createDataFrame([(i, t, i, "old") for i, t in rows], "doc_id long, text string, row long, form string")
    made = rearrange(docs)
    assert made.columns == ["doc_id", "row", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("restored", restore(made.output, made.form)).collect()
    wanted = [(i, i, *expected(i, t), t or "") for i, t in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert rearrange(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text", ["", "é", "ascii only", "漢" * 9000 + "a" * 9000, "aé漢🎉" * 400_000])
def test_index_gives_the_exact_offset_of_every_character(text):
    index = OffsetIndex.of(np.frombuffer(text.encode(), dtype=np.uint8))
    sizes = np.fromiter((len(c.encode()) for c in text), dtype=np.int64, count=len(text))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    assert (index.offsets(np.arange(len(text) + 1)) == offsets).all()
    assert (index.ranks(offsets[::97]) == np.arange(0, len(text) + 1, 97)).all()


def test_marks_that_could_be_confused_are_refused():
    for marks in ({"prefix": "aba"}, {"prefix": "ab", "suffix": "bc"}, {"middle": ""}, {"middle": "x<S>x"}):
        with pytest.raises(ValueError):
            FillMiddle(**marks)


def test_query_gives_digests_of_output_and_text(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    wanted = [(i, *e[:4], digest(e[4]), digest(t or "")) for i, t in rows for e in [expected(i, t)]]
    assert sorted(map(tuple, jobs.document_fill_middle(spark, str(tmp_path)).collect())) == wanted
