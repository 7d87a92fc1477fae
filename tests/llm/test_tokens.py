"""Token ids and counts are those of the public tokenizer libraries, and decoding restores the text."""

from __future__ import annotations

import base64
import json
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from reviewforge.llm import byte_bpe, token_counts
from reviewforge.llm.jobs import tokenizer_file

from .samples import ODD_TEXTS, prose

TEXTS = [*ODD_TEXTS, prose(random.Random(1)), "x" * 3000, "don't  stop\n\n  now 12345 <|endoftext|>", "ab" * 700 + "́é"]


def test_ids_match_the_library_and_decode_to_the_text(spark):
    lines = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines.splitlines() if line)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.BytePairCodec.from_text(lines)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode_texts(docs, codec)
    assert encoded.columns == ["doc_id", "token_ids"]
    for row in byte_bpe.decode_ids(encoded, codec).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.limit(0), codec), codec).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_answers_only_for_its_keys(n):
    keys = [f"key {i}".encode() for i in range(n)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.get(k) for k in keys] == list(range(n))
    assert None not in table.keys
    assert {table.get(f"other {i}".encode()) for i in range(100)} == {-1}


def test_counts_match_the_library(spark):
    definition = tokenizer_file("word_bpe_49k.json")
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    texts = [*TEXTS, " ".join(special), "x".join(special), *special]
    library = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    counted = token_counts.count_tokens(docs, definition)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == expected
    assert token_counts.count_tokens(docs.limit(0), definition).collect() == []
