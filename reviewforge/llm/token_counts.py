"""Token counts of texts without their token ids.

White space separates pre-tokens: the tokenizer drops it, and no piece spans
it. A task takes each document's pre-token frequencies, has the tokenizer count
the pieces of each distinct pre-token once, joins those counts to the
frequencies and sums. Workers remember counts between batches up to a bound.
The join is done inside tasks, since the distinct words of all documents have
no size bound and a row for each word of each document exceeds the texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewforge.llm.arrow import text_blocks, with_columns


class PieceCounter:
    """Counts the pieces of pre-tokens with a tokenizer given as JSON text."""

    def __init__(self, definition: str, remember: int = 800_000):
        self.definition, self.remember = definition, remember
        self.tokenizer, self.known = None, {}

    def learn(self, words: list[bytes]) -> None:
        """Count the pieces of words not seen before."""
        if self.tokenizer is None:
            # Spark runs a task for each core already.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.definition)
        for at in range(0, len(words), 5_000):
            some = words[at : at + 5_000]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.known.update(zip(some, map(len, found)))

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of pieces of each text."""
        if len(self.known) > self.remember:
            self.known.clear()
        # bytes.split() cuts at the six ASCII white-space characters.
        frequencies = [Counter((t or "").encode().split()) for t in texts]
        self.learn(list({w for f in frequencies for w in f if w not in self.known}))
        pieces = self.known.__getitem__
        return [sum(n * pieces(w) for w, n in f.items()) for f in frequencies]


def count_tokens(docs: DataFrame, definition: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Replace the text column by its number of tokens, begin and end tokens not counted.

    `definition` is the content of a tokenizer's JSON file whose pre-tokenizer drops white space. A null
    text has 0 tokens. Other columns pass through; one already named like `out` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(definition))
    drop = {text, out}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            numbers = shared.value.count(block.column(text).to_pylist())
            yield with_columns(block, drop, **{out: pa.array(numbers, pa.int64())})

    schema = T.StructType([f for f in docs.schema if f.name not in drop]).add(out, T.LongType())
    return docs.mapInArrow(count, schema)
