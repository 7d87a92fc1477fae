"""Small helpers for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at once inside a task. Larger batches save little and cost memory.
BLOCK_BYTES = 8_000_000


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `limit` bytes of text; a longer text is a run of its own."""
    for batch in batches:
        start, held = 0, 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (n or 0) > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def unused_name(columns: list[str], name: str) -> str:
    """The name, with as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_columns(batch: pa.RecordBatch, drop: set[str], **new: pa.Array) -> pa.RecordBatch:
    """The batch without the dropped columns, followed by the new ones."""
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in drop]
    return pa.RecordBatch.from_arrays([c for _, c in kept] + list(new.values()), [n for n, _ in kept] + list(new))
