"""What conversations have in common at their start, as a trie of their turns.

A node stands for a sequence of turns that some conversation begins with. Texts are
computed once for each node instead of once for each conversation, and the trie says
how much that saves.

Conversations are sorted by their turns and cut into shards of bounded size. A shard
writes its part of the trie as balanced parentheses: a node is a pair of them around
its descendants. Nodes that lie on the way to a shard's first or last conversation may
go on in the next shard; these spines are merged, all other nodes are final.

Turns are compared by 64-bit hashes, so texts are neither sorted nor shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.session import shared_dir

BLOCK = 64
SHARD_TURNS = 500_000
NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_chars bigint, end_key bigint"
)
PART = f"{NODE}, chars bigint, key binary, parent_key binary"


class Parentheses:
    """A tree as balanced parentheses, given the depth of each node in preorder.

    The excess at a position is the number of open pairs there. A tree of block minima tells which blocks the
    excess falls below a value in.
    """

    def __init__(self, depths: np.ndarray):
        n = len(depths)
        closed = np.cumsum(np.append(0, depths[:-1] - depths[1:] + 1)[:n])
        self.open = np.arange(n) + closed
        step = np.full(2 * n, -1)
        step[self.open] = 1
        self.opened = np.cumsum(step > 0)
        # An open pair right before a closing parenthesis is a leaf.
        self.leaves = np.concatenate([[0], np.cumsum((step == 1) & (np.append(step[1:], 1) == -1))])
        blocks = 1 << max(0, (-(-2 * n // BLOCK) - 1).bit_length())
        self.excess = np.zeros(blocks * BLOCK, dtype=np.int64) - 1
        self.excess[: 2 * n] = np.cumsum(step)
        self.low = [self.excess.reshape(-1, BLOCK).min(axis=1)]
        while len(self.low[-1]) > 1:
            self.low.append(self.low[-1].reshape(-1, 2).min(axis=1))

    def _in_block(self, block: np.ndarray, after: np.ndarray, level: np.ndarray) -> np.ndarray:
        """First position of the block beyond `after` where the excess has fallen to the level, or -1."""
        out = np.empty(len(block), dtype=np.int64)
        for at in range(0, len(block), 1 << 14):
            b = block[at : at + (1 << 14)]
            hit = self.excess.reshape(-1, BLOCK)[b] <= level[at : at + (1 << 14), None]
            hit &= np.arange(BLOCK) + b[:, None] * BLOCK > after[at : at + (1 << 14), None]
            out[at : at + (1 << 14)] = np.where(hit.any(axis=1), b * BLOCK + hit.argmax(axis=1), -1)
        return out

    def find_close(self) -> np.ndarray:
        """Where each node's pair ends."""
        level = self.excess[self.open] - 1
        close = self._in_block(self.open // BLOCK, self.open, level)
        far = np.flatnonzero(close < 0)
        if len(far):
            block, want = self.open[far] // BLOCK, level[far]
            height = np.full(len(far), -1)
            for h, low in enumerate(self.low[:-1]):
                # Go up until the block to the right falls low enough.
                up = (height < 0) & (block % 2 == 0)
                found = up & (low[np.minimum(block + 1, len(low) - 1)] <= want)
                block, height = np.where(found, block + 1, np.where(height < 0, block // 2, block)), np.where(found, h, height)
            for h in range(len(self.low) - 2, -1, -1):
                # And down again to the first one that does.
                down = height > h
                left = np.where(down, 2 * block, 0)
                block = np.where(down, np.where(self.low[h][left] <= want, left, left + 1), block)
            close[far] = self._in_block(block, self.open[far], want)
        return close


def common_starts(codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before it."""
    same, active, depth = np.zeros(len(size), dtype=np.int64), np.arange(1, len(size)), 0
    while len(active):
        active = active[np.minimum(size[active], size[active - 1]) > depth]
        active = active[codes[first[active] + depth] == codes[first[active - 1] + depth]]
        depth += 1
        same[active] = depth
    return same


def path_keys(codes: np.ndarray) -> np.ndarray:
    """A key for the start of every length of one conversation."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for code in [b"", *(c.tobytes() for c in codes)]:
        digest.update(code)
        keys.append(digest.copy().digest())
    return np.array([*keys, None], dtype=object)[:-1]


def shard(codes: np.ndarray, chars: np.ndarray, size: np.ndarray, copies: np.ndarray, least: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """The nodes of distinct, sorted conversations; spine nodes have a key, and values for this shard alone.

    codes and chars: hashes and lengths of all turns in a row. size, copies, least and ends: turns, number,
    smallest id and end_key of each conversation.
    """
    first = np.cumsum(size) - size
    same = common_starts(codes, first, size)
    new = size - same
    owner = np.repeat(np.arange(len(size)), new)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(new) - new, new) + same[owner] + 1
    text = np.append(0, chars[first[owner] + depth - 1])
    depth = np.append(0, depth)
    n = len(depth)
    tree = Parentheses(depth)
    close = tree.find_close()
    # Nodes of a subtree are those from its top to the last one opened before it closes.
    last = tree.opened[close]
    # A conversation ends at the last node that it adds; one without turns at the root.
    end = np.cumsum(new)
    ended, lowest, end_key = np.zeros(n, dtype=np.int64), np.full(n, np.iinfo(np.int64).max), np.zeros(n, dtype=np.int64)
    ended[end], lowest[end], end_key[end] = copies, least, ends
    is_end = np.isin(np.arange(n), end)
    total = lambda values: (sums := np.append(0, np.cumsum(values)))[last] - sums[np.arange(n)]
    members = total(ended)
    # A node's parent is the last one before it of the depth above.
    by_depth = np.lexsort((np.arange(n), depth))
    rank = depth[by_depth] * n + by_depth
    parent = by_depth[np.searchsorted(rank, (depth - 1) * n + np.arange(n)) - 1]
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[:0:-1]:
        np.minimum.at(lowest, parent[level], lowest[level])
    spine = last == n
    spine[: size[0] + 1] = True
    settled = ~spine
    leaf_pairs = tree.leaves[close] - tree.leaves[tree.open]
    # Whether a spine node has children is known only after merging.
    leaf_pairs -= total(spine & (last == np.arange(n) + 1))
    keys = np.full(n, None, dtype=object)
    keys[: size[0] + 1] = path_keys(codes[: size[0]])
    keys[last == n] = path_keys(codes[first[-1] :])
    inner = np.arange(n) > 0
    on_spine = inner & spine[parent]
    values = {
        "conv_id": pa.array(lowest),
        "depth": pa.array(depth),
        "parent_conv_id": pa.array(lowest[parent], mask=~inner | on_spine),
        "n_convs": pa.array(members),
        "n_children": pa.array(np.bincount(parent[inner & settled], minlength=n)),
        "n_leaves": pa.array(leaf_pairs),
        "saved_chars": pa.array(total(np.where(settled, (members - 1) * text, 0))),
        "end_key": pa.array(end_key, mask=~is_end),
        "chars": pa.array(text),
        "key": pa.array(keys, pa.binary()),
        "parent_key": pa.array(np.where(on_spine, keys[parent], None), pa.binary()),
    }
    return pa.RecordBatch.from_pydict(values)


def merge_spines(table: pa.Table) -> pa.Table:
    """Final values of the nodes that several shards may share."""
    pdf = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    sums = {c: "sum" for c in ("n_convs", "n_children", "n_leaves", "saved_chars")}
    firsts = {c: "first" for c in ("depth", "chars", "parent_key", "end_key")}
    nodes = pdf.groupby("key", as_index=False).agg({"conv_id": "min", **sums, **firsts}).sort_values("depth", ignore_index=True)
    place = pd.Series(nodes.index, index=nodes["key"])
    parent = place.reindex(nodes["parent_key"]).to_numpy()
    whole = lambda c: nodes[c].to_numpy(dtype=np.int64, copy=True)
    depth, children = whole("depth"), whole("n_children")
    parent[0] = 0
    parent = parent.astype(np.int64)
    np.add.at(children, parent[1:], 1)
    # Shards have counted what lies below their spines; the spine nodes themselves are added from the bottom up.
    leaves, saved = (children == 0).astype(np.int64), (whole("n_convs") - 1) * whole("chars")
    for level in np.split(np.arange(len(nodes)), np.flatnonzero(np.diff(depth)) + 1)[:0:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    leaves, saved = leaves + whole("n_leaves"), saved + whole("saved_chars")
    above = nodes["conv_id"][parent].reset_index(drop=True)
    above[0] = pd.NA
    merged = nodes.assign(parent_conv_id=above, n_children=children, n_leaves=leaves, saved_chars=saved)
    return pa.Table.from_pandas(merged[table.column_names], table.schema, preserve_index=False)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    Takes turns as columns conv_id, turn, role and text, sorted by turn with nulls first. Null roles and texts
    count as empty. Turns with equal numbers all count, in an order that depends on their content only. Rows
    without conv_id take no part. `conversations` names conversations (conv_id) that count even without a turn.

    Nodes are named by their smallest conversation (conv_id) and depth; the root has depth 0 and no
    parent_conv_id. n_convs is the number of conversations that begin with the node's turns, n_leaves counts
    nodes without children from the node down. saved_chars adds up, from the node down, the characters of the
    nodes' last texts for every conversation but one. end_key is the same for a node and the conversations that
    end there, and null if none does. The second table has conv_id and end_key. Without any conversation, both
    are empty.
    """
    shared_dir(turns.sparkSession)
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turn = F.struct("turn", F.xxhash64(empty("role"), empty("text")).alias("code"), F.length(empty("text")).alias("chars"))
    rows = turns.dropna(subset=["conv_id"]).select(F.col("conv_id").cast("bigint"), turn.alias("t"))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("bigint")).dropna()
        rows = rows.unionByName(known, allowMissingColumns=True)
    # Lists leave out the null turn of a conversation that is only named.
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    sequences = grouped.select("conv_id", F.col("t.code").alias("codes"), F.col("t.chars").alias("chars"))
    sequences = sequences.withColumn("end_key", F.xxhash64("codes")).checkpoint()
    distinct = sequences.groupBy("codes", "chars", "end_key").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("least"))
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = distinct.repartitionByRange(tasks, "codes").sortWithinPartitions("codes")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch.column("codes").flatten())
            if count >= SHARD_TURNS:
                yield whole(held)
                held, count = [], 0
        if held:
            yield whole(held)

    def whole(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        flat = lambda c: table[c].combine_chunks().flatten().to_numpy().astype(np.int64)
        size = np.array(table["codes"].combine_chunks().value_lengths(), dtype=np.int64)
        return shard(flat("codes"), flat("chars"), size, *(table[c].to_numpy() for c in ("copies", "least", "end_key")))

    parts = ordered.mapInArrow(build, PART).checkpoint()
    columns = [c.split()[0] for c in NODE.split(", ")]
    # One row for each node on the edge of a shard, so few that one task can merge them.
    spines = parts.filter("key is not null").groupBy().applyInArrow(merge_spines, PART).checkpoint()
    settled = parts.filter("key is null")
    tops = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = settled.filter("parent_key is not null").join(tops, "parent_key").withColumn("parent_conv_id", F.col("above"))
    nodes = settled.filter("parent_key is null").select(columns).union(below.select(columns)).union(spines.select(columns))
    return nodes, sequences.select("conv_id", "end_key")


def end_digests(nodes: DataFrame, ends: DataFrame, out: str = "ends_sha256") -> DataFrame:
    """Replace end_key by the SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids are joined in runs first, so no task sorts all conversations that end at one node.
    """
    runs = ends.groupBy("end_key", F.shiftright("conv_id", 12).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    joined = runs.groupBy("end_key").agg(F.array_sort(F.collect_list(F.struct("run", "ids"))).alias("runs"))
    digests = joined.select("end_key", F.sha2(F.array_join("runs.ids", ","), 256).alias(out))
    inner = nodes.filter("end_key is null").withColumn(out, F.sha2(F.lit(""), 256))
    return inner.drop("end_key").unionByName(nodes.join(digests, "end_key").drop("end_key"))
