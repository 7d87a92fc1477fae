"""Link documents whose sets of word n-grams are similar, with a token-group matrix.

Texts with equal sets are one class. The n-grams of all classes are dealt out by
hash once; there each learns in how many classes it occurs. One that occurs in a
single class can't be shared, so a class keeps only its other n-grams, and drops
out if those are too few for a partner.

The classes left are put into groups of bounded size by their most common
n-gram. The matrix says which n-grams each group holds. A class looks for groups
under its rarest n-grams, as many as it could miss and one more. A group is
opened for it only when the class's overlap with the union of the group's sets
allows for a partner. Inside, overlaps are exact.

Arrays of n-grams travel as packed bytes, so rows are few. An n-gram takes 6
bytes, and a set's key 8 more in each group that gets some of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewforge.llm.arrow import text_blocks
from reviewforge.llm.components import components
from reviewforge.llm.words import WORD_BLOCK, Words, lower_ascii, mix
from reviewforge.session import shared_dir

GROUP_CLASSES = 500
SLICE_QUERIES = 2000


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of all texts in a row, and where each text's start and the last end.

    A text with fewer words than an n-gram has one, its whole sequence; one without words has none.
    """
    found = Words.of(lower_ascii(texts))
    hashes, n = found.hashes(), found.per_text()
    first = np.cumsum(n) - n
    size = np.maximum(np.minimum(n, 1), n - words + 1)
    text = np.repeat(np.arange(len(n)), size)
    at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
    last = (first + n)[text]
    padded = np.append(hashes, np.zeros(words, dtype=np.uint64))
    grams = np.zeros(len(at), dtype=np.uint64)
    for k in range(words):
        part = np.where(at + k < last, padded[at + k], np.uint64(k + 1))
        grams = mix(grams * np.uint64(0xD6E8FEB86659FD93) + part)
    grams >>= np.uint64(16)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (text[1:] != text[:-1]))[: len(grams)]
    return grams[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(n)))]).astype(np.int64)


def set_keys(grams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of each text's set."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)])
    return mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their first bytes, then all second ones and so on, which compresses small numbers well."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(rows: pd.Series) -> np.ndarray:
    """The numbers of all rows, one after the other."""
    parts = [np.frombuffer(raw, dtype=np.uint8).reshape(4, -1).T for raw in rows]
    return np.ascontiguousarray(np.concatenate(parts)).view("<i4").ravel()


def packed(part: np.ndarray, parts: int, keys: np.ndarray, sizes: np.ndarray, owner: np.ndarray, columns: dict) -> dict:
    """Rows for each part that occurs: its owners' keys and set sizes, and its n-grams by owner, as bytes."""
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    out: dict[str, list] = {name: [] for name in ("part", "keys", "sizes", "counts", *columns)}
    for p in np.flatnonzero(np.diff(edges)):
        rows = order[edges[p] : edges[p + 1]]
        own, counts = np.unique(owner[rows], return_counts=True)
        out["part"].append(int(p))
        out["keys"].append(keys[own].tobytes())
        out["sizes"].append(planes(sizes[own]))
        out["counts"].append(planes(counts))
        for name, values in columns.items():
            out[name].append(values[rows].tobytes())
    return out


def six_bytes(grams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(grams.view(np.uint8).reshape(-1, 8)[:, :6])


def from_six_bytes(raw: bytes) -> np.ndarray:
    grams = np.zeros((len(raw) // 6, 8), dtype=np.uint8)
    grams[:, :6] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 6)
    return grams.view(np.uint64).ravel()


def unpacked(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys and their set sizes; then each n-gram and the position of its owner's key."""
    keys = np.frombuffer(b"".join(pdf["keys"]), dtype=np.int64)
    sizes, counts = from_planes(pdf["sizes"]), from_planes(pdf["counts"])
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return distinct, sizes[first], from_six_bytes(b"".join(pdf["grams"])), np.repeat(which, counts)


PACKED = "part int, keys binary, sizes binary, counts binary, grams binary"


def shared_grams(docs: DataFrame, text: str, words: int, percent: int, parts: int) -> DataFrame:
    """Classes that may have a partner: key, size, grams (those shared, rarest first), prefix and anchor.

    prefix: how many of the n-grams must be looked up to meet every partner; anchor: the most common one.
    N-grams are dealt to `parts` groups, and what they share back to as many. A class's key goes along to each group
    that gets one of its n-grams, so more groups mean less memory for each but more to send.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def batch() -> pa.RecordBatch:
            grams, keys, sizes = (np.concatenate(x) for x in zip(*held))
            owner = np.repeat(np.arange(len(keys)), sizes)
            # Copies within a task are sent once.
            _, first = np.unique(keys, return_index=True)
            keep = np.isin(owner, first)
            grams, owner = grams[keep], owner[keep]
            part = (grams % np.uint64(parts)).astype(np.int64)
            rows = packed(part, parts, keys, sizes, owner, {"grams": six_bytes(grams)})
            return pa.RecordBatch.from_pydict(rows, pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in list(rows)[1:]]]))

        for block in text_blocks(batches, text, WORD_BLOCK):
            grams, ends = shingle_sets(block.column(text).to_pylist(), words)
            held.append((grams, set_keys(grams, ends), np.diff(ends)))
            if sum(len(g) for g, _, _ in held) > 2_000_000:
                yield batch()
                held.clear()
        if held:
            yield batch()

    def keep_shared(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, sizes, grams, owner = unpacked(pdf)
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))[: len(grams)]
        grams, owner = grams[new], owner[new]
        runs = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
        classes = np.diff(np.append(runs, len(grams)))
        classes = np.repeat(classes, classes)
        shared = classes > 1
        # Any order that is the same for all classes will do, so one byte is enough.
        common = (8 * np.log2(np.minimum(classes, 2**31))).astype(np.uint8)
        grams, owner, common = grams[shared], owner[shared], common[shared]
        order = np.argsort(owner, kind="stable")
        grams, owner, common = grams[order], owner[order], common[order]
        part = (keys.view(np.uint64)[owner] % np.uint64(parts)).astype(np.int64)
        return pd.DataFrame(packed(part, parts, keys, sizes, owner, {"grams": six_bytes(grams), "common": common}))

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, sizes, grams, owner = unpacked(pdf)
        common = np.frombuffer(b"".join(pdf["common"]), dtype=np.uint8)
        order = np.lexsort((grams, common, owner))
        grams, ends = grams[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(keys)))])
        left = np.diff(ends)
        # A partner shares at least this many n-grams with the class.
        needed = -(-sizes.astype(np.int64) * percent // 100)
        rows = np.flatnonzero(left >= needed)
        return pd.DataFrame(
            {
                "key": keys[rows],
                "size": sizes[rows],
                "grams": [six_bytes(grams[ends[r] : ends[r + 1]]).tobytes() for r in rows],
                "prefix": (left - needed + 1)[rows],
                "anchor": grams[ends[rows + 1] - 1].astype(np.int64),
            }
        )

    dealt = docs.select(text).mapInArrow(deal, PACKED)
    shared = dealt.groupBy("part").applyInPandas(keep_shared, f"{PACKED}, common binary")
    return shared.groupBy("part").applyInPandas(choose, "key bigint, size int, grams binary, prefix int, anchor bigint")


def open_group(pdf: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the classes that look into a group (looks) and its members (belongs).

    Returns a row for each class that looks with its number of linked documents, and as many edges as connect what
    is linked.
    """
    members, queries = pdf[pdf["belongs"]], pdf[pdf["looks"]]
    keys, sizes, copies = (members[c].to_numpy() for c in ("key", "size", "copies"))
    grams, owner = from_six_bytes(b"".join(members["grams"])), np.repeat(np.arange(len(keys)), members["grams"].map(len) // 6)
    order = np.argsort(grams, kind="stable")
    union, first, times = np.unique(grams[order], return_index=True, return_counts=True)
    owner = owner[order]
    place = {k: i for i, k in enumerate(keys.tolist())}
    label, out = np.arange(len(keys)), []
    for key, size, packed_grams in zip(queries["key"].tolist(), queries["size"].tolist(), queries["grams"]):
        mine = from_six_bytes(packed_grams)
        at = np.minimum(np.searchsorted(union, mine), len(union) - 1)
        at = at[union[at] == mine]
        if len(at) * 100 < percent * size:
            continue
        n = times[at]
        rows = np.repeat(first[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        overlap = np.bincount(owner[rows], minlength=len(keys))
        linked = (overlap * 100 >= percent * (size + sizes - overlap)) & (keys != key)
        if not linked.any():
            continue
        out.append((key, key, int(copies[linked].sum())))
        which = np.flatnonzero(linked)
        roots, one = np.unique(label[which], return_index=True)
        own = place.get(key)
        out.extend((key, int(keys[which[i]]), 0) for r, i in zip(roots, one) if own is None or r != label[own])
        merged = roots if own is None else np.append(roots, label[own])
        if len(merged) > 1:
            label[np.isin(label, merged)] = merged.min()
    return pd.DataFrame(out, columns=["a", "b", "links"])


def link_classes(classes: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """Edges a, b between classes, and rows with a = b that carry the linked documents of a in one group.

    Who looks into which group is settled on keys alone; only then are sets sent, once to each group they take part in.
    """
    classes = classes.checkpoint()
    groups = classes.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / GROUP_CLASSES).alias("chunks"))
    group = F.xxhash64("anchor", F.pmod("key", "chunks")).alias("group")
    grouped = classes.select("key", "anchor").join(groups, "anchor").select("key", group).checkpoint()

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [from_six_bytes(g[: 6 * n]) for g, n in zip(batch.column("grams").to_pylist(), batch.column("prefix").to_pylist())]
            rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            grams = np.concatenate([np.zeros(0, dtype=np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grams), batch.column("key").take(pa.array(rows))], ["gram", "key"])

    rows = classes.select("key", "grams", "prefix").mapInArrow(prefixes, "gram bigint, key bigint")
    matrix = rows.join(grouped, "key").select("gram", "group").distinct()
    wanted = rows.join(matrix, "gram").select("key", "group").distinct().checkpoint()
    # A group that only its single member looks into has no link.
    slices = wanted.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    slices = slices.select("group", F.ceil(F.col("n") / SLICE_QUERIES).alias("slices"))
    looks = wanted.join(slices, "group").select("key", "group", F.pmod("key", "slices").alias("slice"), F.lit(True).alias("looks"))
    every_slice = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice")
    belongs = grouped.join(slices, "group").select("key", "group", every_slice, F.lit(False).alias("looks"))
    seats = looks.union(belongs).groupBy("key", "group", "slice").agg(
        F.bool_or("looks").alias("looks"), F.bool_or(~F.col("looks")).alias("belongs")
    )
    seated = classes.select("key", "size", "grams").join(seats.join(copies, "key"), "key")
    return seated.groupBy("group", "slice").applyInPandas(lambda pdf: open_group(pdf, percent), "a bigint, b bigint, links bigint")


def link_similar(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """Per row of docs: the id, n_shingles, component_id, n_links, text_hash and component_key.

    Two texts link when their sets of `words`-word n-grams, A-Z in lower case, have a Jaccard similarity of at
    least `percent` / 100. component_id is the smallest id that links lead to, n_links the number of other
    rows linked directly. A null text or one without words links with nothing. A row without an id takes part,
    but names no component. text_hash is the xxhash64 of the text. component_key is the same for all rows of a
    component, with or without ids, and null for a text without words.
    """
    spark = docs.sparkSession
    shared_dir(spark)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, WORD_BLOCK):
            grams, ends = shingle_sets(block.column(text).to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("text_hash"), pa.array(np.diff(ends)), pa.array(set_keys(grams, ends))],
                ["id", "text_hash", "n_shingles", "key"],
            )

    source = docs.select(F.col(id).cast("bigint").alias("id"), F.xxhash64(text).alias("text_hash"), text)
    rows = source.mapInArrow(sets, "id bigint, text_hash bigint, n_shingles bigint, key bigint")
    rows = rows.withColumn("key", F.when(F.col("n_shingles") > 0, F.col("key"))).checkpoint()
    copies = rows.dropna(subset=["key"]).groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    classes = shared_grams(docs, text, words, percent, tasks)
    found = link_classes(classes, copies.select("key", "copies"), percent).checkpoint()
    roots = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    joined = copies.join(roots.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left")
    # Only classes with copies or links need more than their own row.
    joined = joined.filter("copies > 1 or root is not null").withColumn("root", F.coalesce("root", "key")).checkpoint()
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.join(least, "root").select(
        "key", "root", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return rows.join(named, "key", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "text_hash", F.coalesce("root", "key").alias("component_key"),
    )
