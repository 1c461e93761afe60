"""Near-duplicates by SimHash: fingerprints, and groups of fingerprints a few bits apart.

Two fingerprints at most ``radius`` bits apart agree on at least one of
``radius + 1`` blocks of bits, so each fingerprint is sent to one bucket for
each block, and only buckets are searched. A bucket that holds too many is
divided again by the bits that are still free. Within a bucket, a hierarchical
index over the Gray-ordered fingerprints finds the neighbours.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import component_roots
from orderflow.llm.tables import written

SEED = 42
FANOUT = 8                   # children of an index node
FRONTIER = 1 << 20           # fingerprint and node pairs looked at together
BUCKET_ROWS = 20_000         # a larger bucket is divided
SHARD_ROWS = 50_000          # bucket rows that one task searches


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters count as lower case; words are runs of anything but ASCII
    white space. A text shorter than a shingle is one shingle; one without
    words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, runs)
    ones = np.zeros(64, np.int64)
    for start in range(0, runs, 65536):
        block = hashes[start:start + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a string column as a signed 64-bit number."""
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return F.pandas_udf(simhashes, "long")(text.cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Fingerprints of many buckets in Gray order, under levels of shared bit patterns.

    A node covers up to ``FANOUT`` consecutive nodes of one bucket. Its pattern
    is the bits on which everything below agrees; a child holds only the bits
    that its parent lacks, so that differences add up on the way down.
    """

    def __init__(self, buckets: np.ndarray, codes: np.ndarray):
        self.codes = codes
        self.levels = []  # from the leaves up: first child, end of children, pattern mask, pattern, free bits
        all_and, all_or, owner = codes, codes, buckets
        while True:
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
            first = np.flatnonzero(place % FANOUT == 0)
            all_and, all_or = np.bitwise_and.reduceat(all_and, first), np.bitwise_or.reduceat(all_or, first)
            shared = ~(all_and ^ all_or)
            self.levels.append([first, np.r_[first[1:], len(owner)], shared, all_and, 64 - np.bitwise_count(shared)])
            owner = owner[first]
            if len(np.unique(owner)) == len(owner):
                break
        for lower, upper in zip(self.levels, self.levels[1:]):  # factor shared bits into the upper nodes
            lower[2] = lower[2] & ~np.repeat(upper[2], upper[1] - upper[0])
        _, self.root_of_code = np.unique(buckets, return_inverse=True)

    def links(self, radius: int):
        """Arrays of linked positions, which join every pair of a bucket within ``radius`` bits, directly or in steps.

        A node whose differences exceed the radius is left out whole. Where even
        its free bits can't exceed it, its members are all linked: one link
        stands for them.
        """
        for first, last, _, _, free in self.levels[:1]:
            tight = np.flatnonzero(free <= radius)
            yield _ranges(first[tight], last[tight], first[tight])
        everyone = np.arange(len(self.codes))
        for start in range(0, len(everyone), FRONTIER // 16):
            queries = everyone[start:start + FRONTIER // 16]
            stack = [(len(self.levels) - 1, queries, self.root_of_code[queries], np.zeros(len(queries), np.uint8))]
            while stack:
                level, queries, nodes, differences = stack.pop()
                if len(queries) > FRONTIER:
                    half = len(queries) // 2
                    stack += [(level, queries[:half], nodes[:half], differences[:half]),
                              (level, queries[half:], nodes[half:], differences[half:])]
                    continue
                first, last, mask, pattern, free = self.levels[level]
                differences = differences + np.bitwise_count((self.codes[queries] ^ pattern[nodes]) & mask[nodes])
                near = differences <= radius
                queries, nodes, differences = queries[near], nodes[near], differences[near]
                if level == 0:
                    whole = differences + free[nodes] <= radius
                    yield queries[whole], first[nodes[whole]]
                    queries, nodes = queries[~whole], nodes[~whole]
                    members, queries = _ranges(first[nodes], last[nodes], queries)
                    near = np.bitwise_count(self.codes[queries] ^ self.codes[members]) <= radius
                    yield queries[near], members[near]
                else:
                    children, row = _ranges(first[nodes], last[nodes], np.arange(len(nodes)))
                    stack.append((level - 1, queries[row], children, differences[row]))


def _ranges(first: np.ndarray, last: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each ``first`` to before its ``last``, and the label of its range."""
    sizes = last - first
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes), np.repeat(label, sizes)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a`` and ``b`` in ``root``, where each position names its group's first."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def bucket_links(shard: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links that tie together the near fingerprints of each bucket of a shard: at most one for a row."""
    codes = shard["code"].to_numpy(np.int64).view(np.uint64)
    _, buckets = np.unique(shard[["mask", "part"]].to_records(index=False), return_inverse=True)
    order = np.lexsort((gray_rank(codes), buckets))
    codes = codes[order]
    root = np.arange(len(codes))
    for a, b in GrayIndex(buckets[order], codes).links(radius):
        root = _join(root, a, b)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[root[linked]].view(np.int64)})


def finer_masks(mask: int, pieces: int) -> list[int]:
    """``mask`` with each of ``pieces`` even blocks of its free bits added, as signed numbers."""
    free = [i for i in range(64) if not mask >> i & 1]
    masks = [mask % 2**64 | sum(1 << i for i in block.tolist()) for block in np.array_split(free, pieces)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``code`` that join all pairs within ``radius`` bits."""
    masks, rows, found = [0], codes.select("code", F.lit(0).cast("long").alias("mask")), []
    while True:
        finer = {m: finer_masks(m, radius + 1) for m in masks}
        masks = [m for more in finer.values() for m in more]
        next_masks = F.coalesce(*[F.when(F.col("mask") == m, F.array(*[F.lit(x).cast("long") for x in more]))
                                  for m, more in finer.items()])
        rows = rows.select("code", F.explode(next_masks).alias("mask"))
        rows = rows.withColumn("part", F.col("code").bitwiseAND(F.col("mask")))
        sizes = written(rows.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "simhash-buckets")
        n_rows = sizes.agg(F.sum(F.when(F.col("size") <= BUCKET_ROWS, F.col("size"))).alias("small"), F.max("size").alias("most")).first()
        divisible = min(64 - bin(m % 2**64).count("1") for m in masks) > 16  # else a bucket has 65536 codes at most
        small = sizes.where(F.col("size") <= BUCKET_ROWS) if divisible else sizes
        shards = max(1, (n_rows["small"] or 0) // SHARD_ROWS)
        shard = F.pmod(F.xxhash64("mask", "part"), F.lit(shards)).alias("shard")
        found.append(rows.join(small.select("mask", "part"), ["mask", "part"]).select("*", shard).groupBy("shard")
                     .applyInPandas(lambda shard: bucket_links(shard, radius), "a long, b long"))
        if not divisible or (n_rows["most"] or 0) <= BUCKET_ROWS:
            links = found[0]
            for more in found[1:]:
                links = links.unionByName(more)
            return links
        rows = written(rows.join(sizes.where(F.col("size") > BUCKET_ROWS).select("mask", "part"), ["mask", "part"]).drop("part"),
                       "simhash-large-buckets")


def near_duplicates(docs: DataFrame, id_column: str, text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``(id, fingerprint, component)`` for every document.

    ``component`` is the smallest id among the documents that can be reached
    over links of at most ``radius`` differing bits. The id may be of any type
    that has an order. Null and empty texts have fingerprint 0 and are linked
    like others; a null id keeps its row and is a component's id only if all of
    its ids are null; repeated rows stay repeated.
    """
    marked = written(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text), shingle).alias("code")), "simhash")
    codes = written(marked.groupBy("code").agg(F.min("id").alias("least")), "simhash-codes")
    roots = component_roots(near_links(codes, radius)).select(F.col("node").alias("code"), "root")
    placed = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    component = placed.groupBy("root").agg(F.min("least").alias("component"))
    return (marked.join(placed.join(component, "root").select("code", "component"), "code")
            .select("id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component"))


def one_of_each(docs: DataFrame, id_column: str, text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of a group without ids one text stays, and of rows with the same id and text one row.
    """
    digest = "text_digest_of_one"
    marked = docs.withColumn(digest, F.xxhash64(text))
    name = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(digest).alias("digest"))
    found = near_duplicates(marked.select(name.alias("name"), F.col(text).alias("text")), "name", "text", shingle, radius)
    kept = found.where("id = component").select(F.col("id.id").alias("kept_id"), F.col("id.digest").alias("kept_digest"))
    same = (marked[digest] == kept["kept_digest"]) & marked[id_column].eqNullSafe(kept["kept_id"])
    return marked.join(kept, same, "left_semi").dropDuplicates([id_column, digest]).drop(digest)
