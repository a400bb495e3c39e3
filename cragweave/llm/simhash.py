"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import cells, read, staged
from cragweave.llm.components import components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TREE_SIZE = 2000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words.

    A-Z are lower-cased.  Each shingle, repeats included, votes with the bits
    of its XXH64; a shorter text is one shingle.  A bit needs over half the votes.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - shingle_words + 1)
    last = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for part in range(0, n, 65536):
        votes += np.unpackbits(hashes[part:part + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` per row of ``docs``."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.select("doc_id", of("text").alias("fp"))


def _band_keys(fp: Column, max_distance: int) -> Column:
    """The shards of a fingerprint: cut into ``max_distance`` + 2 bands, two
    close fingerprints agree on at least two bands, so they share a shard."""
    n = max_distance + 2
    cuts = [64 * i // n for i in range(n + 1)]
    bands = [F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(k).alias("pair"), bands[i].alias("x"), bands[j].alias("y"))
                     for k, (i, j) in enumerate(combinations(range(n), 2))])


class BKTree:
    """Fingerprints under their parent by the Hamming distance to it."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while value != node:
            edges = self.children[node]
            d = (value ^ node).bit_count()
            if d not in edges:
                edges[d] = value
                self.children[value] = {}
                return
            node = edges[d]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored values up to ``radius`` bits away.  By the triangle
        inequality only edges within ``radius`` of the own distance lead there."""
        todo = [self.root]
        while todo:
            node = todo.pop()
            d = (value ^ node).bit_count()
            if d <= radius:
                yield node
            todo += [child for edge, child in self.children[node].items() if abs(edge - d) <= radius]


def _tree_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``radius`` of each other: at most
    one per member and group it joins, not one per pair."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    tree, links = None, []
    for value in dict.fromkeys(v & (2**64 - 1) for v in members):
        above[value] = value
        if tree is None:
            tree = BKTree(value)
            continue
        for near in tree.within(value, radius):
            a, b = top(near), top(value)
            if a != b:
                above[b] = a
                links.append((near, value))
        tree.add(value)
    signed = lambda v: v - 2**64 if v >> 63 else v
    return [(signed(a), signed(b)) for a, b in links]


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE,
                      tree_size: int = TREE_SIZE) -> DataFrame:
    """``(a, b)``: links that connect every two fingerprints of ``distinct (fp)``
    at most ``max_distance`` bits apart, directly or through others.

    The fingerprints are sharded by pairs of equal bands.  Each shard becomes
    a BK-tree that its own members search.  Shards larger than ``tree_size``
    are searched in pairs of tiles, so a tree stays small whatever the input.
    """
    members = distinct.select(F.explode(_band_keys(F.col("fp"), max_distance)).alias("k"), "fp").select("k.*", "fp")

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def search(shards: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in _tree_links(s.as_py(), max_distance)] for s in shards]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return (cells(members, ["pair", "x", "y"], "fp", tree_size)
            .select(F.explode(search("members")).alias("l")).select("l.*").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Empty and null texts have fingerprint zero and are linked like others.
    Repeated rows are returned as often as they occur; rows without a
    ``doc_id`` take part but cannot name a group.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    smallest = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = components(staged(fingerprint_links(smallest, max_distance), "close-fingerprints"))
    roots = staged(linked.join(smallest, linked.node == smallest.fp), "linked-fingerprints")
    firsts = roots.groupBy("root").agg(F.min("first").alias("group_first"))
    moved = roots.join(firsts, "root").select("fp", "group_first")
    groups = smallest.join(moved, "fp", "left").select("fp", F.coalesce("group_first", "first").alias("component_id"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                        max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document per group of near duplicates, that of the smallest ``doc_id``.

    Rows without a ``doc_id`` stay; rows that repeat a ``doc_id`` are one
    document and share its fate.
    """
    found = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_distance)
    gone = staged(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct(), "copies")
    return docs.join(gone, docs.doc_id == gone["_gone"], "left_anti")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, base_dir, "documents"))
