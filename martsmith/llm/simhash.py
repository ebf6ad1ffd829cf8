"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints within ``d`` bits agree in full on at least one of ``d + 1`` equal
parts.  For each part, fingerprints are dealt into shards by that part's
Hamming distances to a few vantage points: equal parts have equal distances, so
every close pair meets in some shard.  Inside a shard a vantage-point tree
splits the fingerprints by their distance to a point; the triangle inequality
leaves only a band of 2 * ``d`` bits around each split to compare across it.

Shards return links that span their groups, not all pairs.  Groups are then
joined up by repeated contraction of links to the smallest id.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.session import stored

SEED = 42
VANTAGE_POINTS = 4
LEAF = 1024
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, words: int) -> int:
    """The 64-bit SimHash of all shingles of ``words`` words, repeats included.

    A to Z are lower-cased and words end at ASCII white space.  A shorter text
    is one shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    digest = xxhash.xxh64_intdigest
    if len(tokens) <= words:
        return digest(joined, SEED)
    ends = [e - 1 for e in accumulate(len(t) + 1 for t in tokens)]
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:])], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column, words: int) -> Column:
    """``simhash`` of a column, as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


class _Groups:
    """Groups of linked positions, each named by its first member."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.parent[self.parent], self.parent):
                self.parent = up


def _halves(distance: np.ndarray) -> int | None:
    """The distance at which to cut a set in two, or None if all are equally far."""
    cut = int(np.median(distance))
    cut -= cut == distance.max()
    return cut if cut >= distance.min() else None


def _link_within(prints: np.ndarray, a: np.ndarray, d: int, groups: _Groups) -> None:
    """Link all close pairs of a set of positions, by a vantage-point tree."""
    if len(a) <= LEAF:
        _link_across(prints, a, a, d, groups)
        return
    distance = np.bitwise_count(prints[a] ^ prints[a[0]]).astype(int)
    cut = _halves(distance)
    inner = distance <= cut if cut is not None else np.arange(len(a)) % 2 == 0
    _link_within(prints, a[inner], d, groups)
    _link_within(prints, a[~inner], d, groups)
    if cut is not None:  # a close pair on both sides of the cut lies within d of it
        near = np.abs(2 * distance - 2 * cut - 1) < 2 * d
        _link_across(prints, a[inner & near], a[~inner & near], d, groups)
    else:
        _link_across(prints, a[inner], a[~inner], d, groups)


def _link_across(prints: np.ndarray, a: np.ndarray, b: np.ndarray, d: int, groups: _Groups) -> None:
    """Link all close pairs between two sets of positions."""
    if len(a) < len(b):
        a, b = b, a
    if not len(b):
        return
    if len(a) <= LEAF:
        near = np.nonzero(np.bitwise_count(prints[a][:, None] ^ prints[b][None, :]) <= d)
        groups.link(a[near[0]], b[near[1]])
        return
    point = prints[a[0]]
    to_a, to_b = (np.bitwise_count(prints[x] ^ point).astype(int) for x in (a, b))
    cut = _halves(to_a)
    if cut is None:
        within = b[np.abs(to_b - to_a[0]) <= d]
        _link_across(prints, a[::2], within, d, groups)
        _link_across(prints, a[1::2], within, d, groups)
        return
    # The side of each a decides; a close b may lie up to d beyond the cut.
    _link_across(prints, a[to_a <= cut], b[to_b <= cut + d], d, groups)
    _link_across(prints, a[to_a > cut], b[to_b > cut - d], d, groups)


def spanning_links(prints: np.ndarray, d: int) -> np.ndarray:
    """For each fingerprint the first position of its group, over links of at most ``d`` bits."""
    groups = _Groups(len(prints))
    _link_within(prints, np.arange(len(prints)), d, groups)
    return groups.parent


def close_links(prints: DataFrame, d: int) -> DataFrame:
    """Links (``a`` > ``b``) that connect all ids whose fingerprints are within ``d`` bits.

    ``prints`` has one row for each distinct fingerprint (``fingerprint`` long,
    ``id`` long).
    """
    chooser = np.random.default_rng(7)
    edges = [64 * i // (d + 1) for i in range(d + 2)]
    shards = []
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        mask = (1 << high) - (1 << low)
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        points = [int(x) for x in chooser.integers(-(1 << 63), (1 << 63) - 1, VANTAGE_POINTS)]
        shard = F.lit(part)
        for point in points:
            distance = F.bit_count((F.col("fingerprint").bitwiseXOR(F.lit(point))).bitwiseAND(F.lit(mask)))
            shard = shard * 64 + distance
        shards.append(shard.cast("int"))

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids)
        first = spanning_links(table["fingerprint"].to_numpy()[order].view(np.uint64), d)
        ids, linked = ids[order], first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return (
        prints.select("fingerprint", "id", F.explode(F.array(*shards)).alias("shard"))
        .groupBy("shard").applyInArrow(link, "a long, b long").distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: (``id``, ``component_id``).

    Each round points an id's larger neighbours, then its smaller ones, at the
    smallest of them, until nothing changes.  A round is stored, so that
    lost executors repeat one round at most.
    """
    links = stored(links.filter("a > b"))
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a > b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a > b")
        links = stored(small.union(lowest.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        state = now


def near_duplicates(docs: DataFrame, words: int, max_bits: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents belong together if a chain of fingerprints, each at most
    ``max_bits`` from the next, connects them; a component is named by its
    smallest id.  All texts without words share fingerprint 0 and are linked
    like any other.  A row without an id gets a fingerprint but no component.
    Rows with equal ids each give a row.  Other columns are ignored.
    """
    prints = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                simhash_column(F.col(text), words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    groups = components(close_links(distinct.filter("id is not null"), max_bits))
    named = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
