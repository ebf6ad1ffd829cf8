"""Groups of documents whose word shingles overlap, by circulant MinHash.

Two permutations stand in for many hash functions: the first gives a shingle
its position on a ring, the second the rank of every position.  The n-th
coordinate of a signature is the least rank of a document's shingles once the
ring is turned by n.  Neighbouring coordinates are neighbouring ranks, so one
slice of the ring holds what a shingle adds to all of them.

Documents that agree on a band of coordinates are compared on their full sets,
in two steps.  First, each is compared with one member of its bucket, which is
enough for most groups of copies.  Then the buckets whose members are still
apart are compared in full, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.llm.simhash import components
from martsmith.session import stored

#: Bands and coordinates in each: a pair at 0.85 shares no band once in 2 million times.
BANDS, ROWS = 20, 4
#: Documents of a bucket are compared in pairs of blocks of this size.
BLOCK = 500
_RING = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_RANKS = np.random.default_rng(5).permutation(_RING).astype(np.uint32)
_TURNS = np.lib.stride_tricks.sliding_window_view(np.concatenate([_RANKS, _RANKS[:BANDS * ROWS - 1]]), BANDS * ROWS)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _FACTOR
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words of a UTF-8 text.

    A to Z are lower-cased and words end at ASCII white space.  A shorter text
    is one run; one without words has none.
    """
    tokens = (text or b"").translate(_LOWER).split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    runs = np.zeros(len(tokens) - size + 1, np.uint64)
    for n in range(size):
        runs = _mixed(runs + hashes[n:n + len(runs)])
    return np.unique(runs)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the circulant signature of a set."""
    places = (shingles * _FACTOR) >> np.uint64(64 - 20)
    signature = np.full(BANDS * ROWS, _RING, np.uint32)
    for start in range(0, len(places), 1 << 14):
        np.minimum(signature, _TURNS[places[start:start + (1 << 14)]].min(axis=0), out=signature)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * _FACTOR + column)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: ``n`` shingles, a ``digest`` that names the set, and ``bands`` if other sets can be similar."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                # With one shingle more or less, the overlap is n / (n + 1) at best.
                pa.array([band_keys(s) if 100 * len(s) >= percent * (len(s) + 1) else [] for s in sets], schema[3].type),
            ], schema=schema)

    return docs.mapInArrow(sketch, "doc_id long, n long, digest binary, bands array<long>")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document the whole shingle set, as an array."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words).view(np.int64) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch["doc_id"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return docs.mapInArrow(full, "id long, shingles array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the given sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1  # elements of one set alone add nothing
    owner, element = owner[times[element] > 1], shared[element[times[element] > 1]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    width = 1 << 12
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        low, high = np.searchsorted(element, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], element[low:high] - start] = 1
        found += part @ part.T
    np.fill_diagonal(found, [len(s) for s in sets])
    return found.astype(np.int64)


def spanning_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its group, over all links of at least ``percent`` overlap."""
    shared = overlaps(sets)
    sizes = np.array([len(s) for s in sets])
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    first = np.arange(len(sets))
    while True:
        least = np.where(linked, first[None, :], len(sets)).min(axis=1)
        if np.array_equal(least, first):
            return first
        first = least


def _links_in_blocks(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within buckets (``bucket``, ``members``, ``id``), each pair of blocks in a group of its own."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))),
                      lambda other: (other != F.col("own")) | (F.col("blocks") == 1))
    groups = (
        apart.withColumn("blocks", blocks).withColumn("own", own)
        .select("bucket", "id", "own", F.explode(others).alias("other"))
        .select("bucket", "id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))

    def link(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        column = table["shingles"].combine_chunks()
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        first = spanning_links([values[ends[n]:ends[n + 1]] for n in order], percent)
        ids, linked = ids[order], first != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return groups.join(sets, "id").groupBy("bucket", "one", "two").applyInArrow(link, "a long, b long").distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct) and ``component_id``.

    Documents whose sets of word shingles have ``percent`` of their union in
    common are linked; chains of links make a component, named by its smallest
    id.  Texts without words, and null texts, are linked with nothing.  A row without an
    id has no component.  Rows with equal ids each give a row and count as one
    document, linked with whatever any of them is linked with.  Other columns
    are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sketches = stored(_sketches(rows, words, percent))
    classes = sketches.filter("doc_id is not null and n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"))

    # One row of each distinct set; the id is part of the key, so copies do not meet in one task.
    members = sketches.filter("size(bands) > 0").join(
        classes.select("digest", F.col("id").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    members = members.dropDuplicates(["digest", "doc_id"]).select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    buckets = stored(members.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("members")).filter("members > 1"))
    members = stored(members.join(buckets, "bucket"))

    sets = stored(_full_sets(rows.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id"), words))
    one, two = (sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}")) for name in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    near = (
        members.filter("id > pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
        .join(one, "a").join(two, "b")
        .filter(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))
    near = stored(near)
    groups = components(near)

    placed = members.join(groups, "id", "left").withColumn("group", F.coalesce("component_id", "id"))
    apart = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    apart = members.join(stored(apart.select("bucket")), "bucket", "left_semi")
    groups = components(near.union(_links_in_blocks(apart, sets, percent)))

    named = classes.join(groups, "id", "left").filter("copies > 1 or component_id is not null").select(
        "digest", F.coalesce("component_id", "id").alias("component_id"))
    found = sketches.select("doc_id", "n", "digest").join(stored(named), "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
