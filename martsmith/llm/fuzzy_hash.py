"""Fingerprints of documents that stay similar when a part of the text changes.

A rolling hash over the last seven bytes decides where chunks end, so an edit
moves only the boundaries beside it (context-triggered piecewise hashing).
Each chunk gives one symbol; the sequence of symbols is the signature.  Two
signatures of compatible chunk sizes are compared by edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 7
MAX_CHUNKS = 64
SLICE_BYTES = 1 << 20
_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_MIX = np.uint32(2654435761)  # 2**32 divided by the golden ratio


def _boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the smallest chunks, and how often each chunk size could be doubled there."""
    ends, levels = [], []
    for start in range(0, len(data), SLICE_BYTES):
        lead = min(start, WINDOW - 1)
        part = data[start - lead:start + SLICE_BYTES].astype(np.uint32) + np.uint32(1)
        rolling = np.zeros(len(part), np.uint32)
        for back in range(min(WINDOW, len(part))):
            rolling[back:] += part[:len(part) - back] * np.uint32(pow(0x01000193, back + 1, 1 << 32))
        rolling ^= rolling >> np.uint32(15)
        rolling *= _MIX
        rolling ^= rolling >> np.uint32(16)
        rolling = rolling[lead:]
        hits = np.flatnonzero((rolling & np.uint32(3)) == 0)
        value = rolling[hits] >> np.uint32(2) | np.uint32(1 << 30)
        ends.append(hits + start + 1)
        levels.append(np.bitwise_count((value & -value.astype(np.int64)) - 1))
    return np.concatenate(ends), np.concatenate(levels)


def _signature(data: bytes, ends: np.ndarray) -> str:
    out, start = bytearray(), 0
    for end in [*ends.tolist(), len(data)]:
        if end > start or not out:
            symbol = xxhash.xxh32_intdigest(data[start:end]) & 4095
            out += bytes((_ALPHABET[symbol >> 6], _ALPHABET[symbol & 63]))
        start = end
    return out.decode()


def fingerprint(text: str | None) -> str:
    """``level:fine:coarse``: signatures at chunk sizes 4 * 2**level and twice that.

    The level is the lowest with at most 64 chunks, so a signature covers the
    whole text, however long.  A symbol is two characters.  A null text has the
    fingerprint of the empty one.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return f"0:{_signature(data, np.empty(0, int))}:{_signature(data, np.empty(0, int))}"
    ends, levels = _boundaries(np.frombuffer(data, np.uint8))
    level = 0
    while np.count_nonzero(levels >= level) >= MAX_CHUNKS:
        level += 1
    return f"{level}:{_signature(data, ends[levels >= level])}:{_signature(data, ends[levels > level])}"


def _edit_distances(a: list[str], b: list[str]) -> np.ndarray:
    """Levenshtein distances between paired signatures, 64 symbols at a time in machine words."""
    def symbols(signatures: list[str], filler: int) -> tuple[np.ndarray, np.ndarray]:
        table = np.full((len(signatures), MAX_CHUNKS), filler, np.uint16)
        for row, signature in enumerate(signatures):
            table[row, :len(signature) // 2] = np.frombuffer(signature.encode(), np.uint16)
        return table, np.array([len(s) // 2 for s in signatures])

    left, n_left = symbols(a, 0)
    right, n_right = symbols(b, 1)
    one = np.uint64(1)
    rise, fall = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), np.uint64)
    distance, last = n_left.copy(), (n_left - 1).astype(np.uint64)
    for column in range(int(n_right.max(initial=0))):
        same = np.packbits(left == right[:, column, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
        vertical = same | fall
        horizontal = (((same & rise) + rise) ^ rise) | same
        up = fall | ~(horizontal | rise)
        down = rise & horizontal
        step = (up >> last & one).astype(int) - (down >> last & one).astype(int)
        distance += np.where(column < n_right, step, 0)
        up, down = up << one | one, down << one
        rise, fall = down | ~(vertical | up), up & vertical
    return distance


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """1 less the edit distance's share of the longer signature, for paired fingerprints.

    Chunk sizes are compatible if they are equal or one is twice the other;
    otherwise the likeness is 0.  Equal fingerprints have likeness 1.
    """
    pairs = [(x.split(":"), y.split(":")) for x, y in zip(a, b, strict=True)]
    gap = np.array([int(y[0]) - int(x[0]) for x, y in pairs], int)
    left = [x[2] if d == 1 else x[1] for (x, _), d in zip(pairs, gap)]
    right = [y[2] if d == -1 else y[1] for (_, y), d in zip(pairs, gap)]
    longest = np.array([max(len(x), len(y)) // 2 for x, y in zip(left, right)], int)
    return np.where(np.abs(gap) <= 1, 1 - _edit_distances(left, right) / np.maximum(longest, 1), 0.0)


def _next_parts(docs: DataFrame, parts: int) -> DataFrame:
    """Documents dealt out by ranges of ``_order``, in that order.

    The last document of a range also goes to the next one as a ``_guest``, so
    that every document meets its predecessor; the very last goes to the first.
    """
    cuts = docs.agg(F.percentile_approx("_order", [i / parts for i in range(1, parts)] or [0.5],
                                        F.lit(100 * parts)).alias("cuts")).first().cuts
    cuts = np.array(sorted(set(cuts or [])), np.int64)

    @F.pandas_udf("int")
    def part(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, order.to_numpy()))

    dealt = docs.withColumn("_part", part("_order"))
    ends = sorted((r._part, r.last) for r in dealt.groupBy("_part").agg(F.max("_order").alias("last")).collect())
    follower = {last: ends[(i + 1) % len(ends)][0] for i, (_, last) in enumerate(ends)}

    @F.pandas_udf("array<int>")
    def guest_in(order: pd.Series) -> pd.Series:
        return pd.Series([[follower[x]] if x in follower else [] for x in order.tolist()])

    own = F.array(F.struct(F.col("_part").alias("_to"), F.lit(False).alias("_guest")))
    guests = F.transform(guest_in("_order"), lambda p: F.struct(p.alias("_to"), F.lit(True).alias("_guest")))
    return (
        dealt.select("*", F.explode(F.concat(own, guests)).alias("_seat")).select("*", "_seat.*")
        .repartitionById(parts, F.col("_to"))
        .sortWithinPartitions("_to", F.desc("_guest"), "_order")
    )


def fingerprint_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and a copy of which half is replaced by the next document.

    The next document has the next smaller id; after the smallest comes the
    largest.  ``near_edited`` and ``near_next`` are the likenesses of the
    document's fingerprint to that of the edited copy and of the next document:
    they show that a fingerprint survives edits and tells documents apart.

    A null text counts as empty.  Null ids sort before all others.  Of rows
    with equal ids, each still gives one row; their order among themselves is
    not fixed.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("_order"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, before_print = "", fingerprint("")
        for batch in batches:
            ids, out = [], []
            for doc, text, guest in zip(batch["doc_id"], batch["text"], batch["_guest"]):
                own = fingerprint(text)
                if not guest:
                    half = len(text) // 2
                    edited = text[:len(text) - half] + before[:half]
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    ids.append(None if pd.isna(doc) else int(doc))
                    out.append((len(text), digest, own, fingerprint(edited), before_print))
                before, before_print = text, own
            if out:
                n, digests, prints, edits, others = map(list, zip(*out))
                yield pd.DataFrame({
                    "doc_id": pd.array(ids, "Int64"), "n_chars": n, "edited_sha256": digests, "fingerprint": prints,
                    "edited_fingerprint": edits, "near_edited": likeness(prints, edits),
                    "near_next": likeness(prints, others)})

    return _next_parts(rows, parts).select("doc_id", "text", "_guest").mapInPandas(compare, schema)
