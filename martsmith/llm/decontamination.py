"""Find passages of benchmark items in documents with a positional inverted index.

The index is split by document: a row holds a segment of a few hundred thousand words,
with a sorted list of word hashes and, for each, the positions where it occurs.
A phrase is looked up from its rarest word: that word's positions, moved to
where the phrase would begin, are intersected with those of the next rarest,
and so on.  The stored index serves any number of phrase sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.session import stored

WINDOW_WORDS = 10
SEGMENT_BYTES = 2_000_000
#: Characters of benchmark items that are searched at once; a word of them takes 80 bytes.
BLOCK_CHARS = 1_000_000
#: Unused positions between documents, so that no phrase runs from one into the next.
GAP = 64
_FACTOR = 0x9E3779B97F4A7C15 | 1
# 0 ends a word: everything in ASCII but digits and letters.  Upper case counts as lower.
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[[c for c in range(128) if not chr(c).isalnum()]] = 0
_CODES[65:91] = _CODES[97:123]
_INDEX = "ids binary, known binary, rows binary, first binary, words binary, terms binary, ends binary, places binary"


@cache
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    size, inverse = 1 << log_size, pow(_FACTOR, -1, 1 << 64)
    up, down = (np.full(size, x, np.uint64) for x in (_FACTOR, inverse))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of texts laid end to end, and the number of each word's text."""
    codes = _CODES[data]
    inside = codes != 0
    follows = np.zeros(len(data) + 1, bool)
    follows[1:-1] = inside[:-1] & inside[1:]
    follows[starts] = False  # a word does not go on into the next text
    first, last = np.flatnonzero(inside & ~follows[:-1]), np.flatnonzero(inside & ~follows[1:]) + 1
    up, down = _powers(max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * up[:len(data)], out=sums[1:])
    hashes = (sums[last] - sums[first]) * down[first]
    hashes ^= hashes >> np.uint64(31)
    return hashes, np.searchsorted(starts, first, "right") - 1


def _segments(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, which of them are not null, bytes and starts of runs of texts of about ``SEGMENT_BYTES``."""
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
    lengths = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    ends = np.cumsum(lengths)
    low = 0
    while low < len(ids):
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + SEGMENT_BYTES, "right")))
        data = b"".join(x for x in texts[low:high].cast(pa.binary()).to_pylist() if x)
        yield ids[low:high], known[low:high], np.frombuffer(data, np.uint8), ends[low:high] - lengths[low:high] - done
        low = high


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Index every word of every document, and store the index.

    Null and empty texts are listed without words.  Rows with equal ids are
    documents of their own, and so are rows without an id.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for ids, known, data, starts in _segments(batch["id"], batch["text"]):
                hashes, owner = word_hashes(data, starts)
                words = np.bincount(owner, minlength=len(ids))
                first = np.cumsum(words + GAP) - words - GAP
                places = np.arange(len(hashes)) + GAP * owner
                order = np.argsort(hashes, kind="stable")
                ordered = hashes[order]
                new = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
                columns = (ids.astype(np.int64), known, row + np.arange(len(ids)), first, words, ordered[new],
                           np.append(new[1:], len(ordered))[:len(new)].astype(np.int32), places[order].astype(np.int32))
                row += len(ids)
                yield pa.RecordBatch.from_pydict(
                    {name.split()[0]: pa.array([c.tobytes()], pa.binary()) for name, c in zip(_INDEX.split(", "), columns)})

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(index, _INDEX))


def phrase_windows(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``size`` words as rows of hashes, their lengths, and the number of each one's text.

    A text of fewer words is one window; a text without words has none.
    """
    rows, lengths, owners = [np.empty((0, size), np.uint64)], [], []
    for number, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        hashes, _ = word_hashes(data, np.zeros(1, int)) if len(data) else (np.empty(0, np.uint64), None)
        if not len(hashes):
            continue
        length = min(size, len(hashes))
        windows = np.lib.stride_tricks.sliding_window_view(hashes, length)
        rows.append(np.pad(windows, ((0, 0), (0, size - length))))
        lengths += [length] * len(windows)
        owners += [number] * len(windows)
    return np.concatenate(rows), np.array(lengths, int), np.array(owners, int)


def find_phrases(terms: np.ndarray, ends: np.ndarray, places: np.ndarray, windows: np.ndarray, lengths: np.ndarray,
                 slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases occur in a segment: phrase numbers and places of their first words.

    With ``slack`` above 0, each word may stand that many places before or
    after its own (a proximity match); the first place may then lie up to
    ``slack`` before the document.
    """
    if not len(terms) or not len(windows):
        return np.empty(0, int), np.empty(0, int)
    at = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
    begins = np.concatenate(([0], ends[:-1]))
    counts = (ends - begins)[at]
    used = np.arange(windows.shape[1]) < lengths[:, None]
    alive = np.flatnonzero(((terms[at] == windows) | ~used).all(axis=1))
    at, counts, used = at[alive], np.where(used, counts, np.iinfo(np.int64).max)[alive], used[alive]
    rarest = np.argsort(counts, axis=1, kind="stable")
    # Places of all words as one sorted list of (word, place), to look both up together.
    keys = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, ends - begins) + places
    anchor = rarest[:, :1]
    n = np.take_along_axis(counts, anchor, 1)[:, 0]
    phrase = np.repeat(np.arange(len(alive)), n)
    offset = np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
    word = np.take_along_axis(at, anchor, 1)[:, 0]
    start = places[begins[word][phrase] + offset].astype(np.int64) - anchor[phrase, 0]
    for nth in range(1, windows.shape[1]):
        column = rarest[phrase, nth]
        want = (at[phrase, column].astype(np.int64) << 32) + start + column
        found = np.minimum(np.searchsorted(keys, want - slack), len(keys) - 1)
        near = (np.abs(keys[found] - want) <= slack) | ~used[phrase, column]
        phrase, start = phrase[near], start[near]
    return alive[phrase], start


def _runs(doc: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping or touching ranges of the same document and item."""
    order = np.lexsort((start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], end[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(fresh)
    return doc[first], item[first], start[first], end[np.append(first[1:], len(doc)) - 1] if len(first) else end


def _blocks(items: DataFrame) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    """Ids and texts of items, about ``BLOCK_CHARS`` at a time; one empty block if there are none."""
    names, texts, size = [], [], 0
    for item in items.toLocalIterator():
        names.append(item.id)
        texts.append(item.text)
        size += len(item.text or "")
        if size >= BLOCK_CHARS:
            yield np.array(names, object), texts
            names, texts, size = [], [], 0
    yield np.array(names, object), texts


def search_index(index: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                 window_words: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Passages of items in indexed documents: (``doc_id``, ``row``, ``item``, ``start``, ``end``, ``words``).

    A passage is a run of words that windows of one item cover.  ``row`` tells
    documents with equal ids, or without one, apart.  Every document also has one row without a
    passage (``end`` is 0) that gives its number of ``words``.  Items are
    searched in blocks, so that any number of them fits in memory.  ``slack``
    (less than half of ``GAP``) allows words to stand that many places off.
    """
    if not 0 <= 2 * slack < GAP:
        raise ValueError(f"slack must be from 0 to {GAP // 2 - 1}")
    schema = "doc_id long, row long, item string, start long, end long, words long"

    def table(*columns: np.ndarray) -> pa.RecordBatch:
        names = [x.split()[0] for x in schema.split(", ")]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if n == "item" else pa.int64()) for n, c in zip(names, columns)], names)

    def search(names: np.ndarray, texts: list[str | None], with_documents: bool) -> DataFrame:
        windows, lengths, owners = phrase_windows(texts, window_words)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = (np.int64, np.bool_, np.int64, np.int64, np.int64, np.uint64, np.int32, np.int32)
            for batch in batches:
                for segment in range(batch.num_rows):
                    ids, known, rows, first, words, terms, ends, places = (
                        np.frombuffer(column[segment].as_py(), kind) for column, kind in zip(batch.columns, kinds))
                    ids = np.ma.masked_array(ids, ~known)
                    if with_documents:
                        zero = np.zeros(len(ids), int)
                        yield table(ids, rows, np.full(len(ids), None), zero, zero, words)
                    phrase, start = find_phrases(terms, ends, places, windows, lengths, slack)
                    doc = np.searchsorted(first, start + slack, "right") - 1
                    end = np.minimum(start + lengths[phrase], (first + words)[doc])
                    doc, item, start, end = _runs(doc, owners[phrase], np.maximum(start, first[doc]), end)
                    yield table(ids[doc], rows[doc], names[item], start - first[doc], end - first[doc],
                                np.zeros(len(doc), int))

        return index.mapInArrow(run, schema)

    found = None
    for names, texts in _blocks(items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))):
        part = search(names, texts, found is None)
        found = part if found is None else found.union(part)
    return found


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside benchmark passages, and the ``items`` they come from.

    ``items`` is sorted.  A null item id cannot be listed, but its passages
    count.  Each row of ``docs`` gives a row, also without an id.
    """
    found = search_index(build_index(docs, doc_id, text), items, window_words=window_words)
    passage = F.when(F.col("end") > 0, F.struct("start", "end"))
    covered = F.aggregate(
        F.array_sort("passages"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, p: F.struct(
            (a["n"] + F.greatest(p["end"] - F.greatest(p["start"], a["upto"]), F.lit(0))).alias("n"),
            F.greatest(a["upto"], p["end"]).alias("upto")),
        lambda a: a["n"])
    return (
        found.groupBy("doc_id", F.col("row")).agg(
            F.sum("words").alias("n_words"), F.collect_set(passage).alias("passages"),
            F.array_sort(F.collect_set("item")).alias("items"))
        .select("doc_id", "n_words", covered.alias("n_hit"), "items")
    )
