"""Phrases that occur much more often than their parts suggest, counted exactly in two passes.

The first pass finds out which phrases are worth counting.  Hashes of all
phrases are dealt into partitions, each of which keeps a Misra-Gries summary:
when a summary has more counters than its mass divided by the least count, all
counters are lowered until the excess is gone.  Summaries of parts of the corpus can be
merged, and a phrase that occurs often enough always keeps a counter.  The
survivors are marked in a bit filter of bounded size.

The second pass counts the phrases that pass the filter exactly, and leaves out
those that turn out to be rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsmith.session import stored

#: Occurrences that a hash partition should hold; its summary keeps a tenth as many counters at a least count of 10.
PARTITION_MASS = 1 << 24
#: Bits of the filter of survivors, over all partitions: 16 MB.
FILTER_BITS = 1 << 27
#: Text that a task takes at once, and the phrases and counters that it holds before it hands them on.
CHUNK_BYTES, HELD_PHRASES, HELD_COUNTERS = 1 << 20, 1 << 21, 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
# A to Z become lower case, and marks and line breaks that end a piece become a byte that UTF-8 never uses.
_BREAK = b"\xff"
_FOLD = bytearray(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)))
for _mark in b".,;:!?\n\x0b\x0c\r":
    _FOLD[_mark] = _BREAK[0]
_FOLD = bytes(_FOLD)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The language and the words of runs of texts, with a break between pieces."""
    for batch in batches:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            waiting.setdefault(lang, []).append(text or b"")
            sizes[lang] = sizes.get(lang, 0) + len(text or b"")
            if sizes[lang] >= CHUNK_BYTES:
                yield lang, _words(waiting.pop(lang))
                sizes[lang] = 0
        for lang, texts in waiting.items():
            yield lang, _words(texts)


def _words(texts: list[bytes]) -> list[bytes]:
    return _BREAK.join(texts).translate(_FOLD).replace(_BREAK, b" \xff ").split()


def phrase_hashes(lang: str, words: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashes of the phrases that begin at each word, and which of them lie within a piece."""
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode(), 1))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    inside = hashes != np.uint64(xxhash.xxh3_64_intdigest(_BREAK))
    phrase, whole = np.full(len(words), seed), np.ones(len(words), bool)
    for size in range(1, min(longest, len(words)) + 1):
        n = len(words) - size + 1
        phrase = (phrase[:n] ^ hashes[size - 1:]) * _FACTOR
        phrase ^= phrase >> _HALF
        whole = whole[:n] & inside[size - 1:]
        yield phrase, whole


def _part_and_key(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash partition and a 32-bit key within it; sorted hashes have sorted partitions."""
    spread = (hashes >> _HALF) * np.uint64(parts)
    return (spread >> _HALF).astype(np.int64), ((hashes ^ spread) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


class Summary:
    """Counters of frequent keys that can be merged (Misra-Gries), for an expected ``mass`` of added counts.

    There are more counters than the mass divided by ``least``.  What is subtracted from a counter stays below ``least`` in total, so a key
    that was added ``least`` times is always among ``survivors``.
    """

    def __init__(self, least: int, mass: int):
        self.least, self.expected, self.mass, self.lowered = least, mass, 0, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._held += len(keys)
        self.mass += int(counts.sum())
        if self._held > max(len(self.keys), 1 << 16):
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self._waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self._waiting)])
        self._waiting, self._held = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        self.keys, self.counts = keys[new], np.add.reduceat(counts, new) if len(new) else counts
        capacity = max(self.expected, self.mass) // self.least + 1
        if len(self.keys) > capacity:
            excess = int(np.partition(self.counts, -capacity - 1)[-capacity - 1])
            cut = min(excess, self.least - 1 - self.lowered)
            self.lowered += cut
            kept = self.counts > cut
            self.keys, self.counts = self.keys[kept], self.counts[kept] - cut

    def survivors(self) -> np.ndarray:
        """All keys added ``least`` times, and perhaps some others."""
        self._merge()
        return self.keys[self.counts + self.lowered >= self.least]


def _summaries(docs: DataFrame, longest: int, parts: int) -> DataFrame:
    """Counted phrase hashes of parts of the corpus, by hash partition."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            part, key = _part_and_key(hashes, parts)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            slices = list(zip(first, np.append(first[1:], len(part))))
            return pa.RecordBatch.from_arrays([
                pa.array(part[first], pa.int64()), pa.array([key[a:b].tobytes() for a, b in slices], pa.binary()),
                pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in slices], pa.binary())], ["part", "keys", "counts"])

        held, size = [np.empty(0, np.uint64)], 0
        for lang, words in _chunks(batches):
            for phrase, whole in phrase_hashes(lang, words, longest):
                held.append(phrase[whole])
                size += len(held[-1])
            if size > HELD_PHRASES:
                yield rows()
                held, size = held[:1], 0
        yield rows()

    return docs.mapInArrow(count, "part long, keys binary, counts binary")


def _filters(summaries: DataFrame, least: int, bits: int) -> DataFrame:
    """For each hash partition a filter of ``bits`` bits that all its frequent phrases pass."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def marked() -> pa.RecordBatch:
            flags = np.zeros(bits, bool)
            flags[summary.survivors() % np.uint32(bits)] = True
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "bits": [np.packbits(flags).tobytes()]})

        part, summary = None, None
        for batch in batches:
            for number in range(batch.num_rows):
                row = [column[number].as_py() for column in batch.columns]
                if row[0] != part:
                    if summary:
                        yield marked()
                    part, summary = row[0], Summary(least, PARTITION_MASS)
                summary.add(np.frombuffer(row[1], np.uint32), np.frombuffer(row[2], np.uint32).astype(np.int64))
        if summary:
            yield marked()

    # Partitions of the hash, one at a time: a task holds one summary.
    return summaries.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part long, bits binary")


def phrase_counts(docs: DataFrame, least: int, longest: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in each language: (``lang``, ``phrase``, ``n``).

    Holds every phrase that occurs ``least`` times or more in a language, and no other;
    the empty phrase stands for all words together.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.col(text).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0  # at most one word in two bytes
    parts = 1 + longest * size // 2 // PARTITION_MASS
    bits = max(8, FILTER_BITS // parts)
    passing = np.zeros((parts, -(-bits // 8)), np.uint8)
    for row in _filters(_summaries(rows, longest, parts), least, bits).collect():  # FILTER_BITS in all
        passing[row.part] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(passing)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            langs, phrases, times = zip(*held.values()) if held else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(times, pa.int64())], ["lang", "phrase", "n"])

        held: dict[int | str, list] = {}  # by hash, and all words by language
        for lang, words in _chunks(batches):
            before = None
            for size, (hashes, whole) in enumerate(phrase_hashes(lang, words, longest), 1):
                if size == 1:
                    held.setdefault(lang, [lang, "", 0])[2] += int(whole.sum())
                at = np.flatnonzero(whole if before is None else whole & before[:-1] & before[1:])
                part, key = _part_and_key(hashes[at], parts)
                key = key % np.uint32(bits)
                at = at[shared.value[part, key >> 3] >> (7 - (key & 7)).astype(np.uint8) & 1 == 1]
                before = np.zeros(len(hashes), bool)  # a frequent phrase has frequent parts
                before[at] = True
                distinct, first, times = np.unique(hashes[at], return_index=True, return_counts=True)
                for name, start, n in zip(distinct.tolist(), at[first].tolist(), times.tolist()):
                    if name in held:
                        held[name][2] += n
                    else:
                        held[name] = [lang, b" ".join(words[start:start + size]).decode(), n]
            if len(held) > HELD_COUNTERS:
                yield found()
                held = {}
        yield found()

    counted = rows.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least) | (F.col("phrase") == ""))


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, absorbed_percent: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or more words of each language, by how firmly they stick together.

    Words end at blanks and tabs; phrases do not cross punctuation or line
    breaks.  A phrase that occurs ``a`` times is cut in two where ``score``,
    1,000,000 * ``a``^2 / (``l`` * ``r``), is lowest (the first such cut), ``l``
    and ``r`` being the counts of both parts.  Phrases that mostly occur inside a longer
    one are left out.  ``n`` counts all words of the language.

    Null languages are ``und``, null and empty texts have no words, and other
    columns are ignored.  Repeated rows count each time.
    """
    counts = stored(phrase_counts(docs, least, longest, text, lang))
    known = counts.filter("phrase <> ''")
    words = F.split("phrase", " ", -1)
    phrases = known.withColumn("words", words).filter("size(words) > 1").withColumnRenamed("n", "a")

    cut = F.col("cut")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _joined(F.col("words"), F.lit(1), cut).alias("left"),
                       _joined(F.col("words"), cut + 1, F.size("words") - cut).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Counts of up to 15 digits give products of up to 37.
    wide = {name: f"cast({name} as decimal(15, 0))" for name in "alr"}
    score = F.expr(f"(1000000BD * {wide['a']} * {wide['a']}) div ({wide['l']} * {wide['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    size = F.size("words")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: _joined(F.col("words"), start, n))))
    longer = phrases.filter(size > 2).select("lang", "a", F.explode(parts).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("within"))
    own = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < absorbed_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (
        own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .join(counts.filter("phrase = ''").select("lang", "n"), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
