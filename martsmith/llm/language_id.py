"""Language identification with Bloom filters that answer for all languages at once.

Each language has a Bloom filter of its common character n-grams.  The filters
are stored bit-sliced: one slot holds the same filter position of every
language as a bit mask, so looking up an n-gram gives the set of languages that
have it.  A text goes to the language that knows the largest share of its
n-grams, after taking off what the filter would claim by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4, 5)
FILTER_SLOTS = 1 << 20
PROBES = 3
#: Documents of each language to learn from, and the least share of a language's n-grams that one must have.
SAMPLE_DOCS = 1_024
SAMPLE_GROUPS = 64
MIN_SHARE = 2e-5
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray:
    """Hashes of all n-grams of a text in lower case, each run of other characters being one space.

    Empty if the text has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    points = np.where(letter, points, np.uint32(32))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.concatenate(([32], points[keep], [32] if letter[-1] else [])).astype(np.uint64)
    found, rolling = [], points
    for size in range(2, max(GRAM_SIZES) + 1):
        if len(points) < size:
            break
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + points[size - 1:]
        if size in GRAM_SIZES:
            found.append(rolling)
    hashes = np.concatenate(found)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def _slots(hashes: np.ndarray, probe: int) -> np.ndarray:
    step = hashes >> np.uint64(32) | np.uint64(1)
    return (hashes + np.uint64(probe) * step & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``slots[i, j]`` has a bit for each of languages ``8 * j`` to ``8 * j + 7``."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, known: dict[str, np.ndarray]) -> LanguageFilters:
        """From the n-gram hashes of each language."""
        languages = sorted(known)
        slots = np.zeros((FILTER_SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
        chance = np.zeros(len(languages))
        for number, language in enumerate(languages):
            bit = np.uint8(1 << number % 8)
            for probe in range(PROBES):
                slots[_slots(known[language], probe), number // 8] |= bit
            chance[number] = np.mean(slots[:, number // 8] & bit != 0) ** PROBES
        return cls(languages, slots, chance)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and how far it leads, from 0 (tie or nothing known) to 1.

        ``und`` if the text is null or has no letter, or no language was
        learned.  Of equally good languages the first by name wins.
        """
        hashes = grams(text)
        if not len(hashes) or not self.languages:
            return UNDETERMINED, 0.0
        masks = self.slots[_slots(hashes, 0)]
        for probe in range(1, PROBES):
            masks &= self.slots[_slots(hashes, probe)]
        hits = np.concatenate([np.bincount(m, minlength=256) @ _BITS for m in masks.T])[:len(self.languages)]
        shares = np.clip((hits / len(hashes) - self.chance) / (1 - self.chance), 0, 1)
        best = int(shares.argmax())
        second = float(np.delete(shares, best).max(initial=0))
        return self.languages[best], float(1 - second / shares[best]) if shares[best] > 0 else 0.0


def learn_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample_docs: int = SAMPLE_DOCS, min_share: float = MIN_SHARE) -> LanguageFilters:
    """Learn filters from rows with a language, up to ``sample_docs`` of each, picked by a hash of the id.

    An n-gram counts for a language if it makes up ``min_share`` of all its
    n-grams, which bounds a filter to 1 / ``min_share`` entries.
    """
    # Each of many groups gives its part, so that no task ranks all rows of a common language.
    by_hash = Window.partitionBy("lang", F.pmod(F.xxhash64("id"), F.lit(SAMPLE_GROUPS))).orderBy(F.xxhash64("id"), "id")
    sample = (
        docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"))
        .filter("id is not null and lang is not null")
        .withColumn("nth", F.row_number().over(by_hash)).filter(F.col("nth") <= max(1, sample_docs // SAMPLE_GROUPS)).select("id").distinct()
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                gram, n = np.unique(np.concatenate([np.empty(0, np.uint64), *map(grams, texts)]), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": gram.view(np.int64), "n": n})

    counts = (
        docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
        .filter("text is not null and lang is not null")
        .join(F.broadcast(sample), "id")  # sample_docs ids of each language at most
        .select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    # A quarter of the n-grams have each size, so a common one has min_share of all.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").filter(F.col("n") >= min_share * F.col("total"))
    table = common.select("lang", "gram").toPandas()
    return LanguageFilters.build({name: group.to_numpy().view(np.uint64) for name, group in table.groupby("lang")["gram"]})


def predict_language(text: Column, filters: LanguageFilters) -> Column:
    """A struct (``lang``, ``score``) for each text; see ``LanguageFilters.predict``."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
