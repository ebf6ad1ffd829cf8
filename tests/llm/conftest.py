"""Small made-up documents with nulls, empty texts, copies and long texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix_slot string, pii int"


def prose(seed: int, words: int, syllables: str = "ba de fi lo mu ra to") -> str:
    """Made-up words from a few syllables."""
    pick = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(id, text, language, source): odd rows first, then plain ones of which some are copies."""
    texts = [None, "", " \n\t ", "x", "é", "!!!", prose(0, 30_000), "the  same\nline " * 50, "𝒳 日本語 ½ ß İ"]
    texts += [prose(n % 40, 20 + n % 40 * 9) for n in range(70)]
    texts += [prose(n, 200, "queux elle oi ment ré") for n in range(20)]
    return [(3 * n - 6, t, "aa" if n < 79 else "bb", None if n % 11 == 0 else f"s{n % 3 * (n % 2)}")
            for n, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table whose further columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, la, s, len(t or ""), "own", 1) for i, t, la, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def null_docs(spark):
    """Rows without anything, and the same row twice."""
    return spark.createDataFrame([(None,) * 7, (None,) * 7, (5, "a b c", None, None, None, None, None),
                                  (5, "a b c", None, None, None, None, None)], SCHEMA)
