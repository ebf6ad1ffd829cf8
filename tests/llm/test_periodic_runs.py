from __future__ import annotations

import hashlib
import random

import pytest

from martsmith.llm.periodic_runs import find_periodic_runs, periodic_runs
from martsmith.llm.queries import repeated_word_runs


def plain_runs(words, min_words, min_periods):
    """All runs by trying every period."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[x] == words[x - q] for x in range(start + q, end)) for q in range(1, period))
            if end > at and length >= max(min_words, min_periods * period) and not smaller:
                found.append((start, length, period))
            at = end + 1 if end == at else end
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    pick = random.Random(8)
    found = 0
    for _ in range(1500):
        letters = "abcd"[:pick.randint(1, 4)]
        words = pick.choices(letters, k=pick.randint(0, 60))
        for _ in range(pick.randint(0, 2)):
            at = pick.randint(0, len(words))
            words[at:at] = pick.choices(letters, k=pick.randint(1, 8)) * pick.randint(2, 6)
        limits = pick.choice([(24, 3), (6, 3), (1, 3), (9, 4)])
        expected = plain_runs(words, *limits)
        found += len(expected)
        assert periodic_runs(words, *limits) == expected
    assert found > 1000
    with pytest.raises(ValueError):
        periodic_runs(["a"] * 9, 4, 2)


def test_long_texts_take_time_in_proportion():
    one, before = ["la"] * 200_000, "b"
    assert periodic_runs(one) == [(0, 200_000, 1)]
    text = "a"
    while len(text) < 50_000:  # Fibonacci words have many runs
        text, before = text + before, text
    assert len(periodic_runs(list(text))) > 1000


def test_texts_lose_all_but_one_period(docs, rows, no_docs, null_docs):
    got = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        assert [tuple(r) for r in got[doc].runs] == (plain_runs(text.split(), 24, 3) if text and len(text) < 9999 else [])
        assert got[doc].collapsed == ("the same line" if text and text.startswith("the  same") else " ".join((text or "").split()))
    assert find_periodic_runs(no_docs).count() == 0
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in find_periodic_runs(null_docs).collect()) == [
        (0, 0, ""), (0, 0, ""), (5, 0, "a b c"), (5, 0, "a b c")]


def test_report_names_the_run_with_most_periods(spark):
    text = "x " + "a b c " * 9 + "y " + "d " * 27 + "z " + "e " * 27
    [row, none] = repeated_word_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("1,27,3\n29,27,1\n57,27,1\n", "x a b c y d z e", "")]
    assert tuple(row) == (1, 3, 29, 27, 1, 27000, digest[0], digest[1])
    assert tuple(none) == (2, 0, None, None, None, None, digest[2], digest[2])
