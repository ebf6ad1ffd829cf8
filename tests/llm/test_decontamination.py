from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from martsmith.llm import decontamination
from martsmith.llm.decontamination import build_index, contamination, search_index
from tests.llm.conftest import prose


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_overlap(text, items, size):
    own, hits, found = words(text), set(), set()
    for item, passage in items:
        sought = words(passage)
        length = min(size, len(sought))
        for i in range(len(sought) - length + 1) if sought else ():
            for k in range(len(own) - length + 1):
                if own[k:k + length] == sought[i:i + length]:
                    hits.update(range(k, k + length))
                    found.add(item)
    return len(own), len(hits), sorted(x for x in found if x is not None)


def test_windows_are_found_wherever_they_occur(spark, monkeypatch, no_docs, null_docs):
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 3000)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    items = [("10", prose(1, 30)), ("9", prose(2, 12)), ("short", "Été, 7up!"), (None, prose(3, 11)), ("none", None),
             ("empty", "--"), ("twice", prose(1, 30)), ("runs", "la " * 15)]
    texts = [None, "", items[0][1], "so " + items[0][1].upper().replace(" ", ", ") + items[1][1], prose(1, 9), "été\n7UP",
             prose(4, 400) + " " + items[3][1], "la " * 40, prose(2, 12)[:-1], " ".join(prose(1, 30).split()[10:25]), "la"]
    texts += [prose(n, 60) for n in range(20, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, table).collect()}
    assert got == {n: plain_overlap(t, items, 10) for n, t in enumerate(texts)}
    none = table.filter("false")
    assert {(r.n_hit, len(r["items"])) for r in contamination(docs, none).collect()} == {(0, 0)}
    assert contamination(no_docs, table).count() == 0
    got = Counter((r.doc_id, r.n_words) for r in contamination(null_docs, table).collect())
    assert got == {(5, 3): 2, (None, 0): 2}


def test_a_text_that_begins_inside_a_window_is_clean(spark, monkeypatch):
    passage = "very very important message about a small b c d"
    begins = passage.removeprefix("very ")
    items = [("i", passage), ("aa", "a a b"), ("aba", "a b a b b")]
    table = spark.createDataFrame(items, "item_id string, text string")
    pick = random.Random(3)
    texts = [begins, "quite another text"] + [" ".join(pick.choices("abc", k=pick.randint(1, 9))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for segment in (1, 2_000_000):  # each document on its own, or all in one
        monkeypatch.setattr(decontamination, "SEGMENT_BYTES", segment)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, table).collect()}
        assert got == {n: plain_overlap(t, items, 10) for n, t in enumerate(texts)}


def test_slack_allows_words_to_move(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "one two extra three four five"), (3, "five one")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two three four five")], "item_id string, text string")
    index = build_index(docs)
    for slack, expected in ((0, [1]), (1, [1, 2])):
        found = search_index(index, items, slack=slack).filter("end > 0").select("doc_id").distinct()
        assert sorted(r.doc_id for r in found.collect()) == expected
    begun = spark.createDataFrame([(8, "two three one four one one"), (9, "six five")], "doc_id long, text string")
    found = search_index(build_index(begun.coalesce(1)), items.selectExpr("item_id", "'one two three four' text"), slack=3)
    assert [(r.doc_id, r.start, r.end) for r in found.filter("end > 0").collect()] == [(8, 0, 3)]


def test_words_end_with_their_text():
    data = np.frombuffer("ab cdab".encode(), np.uint8)
    hashes, owner = decontamination.word_hashes(data, np.array([0, 5]))
    assert owner.tolist() == [0, 0, 1] and hashes[0] == hashes[2] != hashes[1]
