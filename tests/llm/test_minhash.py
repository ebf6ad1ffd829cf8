from __future__ import annotations

import random
import re

import numpy as np

from martsmith.llm import minhash
from martsmith.llm.minhash import band_keys, overlaps, shingle_set, similar_documents
from martsmith.llm.queries import similar_document_groups
from tests.llm.conftest import prose


def plain_set(text, size=5):
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, percent):
    """Size of each set and smallest reachable position, by comparing all pairs."""
    sets, group = [plain_set(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= percent * len(one | two):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(text, changes, pick):
    words = text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = prose(pick.randrange(10**6), 1)
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 20)  # large buckets are compared in several blocks
    pick = random.Random(4)
    long = prose(1, 150)
    texts = [long] + [edited(long, pick.randint(0, 6), pick) for _ in range(150)]  # many pairs just above and below
    texts += [prose(n, 7 + n % 5) + (" end" if n % 2 else "") for n in range(5, 25)] + [prose(5, 7)] * 3
    texts += ["a b", "A\tb", "a b c", "a", "", None, " \n", "x" * 100_000, long.upper() + "\n"]
    pick.shuffle(texts)
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, pivot int")
    for percent in (80, 85, 93):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 5, percent).collect()}
        assert got == dict(enumerate(plain_groups(texts, percent)))


def test_overlaps_count_shared_elements():
    sets = [np.unique(np.random.default_rng(n).integers(0, 9000, 6000)) for n in range(4)] + [np.array([1]), np.array([-5])]
    assert overlaps(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_signatures_agree_as_often_as_sets_overlap():
    text = prose(3, 400)
    one, two = shingle_set(text.encode(), 5), shingle_set(text[: len(text) * 9 // 10].encode(), 5)
    share = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
    agree = np.mean(band_keys(one) == band_keys(two))
    assert abs(agree - share ** minhash.ROWS) < 0.3
    assert not np.any(band_keys(one) == band_keys(shingle_set(prose(4, 400).encode(), 5)))


def test_odd_tables(docs, rows, no_docs, null_docs):
    assert similar_documents(no_docs).count() == 0
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_documents(null_docs).collect()) == [
        (0, 0, 0), (0, 0, 0), (5, 1, 5), (5, 1, 5)]
    ordered = sorted((i, t) for i, t, *_ in rows)
    got = {r.doc_id: r.component_id for r in similar_documents(docs, 5, 85).collect()}
    assert got == {i: ordered[g][0] for (i, _), (_, g) in zip(ordered, plain_groups([t for _, t in ordered], 85))}


def test_kept_documents(spark, scratch):
    spark.createDataFrame([(4, "a b c"), (2, "A b  c"), (3, None)], "doc_id long, text string").write.parquet(
        f"{scratch}/documents.parquet")
    got = similar_document_groups(spark, scratch)
    assert got.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    assert sorted(map(tuple, got.collect())) == [(2, 1, 2, True), (3, 0, 3, True), (4, 1, 2, False)]
