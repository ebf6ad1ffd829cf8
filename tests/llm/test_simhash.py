from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from martsmith.llm.simhash import close_links, components, near_duplicates, simhash, spanning_links


def plain_simhash(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, d):
    """The first position reachable from each, by comparing all pairs."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= d):
            old, new = sorted((group[i], group[j]), reverse=True)
            group = [new if g == old else g for g in group]
    return group


def cloud(n, seed):
    """Random fingerprints, among them many within a few bits of each other."""
    pick = random.Random(seed)
    centres = [pick.getrandbits(64) for _ in range(n // 4)]
    return np.array([c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5)))
                     for c in pick.choices(centres, k=n)], np.uint64)


def test_fingerprints_match_their_definition(rows):
    for _, text, *_ in rows:
        assert simhash(text, 4) == plain_simhash(text, 4)


def test_the_tree_finds_all_groups(monkeypatch):
    monkeypatch.setattr("martsmith.llm.simhash.LEAF", 8)
    for seed in range(3):
        prints = cloud(500, seed)
        assert spanning_links(prints, 4).tolist() == plain_groups(prints, 4)
    same = np.zeros(100, np.uint64)
    assert set(spanning_links(same, 4)) == {0}


def test_shards_lose_no_link(spark):
    prints = np.unique(cloud(800, 5))
    table = spark.createDataFrame([(int(p), n) for n, p in enumerate(prints.view(np.int64))], "fingerprint long, id long")
    found = {r.id: r.component_id for r in components(close_links(table, 4)).collect()}
    assert [found.get(n, n) for n in range(len(prints))] == plain_groups(prints, 4)


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(n + 1, n) for n in range(200) if n != 100], "a long, b long")
    found = {r.id: r.component_id for r in components(links).collect()}
    assert found == {n: 0 if n <= 100 else 101 for n in range(201) if n not in (0, 101)}


def test_documents(docs, rows, no_docs, null_docs):
    got = {r.doc_id: r for r in near_duplicates(docs, 4, 4).collect()}
    ordered = sorted((i, t) for i, t, *_ in rows)
    prints = np.array([plain_simhash(t, 4) for _, t in ordered], np.uint64)
    for (doc, _), print_, group in zip(ordered, prints, plain_groups(prints, 4)):
        assert (got[doc].fingerprint, got[doc].component_id) == (int(print_.view(np.int64)), ordered[group][0])
    assert near_duplicates(no_docs, 4, 4).count() == 0
    odd = near_duplicates(null_docs, 4, 4).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in odd) == [(0, 0), (0, 0), (5, 5), (5, 5)]
