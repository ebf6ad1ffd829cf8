from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from martsmith.llm import collocations as module
from martsmith.llm.collocations import Summary, collocations, phrase_counts


def plain_counts(rows, longest=3):
    """Counts of all phrases, and of all words under the empty phrase, per language."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"][""] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, least, top):
    for lang, counts in plain_counts(rows).items():
        often = {p: a for p, a in counts.items() if " " in p and a >= least}
        found = []
        for phrase, a in often.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {other} " and 2 * n >= a for other, n in often.items() if other != phrase):
                continue
            sides = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((10**6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(sides))
            found.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, counts[""], -score


def corpus(seed, texts):
    """Made-up texts in which some words stick together."""
    pick = random.Random(seed)
    words = ["la", "Le", "lo", "new york", "NEW york city", "é", "ß", "a.b", "x,", "end!\n", "\x1c", "l'eau", "en", "fr"] + [f"w{n}" for n in range(30)]
    return [(" ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randint(0, 60))), pick.choice(["en", "fr", None, "und"]))
            for _ in range(texts)] + [(None, "en"), ("", None), ("word " * 5000, "en"), ("only", "xx")]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = corpus(1, 400)
    docs = spark.createDataFrame([(t, la, 1) for t, la in rows], "text string, lang string, n int").repartition(4)
    expected = sorted(plain_collocations(rows, 10, 40))
    assert len(expected) > 50
    assert sorted(map(tuple, collocations(docs, top=40).collect())) == expected
    # Many partitions, small chunks and a filter that lets nearly everything pass change nothing.
    for name, value in (("PARTITION_MASS", 3000), ("CHUNK_BYTES", 500), ("HELD_PHRASES", 900), ("HELD_COUNTERS", 100), ("FILTER_BITS", 512)):
        monkeypatch.setattr(module, name, value)
    assert sorted(map(tuple, collocations(docs, top=40).collect())) == expected


def test_counts_hold_every_frequent_phrase(spark):
    rows = corpus(2, 200)
    docs = spark.createDataFrame(rows, "text string, lang string")
    for least, longest in ((1, 2), (25, 4)):
        got = {(r.lang, r.phrase): r.n for r in phrase_counts(docs, least, longest).collect()}
        assert got == {(la, p): n for la, c in plain_counts(rows, longest).items() for p, n in c.items() if n >= least or not p}


def test_summaries_keep_frequent_keys():
    pick = np.random.default_rng(3)
    keys = np.concatenate([pick.integers(0, 1 << 32, 300_000), np.repeat(pick.integers(0, 1 << 32, 500), 10)]).astype(np.uint32)
    pick.shuffle(keys)
    summary = Summary(10, len(keys))
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    values, counts = np.unique(keys, return_counts=True)
    assert np.isin(values[counts >= 10], summary.survivors()).all()
    assert 0 < summary.lowered < 10 and len(summary.keys) <= len(keys) // 10 + 1


def test_odd_tables(no_docs, null_docs):
    assert collocations(no_docs).count() == 0
    assert [tuple(r) for r in collocations(null_docs, least=2).collect()] == [("und", 1, "a b c", 2, 2, 2, 6, 1_000_000)]
