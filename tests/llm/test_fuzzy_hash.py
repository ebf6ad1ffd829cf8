from __future__ import annotations

import hashlib

import numpy as np

from martsmith.llm.fuzzy_hash import fingerprint, fingerprint_with_edits, likeness
from tests.llm.conftest import prose


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_likeness_is_the_edit_distance_of_symbols():
    prints = [fingerprint(prose(n, 300)[: 1500 - n] + prose(n // 2, 40)) for n in range(30)]
    for a, b, near in zip(prints, prints[1:], likeness(prints[:-1], prints[1:])):
        (la, *sa), (lb, *sb) = a.split(":"), b.split(":")
        gap = int(lb) - int(la)
        if abs(gap) > 1:
            assert near == 0
            continue
        x, y = sa[gap == 1], sb[gap == -1]
        x, y = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (x, y))
        assert np.isclose(near, 1 - edit_distance(x, y) / max(len(x), len(y)))


def test_an_insertion_changes_few_chunks():
    text = prose(1, 5000)
    assert likeness([fingerprint(text)], [fingerprint(text[:9000] + "something new" + text[9000:])])[0] > 0.9
    assert likeness([fingerprint(text)], [fingerprint(prose(2, 5000))])[0] < 0.1
    assert fingerprint(None) == fingerprint("")


def test_each_document_is_compared_with_the_next_smaller_id(docs, rows, no_docs, null_docs):
    got = {r.doc_id: r for r in fingerprint_with_edits(docs).collect()}
    ordered = sorted((i, t or "") for i, t, *_ in rows)
    assert len(got) == len(rows)
    for n, (doc, text) in enumerate(ordered):
        following = ordered[n - 1][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = got[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert np.isclose(row.near_next, likeness([row.fingerprint], [fingerprint(following)])[0])
    assert fingerprint_with_edits(no_docs).count() == 0
    assert fingerprint_with_edits(null_docs).count() == 4
