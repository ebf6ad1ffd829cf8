from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from martsmith.llm.mixing import mix_sources


def blocks_by_slot(mixed, block):
    """Of each slot, its source, and how many blocks each source has."""
    slots = {r.mix_slot: r.source for r in mixed}
    return slots, Counter(slots.values())


def test_every_source_stays_within_a_block_of_its_weight(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    docs = spark.createDataFrame([(n, "x" * 10, "abc"[n % 3]) for n in range(3000)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, weights, block_chars=10, period=100).collect()
    assert len({r.doc_id for r in mixed}) == len(mixed) == 3000
    order = sorted((r.mix_slot, r.source) for r in mixed if r.mix_complete)
    assert [slot for slot, _ in order] == list(range(len(order))) and len(order) >= 1990
    seen = Counter()
    for done, (_, source) in enumerate(order, 1):
        seen[source] += 1
        for name, weight in weights.items():
            assert abs(seen[name] - weight * done) < 1, (name, done)


def test_odd_rows_keep_their_place(docs, rows):
    mixed = mix_sources(docs, block_chars=500, period=50)
    assert mixed.columns == [c for c in docs.columns if c != "mix_slot"] + ["mix_slot", "mix_offset", "mix_complete"]
    got = mixed.collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, *_ in rows)
    owners = defaultdict(set)
    for r in got:
        owners[r.mix_slot].add(r.source)
    assert all(len(s) == 1 for s in owners.values())
    assert len({(r.mix_slot, r.mix_offset) for r in got}) == len(got)


@pytest.mark.parametrize("weights", [
    {"a": 0.9} | {f"s{n}": 0.1 / 9 for n in range(9)},
    {"a": 0.5457, "b": 0.2501, "c": 0.1371, "d": 0.0671},
    {f"s{n}": 1 + n % 7 / 3 for n in range(30)}])
def test_rounding_never_adds_up(spark, weights):
    total, slots = sum(weights.values()), 1500
    rows = [(f"{name}{n}", "x", name) for name, w in weights.items() for n in range(int(w / total * slots) + 2)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    mixed = mix_sources(docs, weights, block_chars=1, period=20).collect()
    order = sorted((r.mix_slot, r.source) for r in mixed if r.mix_complete)
    assert [slot for slot, _ in order] == list(range(len(order))) and len(order) >= slots - 2
    seen = Counter()
    for done, (_, source) in enumerate(order, 1):
        seen[source] += 1
        assert all(abs(seen[name] - w / total * done) < 1 + 1e-6 for name, w in weights.items()), done


def test_sources_without_weight_come_last(spark):
    docs = spark.createDataFrame([(n, "x", "abc"[n % 3]) for n in range(90)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"a": 1, "b": 1}, block_chars=1, period=7).collect()
    assert len({r.mix_slot for r in mixed}) == 90
    assert {r.source for r in sorted(mixed, key=lambda r: r.mix_slot)[:56]} == {"a", "b"}


def test_no_rows_null_rows_and_many_sources(docs, rows, no_docs, null_docs):
    assert mix_sources(no_docs).count() == 0
    assert mix_sources(null_docs).count() == 4
    assert len({(r.mix_slot, r.mix_offset) for r in mix_sources(docs, period=2).collect()}) == len(rows)
