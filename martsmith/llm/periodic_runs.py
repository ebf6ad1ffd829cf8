"""Stretches of a text that repeat the same words over and over, and texts without the repeats.

A suffix automaton of the word sequence is read again word by word.  Every
suffix of what was read so far has a last earlier end; an access along suffix
links recolours it with the new one.  As in link-cut trees, links of one colour
are kept as segments of paths, so an access touches few of them.  If a segment
of suffixes of up to ``n`` words last ended ``p`` words ago, and ``p`` is at most
``n``, the last ``n + p`` words have period ``p``: a square, which is extended to the
whole run by waiting for the first word that breaks it.

Only words inside repeated passages can belong to a run, so the automaton is built
for those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MIN_PERIODS = 24, 3


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Lengths and suffix links of all states, and the state of each prefix."""
    length, link, follow, prefix = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        follow.append({})
        prefix.append(state)
        at, last = last, state
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at < 0:
            continue
        target = follow[at][word]
        if length[target] != length[at] + 1:
            copy = len(length)
            length.append(length[at] + 1)
            link.append(link[target])
            follow.append(follow[target].copy())
            link[target] = copy
            while at >= 0 and follow[at].get(word) == target:
                follow[at][word] = copy
                at = link[at]
            target = copy
        link[state] = target
    return length, link, prefix


def _path_tops(length: list[int], link: list[int]) -> list[int]:
    """The top state of each one's heavy path: every state goes on to the child with most states below it."""
    order = np.argsort(length, kind="stable").tolist()
    below, heavy = [1] * len(length), [-1] * len(length)
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        if heavy[parent] < 0 or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(length)))
    for state in order[1:]:
        if heavy[link[state]] == state and link[state]:
            top[state] = top[link[state]]
    return top


def _runs_within(words: list[int], min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """Runs of a sequence as (start, length, period)."""
    length, link, prefix = _suffix_automaton(words)
    top = _path_tops(length, link)
    # Per path the segments of one colour, the shortest suffixes last: (length of the longest, last end).
    colours: list[list[tuple[int, int]]] = [[] for _ in length]
    for end, state in enumerate(prefix):
        latest = -1  # shorter suffixes end later, or at the same place if their segment goes on in the next path
        while state:
            path, longest = colours[top[state]], length[state]
            found, reached = [], 0
            while path and path[-1][0] <= longest:
                found.append(path.pop())
                reached = found[-1][0]
            if path and reached < longest:  # the rest of this segment keeps its colour
                found.append((longest, path[-1][1]))
            path.append((longest, end))
            for suffix, before in reversed(found):
                period = end - before
                if (before > latest and suffix >= (min_periods - 1) * period and suffix + period >= min_words
                        and (end + 1 == len(words) or words[end + 1] != words[end + 1 - period])):
                    yield end + 1 - suffix - period, suffix + period, period
                latest = before
            state = link[top[state]]


def _repeated_stretches(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches of words covered by passages of ``size`` words that occur more than once."""
    if len(words) <= size:
        return []
    names, width = words, 1  # equal numbers for equal passages, of doubled width each time
    while width < size:
        step = min(width, size - width)
        pairs = names[:len(names) - step].astype(np.int64) * (len(words) + 1) + names[step:]
        names, width = np.unique(pairs, return_inverse=True)[1], width + step
    repeated = np.flatnonzero(np.bincount(names)[names] > 1)
    if not len(repeated):
        return []
    cuts = np.flatnonzero(np.diff(repeated) > size)
    return list(zip(repeated[np.append(0, cuts + 1)].tolist(), (repeated[np.append(cuts, -1)] + size).tolist()))


def periodic_runs(words: list, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a sequence of words as (start, length, period), sorted by start and period.

    A run has at least ``min_words`` words and ``min_periods`` (3 or more) times its smallest period,
    and no neighbouring word extends it.
    """
    if min_periods < 3:
        raise ValueError("a run needs three periods at least")
    numbers: dict = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    if len(words) == len(numbers):
        return []
    # All but one period of a run occur twice, one period apart.
    size = max(1, -(-min_words * (min_periods - 1) // min_periods))
    found = [(start + a, n, period) for start, end in _repeated_stretches(words, size)
             for a, n, period in _runs_within(words[start:end].tolist(), min_words, min_periods)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, its ``runs`` (start, length, period) and its ``collapsed`` text.

    Words end at ASCII white space and are numbered from 0.  The collapsed text keeps the
    first period of every run and all words outside runs, joined by one
    space.  Null and empty texts have no runs and an empty collapsed text.
    Rows with equal or null ids each give a row; other columns are ignored.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for value in batch["text"].to_pylist():
                words = (value or b"").split()
                found = periodic_runs(words, min_words, min_periods)
                if found:
                    change = np.zeros(len(words) + 1, int)
                    for start, length, period in found:
                        change[start + period] += 1
                        change[start + length] -= 1
                    words = [words[n] for n in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "runs": pa.array(runs, pa.list_(run)),
                "collapsed": pa.array(kept, pa.binary()).cast(pa.string())})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
