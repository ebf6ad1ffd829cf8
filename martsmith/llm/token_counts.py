"""Count the tokens of texts under a byte-pair vocabulary without building the tokens.

A text is split into pre-tokens, a word with the spaces before it.  The
pre-tokens that were not seen before lie end to end in one array of symbols.
Each step merges, in all of them at once, every pair that ranks best among the
pairs near it, until no pair is left; the symbols that remain are the tokens.

Near means within the length of the longest piece: a better pair further away
cannot grow into this one before its turn.  So a pre-token of a million
characters is merged in many places at a time, like many short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
KNOWN_WORDS = 500_000
BATCH_CHARS = 2_000_000
_NONE = np.iinfo(np.int32).max
_PRETOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _best_before(rank: np.ndarray, part: np.ndarray, reach: int) -> np.ndarray:
    """The lowest rank among the ``reach`` places before each one in its part, at least ``_NONE`` if there is none.

    Parts are numbered downwards, so that a rank of another part is never lower.
    """
    base = part << 32
    best = np.full(len(rank), np.iinfo(np.int64).max)
    best[1:] = (base + rank)[:-1]
    seen = 1
    while seen < reach:
        step = min(seen, reach - seen)
        best[step:] = np.minimum(best[step:], best[:-step])
        seen += step
    return best - base


class PieceCounter:
    """Counts the tokens that a SentencePiece byte-pair model gives a text.

    The model must keep texts as they are (identity normalization), put a space
    before each text, and spell unknown characters as bytes.
    """

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        rules = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix):
            raise ValueError("this is not a byte-pair model with identity normalization and byte fallback")
        pieces = {p.piece: (n, p.score) for n, p in enumerate(model.pieces) if p.type == p.NORMAL}
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model has pieces that run from one word into the next")
        ranks = {score: n for n, score in enumerate(sorted({s for _, s in pieces.values()}, reverse=True))}
        self.reach = max(map(len, pieces)) - 1
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, (number, _) in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = number
        # Every way to cut a piece into two others is a pair that merges to it.
        merges = sorted(
            (pieces[piece[:cut]][0] << 32 | pieces[piece[cut:]][0], ranks[score], number)
            for piece, (number, score) in pieces.items() for cut in range(1, len(piece))
            if piece[:cut] in pieces and piece[cut:] in pieces)
        self.pairs, rank, merged = (np.array(x, np.int64) for x in zip(*merges))
        self.rank, self.merged = rank.astype(np.int32), merged.astype(np.int32)
        # A merge can be done at all places of a word at once if no pair with its result ranks better.
        best = np.full(len(model.pieces), _NONE)
        for side in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            np.minimum.at(best, side, self.rank)
        self.at_once = best[self.merged] > self.rank
        self.known: dict[str, int] = {}

    def _pairs_at(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of the merge of each pair, or -1."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), at, -1)

    def _calm(self, symbols: np.ndarray, part: np.ndarray, merge: np.ndarray, rank: np.ndarray,
              places: np.ndarray) -> np.ndarray:
        """Whether the result of each merge forms no pair that is as good as the one merged."""
        calm = self.at_once[merge[places]]
        asked = np.flatnonzero(~calm)
        at = places[asked]
        result, good = self.merged[merge[at]], np.zeros(len(at), bool)
        for side in (-1, 2):  # the symbol beside the pair, and what it may have become
            beside = np.clip(at + side, 0, len(symbols) - 1)
            equal = np.clip(at + (-2 if side < 0 else 2), 0, len(symbols) - 1)
            near = [np.where(part[beside] == part[at], symbols[beside], -1),
                    np.where((part[equal] == part[at]) & (rank[equal] == rank[at]), self.merged[merge[equal]], -1)]
            for other in near:
                pair = self._pairs_at(other, result) if side < 0 else self._pairs_at(result, other)
                good |= (pair >= 0) & (self.rank[pair] <= rank[at])
        calm[asked] = ~good
        return calm

    def symbols_left(self, words: list[str]) -> np.ndarray:
        """How many symbols each word has when no pair can be merged any more."""
        sizes = np.array([len(w) for w in words], np.int64)
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.characters[points]
        # An unknown character ends up as one symbol for each of its bytes.
        extra = np.where(symbols < 0, (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF), 0)
        starts = np.cumsum(sizes) - sizes
        counts = sizes + np.add.reduceat(extra, starts)
        word = np.repeat(np.arange(len(words)), sizes)
        part = word  # stretches of symbols that can still merge with each other
        merge = np.full(len(symbols), -1)
        merge[:-1] = np.where(word[1:] == word[:-1], self._pairs_at(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            rank = np.where(merge >= 0, self.rank[merge], _NONE).astype(np.int64)
            before = _best_before(rank, part[-1] - part, self.reach)
            after = _best_before(rank[::-1], part[::-1], self.reach)[::-1]
            near = np.minimum(before, after)
            places = np.flatnonzero((rank <= near) & (rank < _NONE))
            # Equal pairs merge together if none of the results then forms a pair that goes before the others.
            alone = self._calm(symbols, part, merge, rank, places)
            open_pairs = rank.copy()
            open_pairs[places[alone]] = _NONE
            waits = _best_before(open_pairs, part[-1] - part, self.reach)[places] == rank[places]
            # Of overlapping pairs, as in "aaa", every second one is merged, from the left;
            # if one of them waits, so do those after it.
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            lengths = np.diff(run, append=len(places))
            waiting = np.cumsum(waits)
            waits = waiting > np.repeat(waiting[run] - waits[run], lengths)
            odd = (np.arange(len(places)) - np.repeat(run, lengths)) % 2 == 1
            places = places[~odd & ~waits]
            symbols[places] = self.merged[merge[places]]
            np.subtract.at(counts, word[places], 1)
            going = np.minimum(rank, near) < _NONE  # the others have no pair in reach, now or later
            part = np.cumsum((np.diff(part, prepend=-1) != 0) | (np.diff(going, prepend=True) != 0))
            keep = going
            keep[places + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[places] = True
            symbols, word, part, merge, changed = (x[keep] for x in (symbols, word, part, merge, changed))
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            following = np.minimum(again + 1, len(symbols) - 1)
            merge[again] = np.where((part[following] == part[again]) & (following > again),
                                    self._pairs_at(symbols[again], symbols[following]), -1)
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text; null and empty texts have none."""
        split = [_PRETOKEN.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({w for words in split for w in words} - self.known.keys())
        if new:
            self.known.update(zip(new, self.symbols_left(new).tolist()))
        known = self.known
        return [sum([known[w] for w in words]) for words in split]


@cache
def _counter(model_bytes: bytes) -> PieceCounter:
    return PieceCounter(model_bytes)


def count_tokens(text: Column, model_file: str) -> Column:
    """The number of tokens of each whole text under a SentencePiece model; null and empty texts have none.

    The driver reads the file.
    """
    with open(model_file, "rb") as file:
        model_bytes = file.read()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model_bytes)
        for batch in batches:
            texts, counts, low = batch.tolist(), [], 0
            while low < len(texts):  # so many texts at once that their words fit in memory
                high, size = low, 0
                while high < len(texts) and (size < BATCH_CHARS):
                    size += len(texts[high] or "")
                    high += 1
                counts += counter.count(texts[low:high])
                low = high
            yield pd.Series(counts, dtype="int64")

    return tokens(text)
