"""Find credentials in texts: by their form, and by looking random.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal numbers.  Any other long token is tested for randomness in the
encoding that its characters suggest: are all symbols of the alphabet equally
frequent (chi-squared), is each symbol independent of the one before it (serial
correlation), and does the kind of character change more often than in words
and identifiers (runs)?  The first two must not speak against a random string.
The third gives a probability that shrinks with length, and the share of false
finds among all tokens of all texts is held below a limit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.session import stored

#: Accepted share of false finds among random-looking tokens.
FALSE_SHARE = 0.01
#: How often the kind of character changes from one to the next in ordinary tokens.
ORDINARY_CHANGES = 0.1
#: Standard deviations at which a test speaks against a random string.
TOO_FAR = 3.3
BINS_PER_DECADE = 4

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
_PART = re.compile(r"[^/]{20,}")
BASE_KINDS = ("assign", "access", "hex")
_ALPHABETS = tuple((name, {c: i for i, c in enumerate(chars)}) for name, chars in (
    ("hex", "0123456789abcdef"), ("HEX", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), ("lower", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("base62", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")))


def form_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) that have the form of a credential, by start, then kind."""
    found = []
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0]), s[2]))


@cache
def _tail(changes: int, pairs: int) -> float:
    """-log10 of the probability of so many changes or more among pairs of an ordinary token."""
    q = ORDINARY_CHANGES
    logs = [math.lgamma(pairs + 1) - math.lgamma(k + 1) - math.lgamma(pairs - k + 1)
            + k * math.log(q) + (pairs - k) * math.log1p(-q) for k in range(changes, pairs + 1)]
    top = max(logs)
    return max(0.0, -(top + math.log(sum(math.exp(x - top) for x in logs))) / math.log(10))


def _alphabet(token: str) -> dict[str, int] | None:
    """The codes of the first alphabet that has all characters of a token."""
    return next((codes for _, codes in _ALPHABETS if codes.keys() >= set(token)), None)


def randomness(token: str) -> float:
    """-log10 of the probability that an ordinary token looks so random; 0 if it does not look random."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "s" for c in token]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    alphabet = _alphabet(token)
    if alphabet is None or changes <= ORDINARY_CHANGES * len(token):
        return 0.0
    n, size, codes = len(token), len(alphabet), [alphabet[c] for c in token]
    chi = size / n * sum(token.count(c) ** 2 for c in set(token)) - n
    uniform = (chi - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)
    middle = sum(codes) / n
    spread = sum((c - middle) ** 2 for c in codes)
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:])) / spread * math.sqrt(n) if spread else n
    return 0.0 if uniform > TOO_FAR or abs(serial) > TOO_FAR else _tail(changes, n - 1)


def scan(text: str | None) -> tuple[list, list, int]:
    """Spans by form, other tokens that may be random with their evidence, and how many tokens were tested."""
    if not text:
        return [], [], 0
    base, loose, tested = form_spans(text), [], 0
    passed, covered = 0, 0  # spans by form that begin before the token ends, and the last place inside any of them
    for start, end in _tokens(text):
        while passed < len(base) and base[passed][1] < end:
            covered = max(covered, base[passed][2])
            passed += 1
        if start < covered:
            continue
        tested += 1
        evidence = randomness(text[start:end])
        if evidence > 0:
            loose.append((start, end, evidence))
    return base, loose, tested


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    """Where tokens stand; one that fits no alphabet, such as a path, counts as its long enough parts."""
    for match in _TOKEN.finditer(text):
        if "/" not in match[0] or _alphabet(match[0]):
            yield match.span()
            continue
        yield from ((match.start() + part.start(), match.start() + part.end()) for part in _PART.finditer(match[0]))


def _needed_evidence(scans: DataFrame, false_share: float) -> float:
    """The least evidence at which the expected false finds are within their share of all finds.

    Of ``m`` tested tokens, ``m * 10**-e`` reach evidence ``e`` by chance.
    """
    tested = scans.agg(F.sum("scan.tested")).first()[0] or 0
    bins = (
        scans.select(F.explode("scan.loose.evidence").alias("e"))
        .groupBy(F.floor(F.least("e", F.lit(50)) * BINS_PER_DECADE).alias("bin")).count().collect())
    found, needed = 0, math.inf
    for row in sorted(bins, reverse=True):
        found += row["count"]
        least = row.bin / BINS_PER_DECADE
        if tested * 10**-least <= false_share * found:
            needed = least
    return needed


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 false_share: float = FALSE_SHARE) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``).

    Kinds are ``assign``, ``access``, ``hex`` and, for random-looking tokens
    outside those, ``random``; the order is by start, then kind as listed.
    Positions count code points and ends are exclusive.  Null and empty texts
    have no secrets.  Other columns are ignored.
    """
    span = "struct<kind:string,start:int,end:int>"

    @F.pandas_udf(f"base array<{span}>, loose array<struct<start:int,end:int,evidence:double>>, tested long")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = [scan(t) for t in texts]
        return pd.DataFrame({
            "base": [[dict(zip(("kind", "start", "end"), s)) for s in base] for base, _, _ in rows],
            "loose": [[dict(zip(("start", "end", "evidence"), s)) for s in loose] for _, loose, _ in rows],
            "tested": [tested for *_, tested in rows]})

    scans = stored(docs.select(F.col(doc_id).alias("doc_id"), scanned(F.col(text)).alias("scan")))
    needed = F.lit(_needed_evidence(scans, false_share))
    random = F.transform(F.filter("scan.loose", lambda s: s["evidence"] >= needed), lambda s: F.struct(
        F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    order = F.array(*map(F.lit, (*BASE_KINDS, "random")))
    return scans.select("doc_id", _by_start(F.concat("scan.base", random), order).alias("secrets"))


def _by_start(spans: Column, kinds: Column) -> Column:
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])
