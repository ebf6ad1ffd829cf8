"""Find and mask personal data with Spark's own string functions.

For each kind a regular expression proposes spans, a validator confirms them
(the Luhn sum of card numbers, the mod-97 remainder of bank accounts, the
range of address parts), and words close by raise or lower a score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of context on each side of a match; other matches of its kind and what separates them do not count.
CONTEXT_CHARS = 40
# Characters that continue a token; a match starts at a token's first
# character or where the match before it ended, which spares the search from
# trying every position of a long run.
_FRESH = r"(?:\G|(?<![{0}]))"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose sum, every second one from the right doubled, ends in 0."""
    digits = F.reverse(_digits(match))
    total = F.aggregate(
        F.transform(F.split(digits, "(?<=.)(?=.)"), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, d: a + d)
    # Longer runs are settled by their length, before any number is read.
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(F.lit(False))


def _mod97(match: Column) -> Column:
    """An international account number: moved to the end, its country and check digits leave remainder 1."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    value = F.aggregate(
        F.split(turned, "(?<=.)(?=.)"), F.lit(0),
        lambda a, c: F.when(c.rlike("[0-9]"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97)
    return F.when(F.length(plain).between(15, 34), value == 1).otherwise(F.lit(False))


def _address_parts(match: Column) -> Column:
    return match.rlike(r"^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(\.|$)){4}$")


#: Countries by the length of their account numbers.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNT = "|".join(rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, names in _ACCOUNT_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``hint`` is a character that every match holds, or None.

    ``score`` is that of a confirmed span; ``floor`` is what the score must
    reach with its context.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    words: str
    hint: str | None = None
    score: float = 0.8
    floor: float = 0.0


# Base kinds in the order in which spans are listed, then those that need more evidence.
KINDS = (
    Kind("email", _FRESH.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write|kontakt|correo|courriel", "@", 0.9),
    Kind("ip", _FRESH.format("0-9") + r"[0-9]++(?:\.[0-9]++){3}", _address_parts, "ip|address|host|server|login", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15),
         "phone|tel|call|mobile|fax|anruf", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])", _mod97,
         "iban|account|bank|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), "ssn|social|security", "-", 0.4, 0.6),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _pieces(text: Column, kind: Kind) -> Column:
    """The text around the matches of a kind."""
    found = F.split(text, kind.pattern, -1)
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(F.array(text)) if kind.hint else found


def _words_between(pieces: Column) -> Column:
    """The text around matches, empty where it only separates the entries of a list."""
    return F.when(F.size(pieces) > 1, F.transform(pieces, lambda p: F.when(
        (F.length(p) > CONTEXT_CHARS) | p.rlike(r"\p{L}"), p).otherwise("")))


def _contexts(between: Column, kind: Kind) -> Column:
    """The words before and after each match, across its neighbours."""
    # A kind that needs its context looks for it over a whole list, however long.
    reach = F.size(between) if kind.floor > kind.score else F.lit(CONTEXT_CHARS)
    return F.transform(between, lambda _, i: F.concat(
        F.right(F.array_join(F.slice(between, F.greatest(i + 2 - reach, F.lit(1)), F.least(i + 1, reach)), ""),
                F.lit(CONTEXT_CHARS)), F.lit(" "),
        F.left(F.array_join(F.slice(between, i + 2, reach), ""), F.lit(CONTEXT_CHARS))))


def _triples(text: Column, pieces: Column, between: Column, kind: Kind) -> Column:
    """Each match with the text before it and its context; the text after the last match has no match."""
    return F.arrays_zip(
        pieces.alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"),
        _contexts(between, kind).alias("near"))


def _measured(kind: Kind) -> Callable[[Column], Column]:
    """The lengths of the text before a match and of the match, with its score."""
    return lambda t: F.struct(
        F.length(t["before"]).alias("gap"), F.length(t["match"]).alias("size"),
        F.when(t["match"].isNotNull(), _judge(kind, t["match"], t["near"])).alias("score"))


def _masked(kind: Kind) -> Callable[[Column], Column]:
    """The text before a match, and the match or, if it is confirmed, its kind."""
    return lambda t: F.concat(t["before"], F.when(t["match"].isNull(), "").when(
        _judge(kind, t["match"], t["near"]).isNull(), t["match"]).otherwise(f"<{kind.name}>"))


def _judge(kind: Kind, match: Column, near: Column) -> Column:
    """The score of a match in its context, or null if it is not confirmed."""
    score = F.lit(kind.score) + F.when(F.lower(near).rlike(rf"\b(?:{kind.words})"), 0.2).otherwise(0.0)
    score = F.least(score, F.lit(1.0))
    return F.when(kind.confirm(match) & (score >= kind.floor), F.round(score, 2))


def _located(judged: Column, kind: str, empty: Column) -> Column:
    """The spans of confirmed matches, from the lengths of all matches and of the text between them."""
    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), m["score"].alias("score"))
        return F.struct(end.alias("at"), F.when(m["score"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.aggregate(judged, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: an array of (``kind``, ``start``, ``end``, ``score``) for each text.

    Positions count code points and ends are exclusive.  Spans of one kind do
    not overlap; those of different kinds may.  The order is that of ``KINDS``,
    then by start.  A null or empty text has no spans.  A column of ``docs``
    named ``pii`` is replaced.
    """
    docs = docs.drop("pii")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    spans = []
    frame = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    for kind in KINDS:
        frame = frame.withColumn(f"_pieces_{kind.name}", _pieces(F.col("_text"), kind))
    for kind in KINDS:
        frame = frame.withColumn(f"_between_{kind.name}", _words_between(F.col(f"_pieces_{kind.name}")))
    for kind in KINDS:
        pieces = F.col(f"_pieces_{kind.name}")
        judged = F.transform(_triples(F.col("_text"), pieces, F.col(f"_between_{kind.name}"), kind), _measured(kind))
        frame = frame.withColumn(f"_judged_{kind.name}", F.when(F.size(pieces) > 1, judged))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    for kind in KINDS:
        spans.append(F.coalesce(_located(F.col(f"_judged_{kind.name}"), kind.name, empty), empty))
    return frame.select(*kept, F.concat(*spans).alias("pii"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every confirmed span of ``text`` by its kind in angle brackets, such as ``<email>``.

    Kinds are masked one after another, so overlapping spans are masked once.
    Texts without personal data, null and empty ones included, stay as they are.
    """
    frame, names = docs, docs.columns
    for kind in KINDS:
        frame = frame.withColumn("_pieces", _pieces(F.col(f"`{text}`"), kind))
        frame = frame.withColumn("_between", _words_between(F.col("_pieces")))
        triples = _triples(F.col(f"`{text}`"), F.col("_pieces"), F.col("_between"), kind)
        masked = F.array_join(F.transform(triples, _masked(kind)), "")
        frame = frame.withColumn(text, F.when(F.size("_pieces") > 1, masked).otherwise(F.col(f"`{text}`")))
    return frame.select(*[F.col(f"`{c}`") for c in names])
