"""Allow or block pages by explicit URL rules and, where none fits, by the reputation of their host.

A host's share of bad pages is estimated from its own pages and a prior that
comes from its registered domain, whose prior comes from the domain's suffix,
and that one's from all pages.  Each prior is a beta distribution; how much it
counts is estimated from how far the shares at its level differ.  A host is
blocked only if the lower bound of its posterior share is over the limit, so
little evidence never blocks a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.session import stored

#: Share of bad pages over which a host is blocked, and standard deviations below the mean of the lower bound.
LIMIT = 0.5
DEVIATIONS = 1.645
#: Least share of a page's characters that are decoration (rows of symbols instead of text) in a bad page.
NOISE_SHARE = 0.03
NOISE = "#$%*|!"
#: Pages that a prior counts for if its level gives no estimate, and the most it may count for.
PRIOR_PAGES, MOST_PRIOR_PAGES = 10.0, 1000.0
#: Names directly under a country's suffix below which domains are registered.
_SHARED_NAMES = {
    "ae": "ac co gov mil net org sch", "ar": "com edu gob gov int mil net org tur", "at": "ac co gv or",
    "au": "asn com edu gov id net org", "bd": "ac com edu gov mil net org", "bo": "com edu gob int mil net org",
    "br": "adv art blog com eco edu eng gov ind inf jus leg med mil net org tv", "cn": "ac com edu gov mil net org",
    "co": "com edu gov mil net nom org", "cr": "ac co ed fi go or sa", "cy": "ac biz com gov ltd net org",
    "do": "com edu gob gov mil net org web", "ec": "com edu fin gob gov info med mil net org", "eg": "com edu eun gov mil net org sci",
    "es": "com edu gob nom org", "fr": "asso com gouv nom prd tm", "gh": "com edu gov mil org", "gr": "com edu gov net org",
    "gt": "com edu gob ind mil net org", "hk": "com edu gov idv net org", "hu": "co info org", "id": "ac biz co desa go mil my net or sch web",
    "il": "ac co gov idf k12 muni net org", "in": "ac co edu firm gen gov ind mil net nic org res", "ir": "ac co gov id net org sch",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go info me mobi ne or sc", "kr": "ac co go hs kg mil ms ne or pe re sc",
    "kw": "com edu gov net org", "lb": "com edu gov net org", "lk": "ac com edu gov net org sch", "ma": "ac co gov net org press",
    "mx": "com edu gob net org", "my": "com edu gov mil name net org", "ng": "com edu gov mil mobi name net org sch",
    "np": "com edu gov mil net org", "nz": "ac co geek gen govt health iwi kiwi maori mil net org school", "pe": "com edu gob mil net nom org",
    "ph": "com edu gov mil net ngo org", "pk": "com edu gov net org", "pl": "com edu gov info net org waw", "pt": "com edu gov net org",
    "py": "com coop edu gov mil net org", "qa": "com edu gov mil net org sch", "ro": "com info nom org", "rs": "ac co edu gov in org",
    "sa": "com edu gov med net org pub sch", "sg": "com edu gov net org per", "sv": "com edu gob org red",
    "th": "ac co go in mi net or", "tr": "av bel biz com edu gen gov info k12 mil name net org pol tv web", "tw": "com edu gov idv mil net org",
    "tz": "ac co go me mil ne or sc", "ua": "com edu gov in kiev kyiv lviv net org", "ug": "ac co com go ne or org sc",
    "uk": "ac co gov ltd me net nhs org plc police sch", "uy": "com edu gub mil net org", "ve": "co com edu gob gov info mil net org web",
    "vn": "ac com edu gov health info name net org", "za": "ac co edu gov law mil net nom org school web",
    "zm": "ac co com edu gov net org", "zw": "ac co gov mil org"}
SHARED_SUFFIXES = frozenset(f"{name}.{country}" for country, names in _SHARED_NAMES.items() for name in names.split())


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path.  Both are empty for a null url or one without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a host or its parent domain and begins the path, or null."""
    best = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        on_host = (host == domain) | F.endswith(host, F.lit("." + domain))
        best = F.when(on_host & F.startswith(path, F.lit("/" + rest)), rule).otherwise(best)
    return best


def noisy_page(html: Column) -> Column:
    """Whether a page is bad: too many of its characters are decoration.  A null or empty page is not."""
    kept = F.length(F.translate(html, NOISE, ""))
    return F.coalesce(1 - kept / F.length(html) >= NOISE_SHARE, F.lit(False))


def _prior_pages(groups: DataFrame, parent: Column) -> float:
    """How many pages a prior counts for, from the spread of shares around those of their parents.

    The spread beyond what chance gives is the share of variance between
    groups; a beta prior of ``(1 - share) / share`` pages has the same.
    """
    chance = parent * (1 - parent)
    row = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - parent, F.lit(2))).alias("spread"),
        F.sum(chance).alias("expected"), F.sum(chance * (F.col("n") - 1)).alias("more")).first()
    if not row.more:
        return PRIOR_PAGES
    between = min(max((row.spread - row.expected) / row.more, 0.0), 1.0)
    return min(max((1 - between) / between, 1.0), MOST_PRIOR_PAGES) if between else MOST_PRIOR_PAGES


def host_reputation(outcomes: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """The posterior share of bad pages of each host, from rows of ``host`` and ``bad`` (0 or 1).

    Returns ``host``, ``n``, ``bad``, ``share`` and its lower bound ``at_least``.
    """
    last, two, three = (F.substring_index("host", ".", -n) for n in (1, 2, 3))
    shared = two.isin(*sorted(SHARED_SUFFIXES))
    counts = outcomes.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad"))
    level = stored(counts.select(  # every level starts from these counts
        "host", "n", "bad", F.when(shared, two).otherwise(last).alias("suffix"),
        F.when(shared, three).otherwise(two).alias("domain")))
    everything = level.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("share")).first().share or 0.5
    parents, up = None, []
    for key in ("suffix", "domain", "host"):
        keys = [*up, key]
        groups = level.groupBy(keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = (groups.withColumns({"prior": F.lit(everything), "known": F.lit(MOST_PRIOR_PAGES)}) if parents is None else
                  groups.join(parents.select(*up, F.col("share").alias("prior"), F.col("size").alias("known")), up))
        # A prior never counts for more pages than its own estimate rests on.
        weight = F.least(F.lit(_prior_pages(groups, F.col("prior"))), F.col("known"))
        parents = groups.withColumn("size", F.col("n") + weight).withColumn(
            "share", (F.col("bad") + weight * F.col("prior")) / F.col("size"))
        up = keys
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("size") + 1))
    return parents.select("host", "n", "bad", "share", (F.col("share") - deviations * deviation).alias("at_least"))


def judge_urls(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url",
               html: str = "html", limit: float = LIMIT) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``at_least``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that
    fits decides.  Otherwise the page is blocked if its host's share of bad
    pages is at least ``limit`` with high probability.  Pages without a host
    share the reputation of the empty host.  Repeated rows each count.
    """
    host, path = url_parts(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"),
                        noisy_page(F.col(html)).cast("int").alias("bad"))
    reputation = host_reputation(rows.select("host", "bad")).select("host", "at_least")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    by_host = F.when(F.col("at_least") >= limit, "block").otherwise("allow")
    return (
        rows.drop("bad").join(reputation, "host", "left")
        .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "at_least")
    )
