"""URL verdicts by rules, and by trust and distrust spread over the links between hosts.

A url that a rule fits gets the rule's verdict.  For the others, hosts with
allowed pages are trusted seeds and hosts with blocked pages distrusted ones.
Trust follows links forward (a personalised PageRank from the trusted seeds)
and distrust follows them backward, to hosts that link to bad ones.  A host is
blocked when its distrust is more than a set multiple of its trust.

Edges come from the links in the pages, and from names: a host and the host
it is a subdomain of vouch for each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import cut, read_table, sized_broadcast

ALLOW, BLOCK = "allow", "block"

#: Share of a score that is passed on along links.
DAMPING = 0.85

#: Scores have settled when none changes by more than this share of itself from one check to the next.
SETTLED = 1e-3

#: A host is blocked if its distrust is more than this many times its trust.
DISTRUST_LIMIT = 1.0

#: Edges up to which each step gets them by broadcast; more are shuffled.
BROADCAST_EDGES = 1_000_000

_STEPS_PER_CUT = 4
_LINK = r"""(?i)href\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _CAPITALS.lower()), F.lit(""))


def linked_host(link: Column) -> Column:
    """The host that a link on a page leads to; empty if it stays on the page's own host.

    Only a scheme with :// or a bare // at the start names a host: an address
    may hold others further on, as redirects do.
    """
    host = F.regexp_extract(link, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits the columns host and path; null if none does.

    Of equally long rules a blocking one wins, then the first by name.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == BLOCK, r.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        text, verdict = F.when(fits, F.lit(rule.text)).otherwise(text), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges between different hosts with the number of links: (src, dst, n), from columns host and html."""
    linked = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("url"))
    linked = linked.select("src", linked_host(F.col("url")).alias("dst")).where("dst <> ''").groupBy("src", "dst").count()
    names = pages.select("host").distinct()
    parent = names.select(F.col("host").alias("src"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("dst"))
    both = parent.union(parent.select("dst", "src")).withColumn("count", F.lit(1).cast("long"))
    edges = linked.union(both).where("src <> '' and dst <> '' and src <> dst")
    return edges.groupBy("src", "dst").agg(F.sum("count").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Trust and distrust of every host that either reaches: (host, trust, distrust).

    ``seeds`` (host, trust, distrust) says where scores start; each kind is
    scaled to a sum of one.  Both kinds walk in the same steps: trust along
    an edge, distrust against it, split by the number of links.  They go on until
    no host is newly reached and every score has settled, however small it is.
    """
    ways = edges.select(F.lit(True).alias("good"), F.col("src").alias("host"), F.col("dst").alias("to"), "n")
    ways = ways.union(edges.select(F.lit(False), "dst", "src", "n"))
    out = ways.groupBy("good", "host").agg(F.sum("n").alias("all"))
    ways = cut(ways.join(out, ["good", "host"]).select("good", "host", "to", (F.col("n") / F.col("all")).alias("share")))
    ways = sized_broadcast(ways, BROADCAST_EDGES)
    sums = seeds.agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d")).first()
    start = seeds.select(F.lit(True).alias("good"), "host", (F.col("trust") / (sums.t or 1)).alias("score"))
    start = start.union(seeds.select(F.lit(False), "host", F.col("distrust") / (sums.d or 1))).where("score > 0")
    start = scores = cut(start)
    again = start.withColumn("score", (1 - damping) * F.col("score"))
    moving = True
    while moving:
        before = scores.withColumnRenamed("score", "old")
        for _ in range(_STEPS_PER_CUT):
            moved = scores.join(ways, ["good", "host"]).select("good", F.col("to").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
            scores = moved.union(again).groupBy("good", "host").agg(F.sum("score").alias("score"))
        scores = cut(scores)
        same = F.abs(F.col("score") - F.col("old")) <= settled * F.col("score")
        moving = not scores.join(before, ["good", "host"], "left").where(~F.coalesce(same, F.lit(False))).isEmpty()
    trust, distrust = (F.coalesce(F.sum(F.when(F.col("good") == good, F.col("score"))), F.lit(0.0)) for good in (True, False))
    return scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust"))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = RULES, limit: float = DISTRUST_LIMIT, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Each page's verdict: (id, host, path, rule, verdict, trust, distrust).

    ``rule`` is null where no rule fits and the host's scores decide; a host
    that neither trust nor distrust reaches is allowed.  A null url or one
    without :// has an empty host and path and is allowed too.  A null html
    has no links.  Repeated rows each give a row; an empty table gives none.
    """
    url = F.col(url_col).cast("string")
    text, verdict = apply_rules(rules)
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), F.col(html_col).cast("string").alias("html"))
    judged = parts.withColumn("rule", text).withColumn("own", verdict)
    allowed, blocked = (F.count_if(F.col("own") == v) for v in (ALLOW, BLOCK))
    seeds = judged.where("host <> ''").groupBy("host").agg(allowed.alias("trust"), blocked.alias("distrust"))
    hosts = cut(spread(cut(host_edges(parts)), seeds))
    joined = judged.select(id_col, "host", "path", "rule", "own").join(hosts, "host", "left")
    found = F.when(F.col("distrust") > limit * F.col("trust"), BLOCK).otherwise(ALLOW)
    return joined.select(id_col, "host", "path", "rule", F.coalesce("own", found).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's url."""
    return judge_urls(read_table(spark, folder, "pages"))
