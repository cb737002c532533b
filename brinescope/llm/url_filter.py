"""URL filtering by rules and by trust that spreads over the links between hosts.

Rules judge the pages they fit.  The hosts of allowed pages seed a personalised PageRank that follows links forward:
who is linked from good hosts is likely good.  The hosts of blocked pages seed one that follows links backward: who links
to bad hosts is likely bad.  Pages without a rule are judged by which of the two reaches their host more.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinescope.llm.components import checkpointed

DAMPING = 0.7
TOLERANCE = 1e-3
#: Domains below which anyone can register a name; top-level domains need no entry.  Pass a longer list for other countries.
PUBLIC_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "com.br", "net.br", "com.cn", "co.il", "co.in", "co.jp", "ne.jp",
    "or.jp", "co.kr", "com.mx", "co.nz", "com.sg", "com.tr", "com.tw", "co.za", "blogspot.com", "github.io", "wordpress.com",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """`host` and all its subdomains, on paths that start with `path`."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or number sign, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or number sign; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame, suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Distinct (src, dst) between hosts: links in a page's html that name a host, and both ways between a host and its parent.

    A link names a host with a scheme before it or without one, as in //host/path.

    A subdomain and the domain above it are run by one party, so trust passes between them.  Top-level domains and those of
    `suffixes` are shared by many parties, and numeric addresses have no domain above them.
    """
    host = url_host(F.col("url"))
    targets = F.array_distinct(F.regexp_extract_all(
        "html", F.lit(r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""), 1))
    linked = pages.select(host.alias("src"), F.explode(targets).alias("dst")).withColumn("dst", F.translate("dst", _UPPER, _LOWER))
    hosts = pages.select(host.alias("src")).union(linked.select("dst")).distinct()
    labels = F.split("src", r"\.")
    named = ~F.col("src").rlike(r"^[0-9.]+(:[0-9]*)?$") & ~F.col("src").startswith("[")
    above = hosts.where((F.size(labels) > 2) & named).select("src", F.explode(F.transform(
        F.sequence(F.lit(2), F.size(labels) - 1), lambda n: F.struct(
            F.array_join(F.slice(labels, -1 * (n + 1), n + 1), ".").alias("low"), F.array_join(F.slice(labels, -1 * n, n), ".").alias("high")))).alias("e")).where(
        ~F.regexp_replace("e.high", ":[0-9]*$", "").isin(*suffixes))
    steps = above.select(F.explode(F.array(F.struct(F.col("e.low").alias("src"), F.col("e.high").alias("dst")),
                                           F.struct(F.col("e.high").alias("src"), F.col("e.low").alias("dst")))).alias("e")).select("e.*")
    return linked.union(steps).where("src <> dst and src <> '' and dst <> ''").distinct()


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust): personalised PageRank from seeds (kind, host, mass) over links (src, dst).

    Mass of kind trust follows links, mass of kind distrust goes against them.  Each kind's seeds are scaled to a sum of
    1.  Iteration ends when what is still on its way falls under TOLERANCE.
    """
    both = links.select(F.lit("trust").alias("kind"), "src", "dst").union(
        links.select(F.lit("distrust"), F.col("dst"), F.col("src")))
    ways = both.groupBy("kind", "src").agg(F.count("*").alias("ways"))
    edges = checkpointed(both.join(ways, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst", "ways"))
    total = seeds.groupBy("kind").agg(F.sum("mass").alias("all"))
    moving = seeds.join(total, "kind").select("kind", "host", (F.col("mass") / F.col("all")).alias("mass"))
    rank, left, rounds = moving.withColumn("mass", F.col("mass") * (1 - DAMPING)), 1.0, 4
    while left > TOLERANCE:
        for _ in range(rounds):
            moving = moving.join(edges, ["kind", "host"]).groupBy("kind", F.col("dst").alias("host")).agg(
                F.sum(DAMPING * F.col("mass") / F.col("ways")).alias("mass"))
            rank = rank.union(moving.withColumn("mass", F.col("mass") * (1 - DAMPING)))
            left *= DAMPING
        moving = checkpointed(moving)
        rank = checkpointed(rank.groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
    one = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0))
    return rank.groupBy("host").agg(one("trust").alias("trust"), one("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], threshold: float = 0.5, suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """(page_id, host, path, rule, verdict, distrust_share) for every row of pages (page_id, url, html).

    Of the rules that fit, the longest decides, and `rule` names it.  Without one, a page is blocked if distrust makes up
    more than `threshold` of what reaches its host; a host that nothing reaches is allowed.  A null url or one without ://
    has an empty host and path and is allowed.  Null html has no links.  Repeated rows are returned again.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    first = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(r.name).alias("name"), F.lit(r.allow).alias("allow"))) for r in ranked],
        F.lit(None).cast("struct<name: string, allow: boolean>"))
    judged = judged.withColumn("fit", first)
    kind = F.when(F.col("fit.allow"), "trust").otherwise("distrust").alias("kind")
    seeds = judged.where("fit is not null and host <> ''").groupBy(kind, "host").agg(F.count("*").cast("double").alias("mass"))
    reach = spread(host_links(pages, suffixes), checkpointed(seeds))
    share = reach.select("host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust_share"))
    out = judged.join(share, "host", "left")
    allow = F.coalesce(F.col("fit.allow"), F.col("distrust_share") <= threshold, F.lit(True))
    return out.select("page_id", "host", "path", F.col("fit.name").alias("rule"),
                      F.when(allow, "allow").otherwise("block").alias("verdict"), "distrust_share")
