"""Judging urls by host and path rules, and by trust spread over the links between hosts.

Trust starts at hosts where the rules allow more pages than they block, and follows links. Distrust starts at
hosts where they block more, and follows links backwards, to those who link there. Both are personalised PageRanks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import stored


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
#: Target of each link or embedded object in a page.
LINK_PATTERN = r"""(?i)\b(?:href|src|action)\s*=\s*["']?([^"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    place = F.locate("://", F.coalesce(url, F.lit("")))
    return F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule for the columns host and path, as a struct of rule and verdict; null if none fits."""
    fits = [
        F.when(
            ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    ]
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts with their counts, from pages with host and html; relative links stay on the host."""
    link = F.regexp_replace("link", "^//", "http://")
    return (
        pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK_PATTERN), F.lit(1))).alias("link"))
        .select(F.col("host").alias("source"), F.when(link.rlike("(?i)^https?://"), url_host(link)).otherwise(F.col("host")).alias("target"))
        .groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("links"))
        .where("source <> '' and target <> ''")
    )


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 16, rounds_per_table: int = 4) -> DataFrame:
    """Trust and distrust of every host: (host, trust, distrust), each adding up to at most 1.

    ``seeds`` has host and verdict (allow or block), ``links`` has source, target and links. Hosts
    that nothing reaches are left out. The ranks are written every few rounds, which keeps plans short.
    """
    forward = links.select(F.lit("allow").alias("verdict"), F.col("source").alias("from"), F.col("target").alias("to"), "links")
    backward = links.select(F.lit("block").alias("verdict"), F.col("target").alias("from"), F.col("source").alias("to"), "links")
    edges = forward.unionByName(backward)
    totals = edges.groupBy("verdict", "from").agg(F.sum("links").alias("out"))
    edges = stored(edges.join(totals, ["verdict", "from"]).select("verdict", "from", "to", (F.col("links") / F.col("out")).alias("share")), "host-edges")
    counts = seeds.groupBy("verdict").agg(F.count(F.lit(1)).alias("n"))
    start = stored(seeds.join(counts, "verdict").select("verdict", "host", (1 / F.col("n")).alias("rank")), "host-seeds")
    ranks = start
    for done in range(1, rounds + 1):
        passed = ranks.withColumnRenamed("host", "from").join(edges, ["verdict", "from"]).select("verdict", F.col("to").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
        ranks = passed.unionByName(start.withColumn("rank", F.col("rank") * (1 - damping))).groupBy("verdict", "host").agg(F.sum("rank").alias("rank"))
        if done % rounds_per_table == 0:
            ranks = stored(ranks, "host-ranks")
    return ranks.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("verdict") == "allow", F.col("rank"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("verdict") == "block", F.col("rank"))), F.lit(0.0)).alias("distrust"),
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = URL_RULES, block_ratio: float = 2.0) -> DataFrame:
    """A verdict for every page's url: the longest fitting rule's, else its host's.

    ``pages`` needs page_id, url and html. A host is a trusted seed if the rules allow more of its
    pages than they block, a blocked seed if they block more; pages without a rule don't count. It is blocked where its distrust is more than ``block_ratio`` times its trust.
    Returns page_id, host, path, rule, verdict, trust and distrust, a row per input row. Urls that are
    null or without ``://`` have an empty host and path and are allowed; null html has no links.
    """
    fit = matching_rule(rules)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    verdicts = judged.groupBy("host").agg(
        *[F.count(F.when(fit["verdict"] == verdict, 1)).alias(verdict) for verdict in ("allow", "block")]
    )
    seeds = verdicts.where("host <> '' and allow <> block").select(
        "host", F.when(F.col("allow") > F.col("block"), "allow").otherwise("block").alias("verdict")
    )
    hosts = propagate(seeds, stored(host_links(judged), "host-links")).withColumnRenamed("host", "ranked_host")
    trust, distrust = (F.coalesce(name, F.lit(0.0)) for name in ("trust", "distrust"))
    by_host = F.when(distrust > block_ratio * trust, "block").otherwise("allow")
    return (
        judged.drop("html")
        .join(hosts, F.col("host") == F.col("ranked_host"), "left")
        .select(
            "page_id", "host", "path", fit["rule"].alias("rule"), F.coalesce(fit["verdict"], by_host).alias("verdict"),
            trust.alias("trust"), distrust.alias("distrust"),
        )
    )
