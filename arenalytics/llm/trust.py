"""Allow or block page addresses by rules, and beyond them by trust that spreads over links between hosts.

Trust flows from hosts with allowed pages to the hosts they link to. Distrust
flows the other way, from hosts with blocked pages to those that link to them.
Both are personalised PageRanks, computed together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import documents
from arenalytics.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The walk ends when all ranks together change by less than this, the chance to go on at each step, and the steps between two checkpoints.
TOLERANCE, DAMPING, KEPT = 1e-3, 0.85, 4


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the start of a path on them."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("example.org", "/en/1", False),
    Rule("com", "/fr/", True), Rule("com", "/de/", False),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The name of the longest rule that fits, and whether it allows; both null if none does. For lists of up to hundreds of rules."""
    name, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, allow = F.when(fits, F.lit(rule.name)).otherwise(name), F.when(fits, F.lit(rule.allow)).otherwise(allow)
    return name, allow


def host_edges(pages: DataFrame, hosts: DataFrame, html: str) -> DataFrame:
    """Weighted edges ``source``, ``target`` between hosts.

    A link in a page to another host counts one. A subdomain and its parent, if
    both have pages, vouch for each other as one link each way would; a domain
    of one label, such as ``org``, is nobody's parent.
    """
    links = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    linked = (pages.select("host", F.explode(links).alias("url")).select("host", host_of(F.concat(F.lit("x:"), F.regexp_replace("url", "^[a-zA-Z]+:", ""))).alias("to"))
              .where((F.col("host") != "") & (F.col("to") != "") & (F.col("host") != F.col("to"))).groupBy("host", "to").agg(F.count("*").alias("n")))
    parents = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.?", "").alias("to")).where(F.col("to").contains(".")).join(
        hosts.select(F.col("host").alias("to")), "to")
    both = parents.select("host", "to").union(parents.select("to", "host")).withColumn("n", F.lit(1).cast("long"))
    return linked.union(both).groupBy(F.col("host").alias("source"), F.col("to").alias("target")).agg(F.sum("n").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, *, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Walk from ``seeds`` (``kind``, ``host``, ``weight``) over ``edges`` (``kind``, ``source``, ``target``, ``n``).

    Returns ``kind``, ``host`` and ``rank``. The walk goes on until it reaches no
    new host and the ranks change by less than ``tolerance``. What a host without edges would pass
    on is left out, which changes all ranks of a kind by one factor.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    shares = edges.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (damping * F.col("n") / F.col("total")).alias("share")).checkpoint()
    start = seeds.select("kind", "host", ((1 - damping) * F.col("weight")).alias("rank"))
    start = ranks = start.checkpoint()
    while True:
        before = ranks.withColumnRenamed("rank", "old")
        for _ in range(KEPT):
            passed = ranks.join(shares, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
            ranks = start.union(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        new, change = ranks.join(before, ["kind", "host"], "left").agg(
            F.count_if(F.col("old").isNull()), F.sum(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0))))).first()
        if not new and (change or 0) < tolerance:
            return ranks


def judge(pages: DataFrame, rules: Sequence[Rule], *, key: str = "page_id", url: str = "url", html: str = "html",
          ratio: float = 1.0) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the ``trust`` and ``distrust`` of the host.

    A page that a rule fits gets the rule's verdict. Another is blocked if the
    distrust of its host exceeds ``ratio`` times its trust; hosts that neither
    reaches are allowed. An address that is null or has no ``://`` has an empty
    host and path, which no link reaches. Repeated rows stay.
    """
    checkpoint_root(pages.sparkSession)
    parsed = pages.select(F.col(key).alias("page_id"), F.col(html).alias("html"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    name, allow = rule_for(F.col("host"), F.col("path"), rules)
    ruled = parsed.select("page_id", "host", "path", name.alias("rule"), allow.alias("allow"))
    hosts = ruled.where("host <> ''").groupBy("host").agg(F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked")).checkpoint()
    edges = host_edges(parsed, hosts, "html").checkpoint()
    both = edges.select(F.lit("trust").alias("kind"), "source", "target", "n").union(
        edges.select(F.lit("distrust"), F.col("target"), F.col("source"), F.col("n")))
    allowed, blocked = hosts.agg(F.sum("allowed"), F.sum("blocked")).first()
    ruled_pages = F.lit(float((allowed or 0) + (blocked or 0)))
    seeds = hosts.where("allowed > 0").select(F.lit("trust").alias("kind"), "host", (F.col("allowed") / ruled_pages).alias("weight")).union(
        hosts.where("blocked > 0").select(F.lit("distrust"), "host", F.col("blocked") / ruled_pages))
    scores = spread(both, seeds).groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")))
    joined = ruled.join(scores, "host", "left").withColumns({k: F.coalesce(k, F.lit(0.0)) for k in ("trust", "distrust")})
    verdict = F.coalesce(F.col("allow"), F.col("distrust") <= ratio * F.col("trust"))
    return joined.select("page_id", "host", "path", "rule", F.when(verdict, "allow").otherwise("block").alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Allow or block every page of the table ``pages``."""
    return judge(documents.read(spark, data_dir, "pages"), rules)
