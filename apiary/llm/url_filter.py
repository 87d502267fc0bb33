"""Judges pages by rules for hosts and paths, and by the links between hosts elsewhere.

Rules come first.  For pages without a rule, trust spreads from the hosts with allowed pages
along links, and distrust from the hosts with blocked pages against them: a host that links
to bad hosts is suspect, a host that good ones link to is not.  Both are personalised
PageRanks over the links between hosts, counted in the pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary.llm.common import saved

FOLLOW = 0.85
#: Ranks have settled when a pass reaches no new host and moves no more than this in total.
SETTLED = 1e-4
#: A host is blocked if this share of what reached it is distrust.
MAX_DISTRUST = 0.8

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; else ''."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; '' without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as (rule, verdict); null if none does."""
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered],
                      F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (``source``, ``target``) with their number; ``pages`` has ``host`` and ``html``."""
    links = F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))
    target = host(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return pages.select("host", links.alias("link")).select(F.col("host").alias("source"), target.alias("target")).where(
        "source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank for several kinds at once.

    ``links`` has ``kind``, ``source``, ``target`` and ``n``; ``seeds`` has ``kind``, ``host``
    and ``share``, which sums to one for each kind.  Returns ``kind``, ``host``, ``rank``.
    What reaches a host without links goes back to the seeds.  Passes go on until the ranks
    have settled.
    """
    total = links.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    links = saved(links.join(total, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (FOLLOW * F.col("n") / F.col("total")).alias("share")), "host-links")
    ranks, settled = seeds.select("kind", "host", F.col("share").alias("rank")), False
    while not settled:
        passed = ranks.join(links, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
        moved = passed.groupBy("kind").agg(F.sum("rank").alias("moved"))
        back = seeds.join(moved, "kind", "left").select("kind", "host", (F.col("share") * (1 - F.coalesce("moved", F.lit(0.0)))).alias("rank"))
        after = passed.union(back).withColumn("before", F.lit(None).cast("double")).union(ranks.select("kind", "host", F.lit(0.0), "rank"))
        after = saved(after.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.max("before").alias("before")), "host-ranks")
        new, change = after.agg(F.count_if(F.col("before").isNull()), F.sum(F.abs(F.col("rank") - F.col("before")))).first()
        ranks, settled = after.drop("before"), not new and (change or 0) <= SETTLED
    return ranks


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (``allow`` or ``block``).

    ``pages`` needs ``url`` and ``html``; other columns pass through, those with names of
    added ones are replaced.  A null url, or one without ``://``, has an empty host and path.
    Pages without a rule follow their host: it is blocked if mostly distrust reached it, and
    allowed if nothing did.  Repeated rows are judged alike.  An empty table gives an empty
    result.
    """
    judged = pages.drop("host", "path", "rule", "verdict", "distrust").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))}).withColumn(
        "_rule", longest_rule(rules))
    known = saved(judged.where("host != '' and _rule is not null").groupBy("host", F.col("_rule.verdict").alias("verdict")).agg(F.count("*").alias("n")), "judged-hosts")
    kind = F.when(F.col("verdict") == "block", "distrust").otherwise("trust")
    seeds = known.select(kind.alias("kind"), "host")
    seeds = saved(seeds.join(seeds.groupBy("kind").agg((1 / F.count("*")).alias("share")), "kind"), "host-seeds")
    links = saved(host_links(judged), "page-links")
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "n").union(links.select(F.lit("distrust"), "target", "source", "n"))
    suspect = spread(both, seeds).groupBy("host").agg(
        F.try_divide(F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0)), F.sum("rank")).alias("distrust")).where(F.col("distrust") > MAX_DISTRUST)
    suspect = saved(suspect, "suspect-hosts").withColumnRenamed("host", "_host")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("distrust").isNotNull(), "block").otherwise("allow"))
    return judged.join(suspect, F.col("host") == F.col("_host"), "left").withColumns(
        {"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_rule", "_host", "distrust")
