"""URL filter by rules and, where no rule decides, by trust carried over the link graph.

Hosts are nodes. An edge runs from a host to each host that its pages link to, and both ways
between a subdomain and the domain above it when both have pages. Trust starts at hosts whose
pages the rules allow and follows the edges; distrust starts at hosts whose pages the rules block
and follows them backwards, as a page that links to bad hosts is suspect. Both are personalised
PageRanks, each taken as a share of the rank that would arrive if all hosts were wholly trusted or
distrusted. So a host is judged by the part of its links that is good or bad, not by their number,
nor by how many other hosts share a link's rank.
All of it is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.context import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""
DAMPING = 0.5
TOLERANCE = 1e-3
BLOCK_ABOVE = 0.5


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a URL column; both empty without ``://`` or for null."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``verdict``, ``rule``, ``rule_host`` and ``rule_path`` of rules such as ``net/es/``."""
    rows = [
        F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"),
                 F.lit(rule.partition("/")[0]).alias("rule_host"),
                 F.lit("/" + rule.partition("/")[2]).alias("rule_path"))
        for verdict, rule in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and ``rules``: all rules for the host or a domain above it."""
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    return (
        hosts.select("host", F.explode(above).alias("rule_host"))
        .join(rules, "rule_host")
        .groupBy("host")
        .agg(F.collect_set(F.struct(F.length("rule").alias("length"), "rule", "rule_path",
                                    "verdict")).alias("rules"))
    )


def host_edges(pages: DataFrame, hosts: DataFrame, html: str) -> DataFrame:
    """``src``, ``dst`` and ``share``: how much of what a host passes on goes to each other host."""
    linked = pages.select(
        F.col("host").alias("src"),
        F.explode(F.array_distinct(F.regexp_extract_all(html, F.lit(LINK), F.lit(1)))).alias("dst"),
    ).select("src", F.translate("dst", UPPER, LOWER).alias("dst"))
    upper = hosts.select(
        F.col("host").alias("src"), F.regexp_replace("host", r"^[^.]*\.?", "").alias("dst")
    ).join(hosts.select(F.col("host").alias("dst")), "dst", "left_semi")
    both = upper.select("src", "dst").union(upper.select("dst", "src"))
    edges = linked.union(both).filter((F.col("src") != F.col("dst")) & (F.col("src") != ""))
    return edges.groupBy("src", "dst").agg(F.count("*").alias("links"))


def propagate(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, each between 0 and 1; null where nothing arrives.

    ``seeds`` has ``host``, ``kind``, ``seed`` and ``ruled``, 1 if a rule fits some page of the host,
    else 0; ``edges`` has ``src``, ``dst`` and ``links``. A host without rules is judged by what
    arrives alone, but counts as neutral where it passes rank on, as linked hosts without pages do.
    A round shrinks what is still to come by ``DAMPING``, which fixes the number of rounds for
    ``TOLERANCE``. A host without edges keeps its own seed."""
    forward = edges.select(F.lit("trust").alias("kind"), "src", "dst", "links")
    backward = edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"),
                            F.col("src").alias("dst"), "links")
    ways = forward.union(backward)
    leaving = ways.groupBy("kind", "src").agg(F.sum("links").alias("all_links"))
    ways = checkpointed(
        ways.join(leaving, ["kind", "src"]).select(
            "kind", "src", "dst", (DAMPING * F.col("links") / F.col("all_links")).alias("share"))
    )
    senders = ways.select("kind", F.col("src").alias("host"), F.lit(0.0).alias("seed"),
                          F.lit(0.0).alias("ruled"))
    seeds = checkpointed(
        seeds.select("kind", "host", "seed", "ruled").union(senders)
        .groupBy("kind", "host").agg(F.max("seed").alias("rank"), F.max("ruled").alias("ruled"))
        .select("kind", "host", "rank", F.lit(1.0).alias("most"), (1 - F.col("ruled")).alias("own"))
    )
    ranks = seeds
    if not ways.isEmpty():
        rounds = math.ceil(math.log(TOLERANCE) / math.log(DAMPING))
        for number in range(1, rounds + 1):
            passed = ranks.withColumnRenamed("host", "src").join(ways, ["kind", "src"]).select(
                "kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share")).alias("rank"),
                (F.col("most") * F.col("share")).alias("most"), F.lit(0.0).alias("own"),
            )
            ranks = seeds.union(passed).groupBy("kind", "host").agg(
                F.sum("rank").alias("rank"), F.sum("most").alias("most"), F.sum("own").alias("own")
            )
            if number % 5 == 0:
                ranks = checkpointed(ranks)
    arrives = F.col("most") - F.col("own")
    of_kind = lambda kind: F.max(
        F.when((F.col("kind") == kind) & (arrives > 1e-12), F.col("rank") / arrives)
    )
    return ranks.groupBy("host").agg(
        of_kind("trust").alias("trust"), of_kind("distrust").alias("distrust")
    )


def judge(
    pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", html: str = "html"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page and drop its ``html``.

    A rule (verdict, ``host/path``) fits its host and all subdomains if the page's path starts
    with the rule's; the longest decides. Pages without a rule are blocked if their host's
    distrust is over ``BLOCK_ABOVE`` and over its trust. A page without a host is allowed."""
    host, path = host_and_path(url)
    parsed = pages.withColumn("host", host).withColumn("path", path)
    hosts = parsed.select("host").distinct()
    known = rules_of_hosts(hosts, rule_table(pages.sparkSession, rules))
    fitting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    named = (
        parsed.drop(html).join(known, "host", "left")
        .withColumn("_best", F.array_max(fitting)).drop("rules")
    )
    ruled = lambda verdict: F.avg(
        F.when(F.col("_best.verdict") == verdict, 1.0).otherwise(0.0)
    )
    of_host = named.filter("host != ''").groupBy("host").agg(
        ruled("allow").alias("trust"), ruled("block").alias("distrust"),
        F.max(F.col("_best").isNotNull().cast("double")).alias("ruled"),
    )
    seeds = of_host.select(
        "host", F.expr("stack(2, 'trust', trust, 'distrust', distrust)").alias("kind", "seed"), "ruled"
    )
    edges = host_edges(parsed, hosts, html)
    trust = propagate(seeds, edges)
    bad = trust.filter(
        (F.col("distrust") > BLOCK_ABOVE)
        & (F.col("distrust") > F.coalesce("trust", F.lit(0.0)))
    ).select("host", F.lit("block").alias("_judged"))
    return named.join(bad, "host", "left").withColumn("rule", F.col("_best.rule")).withColumn(
        "verdict", F.coalesce("_best.verdict", "_judged", F.lit("allow"))
    ).drop("_best", "_judged")
