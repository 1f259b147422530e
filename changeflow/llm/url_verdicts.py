"""Allow or block pages by rules on their urls and, where no rule fits, by the links between hosts.

A rule is a host and the start of a path, such as ``example.com/en/``.  It fits
that host and all its subdomains, and the longest rule that fits decides.

The pages that rules decide are the seeds of two flows over the links between
hosts.  Trust starts at hosts with allowed pages and follows the links, as
whoever is trusted links with care.  Distrust starts at hosts with blocked pages
and runs against the links, as whoever links to blocked hosts is suspect.  This
is personalised PageRank, summed up flow by flow.  Pages without a rule are
blocked if their host has gathered more distrust than trust.  Both are measured
in pages.

Every row gets a verdict.  A url that is null or has no ``://`` has an empty host
and path.  Hosts that neither flow reaches are allowed.  Repeated pages count
each time, and null or empty html has no links.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.common import broadcast_if_small, fresh
from changeflow.session import read_table

ALLOW, BLOCK = "allow", "block"
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKED_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
TOLERANCE = 0.01
HOST_BYTES = 80


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A to Z in lower case; empty if there is none."""
    return _lower(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Links from the hosts of pages to other hosts: src, dst, links."""
    to = F.explode(F.regexp_extract_all(F.col(html_column), F.lit(LINKED_HOST), F.lit(1)))
    links = pages.select(url_host(F.col(url_column)).alias("src"), to.alias("dst")).withColumn("dst", _lower(F.col("dst")))
    return links.where("src <> '' and src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of each host that either reaches: host, trust, distrust.

    ``seeds`` holds host, trust and distrust, once per host; ``links`` holds src,
    dst and links.  A host passes on the share ``damping`` of what reaches it, in
    proportion to its links.  It ends when less than the share ``tolerance`` of
    the seeds is still on its way.
    """
    links = links.checkpoint()
    along = links.select(F.lit(True).alias("good"), F.col("src").alias("host"), F.col("dst").alias("to"), "links")
    against = links.select(F.lit(False).alias("good"), F.col("dst").alias("host"), F.col("src").alias("to"), "links")
    edges = along.unionByName(against)
    degrees = edges.groupBy("good", "host").agg(F.sum("links").alias("degree"))
    flow = seeds.select("host", F.explode(F.map_from_arrays(F.array(F.lit(True), F.lit(False)), F.array("trust", "distrust"))).alias("good", "amount"))
    flow = flow.where("amount > 0").select("good", "host", F.col("amount").cast("double").alias("amount")).checkpoint()
    flows, total = [flow], flow.agg(F.sum("amount")).first()[0] or 0.0
    moving = total
    while moving > tolerance * total:
        share = flow.join(degrees, ["good", "host"]).withColumn("share", damping * F.col("amount") / F.col("degree")).drop("amount", "degree")
        moved = share.join(edges, ["good", "host"]).groupBy("good", "to").agg(F.sum(F.col("share") * F.col("links")).alias("amount"))
        flow = moved.select("good", F.col("to").alias("host"), "amount").checkpoint()
        flows.append(flow)
        moving = flow.agg(F.sum("amount")).first()[0] or 0.0
    gathered = reduce(DataFrame.unionByName, flows).groupBy("host")
    return gathered.agg(*(F.coalesce(F.sum(F.when(F.col("good") == good, F.col("amount"))), F.lit(0.0)).alias(name) for good, name in ((True, "trust"), (False, "distrust"))))


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``pages`` without its html, with the columns host, path, rule and verdict.

    Columns of ``pages`` with these names are replaced, in any letter case.
    """
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    verdicts = {kind: [rule for rule, verdict in rules.items() if verdict == kind] for kind in (ALLOW, BLOCK)}
    ruled = pages.select(host.alias("host"), fitting_rule(host, path, rules).alias("rule"))
    counts = [F.count_if(F.col("rule").isin(verdicts[kind])).alias(name) for kind, name in ((ALLOW, "trust"), (BLOCK, "distrust"))]
    seeds = ruled.where("host <> '' and rule is not null").groupBy("host").agg(*counts)
    blocked = spread(seeds, host_links(pages, url_column, html_column)).where("distrust > trust").select("host").checkpoint()
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", html_column.lower())]
    open_host = fresh(pages, "open_host")
    marked = pages.select(*kept, host.alias("host"), path.alias("path"), fitting_rule(host, path, rules).alias("rule"))
    marked = marked.withColumn(open_host, F.when(F.col("rule").isNull(), F.col("host")))
    suspect = fresh(pages, "suspect_host")
    joined = marked.join(broadcast_if_small(blocked.withColumnRenamed("host", suspect), HOST_BYTES), F.col(open_host) == F.col(suspect), "left")
    verdict = F.when(F.col("rule").isin(verdicts[BLOCK]) | F.col(suspect).isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return joined.select(*kept, "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page, by the rules of this module and the links between hosts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict")
