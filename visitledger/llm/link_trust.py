"""Judge page urls by rules and, beyond them, by trust along links."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.session import materialize, materialize_observed

ALLOW, BLOCK = "allow", "block"
ABSOLUTE_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    tolerance: float = 1e-6,
    damping: float = 0.85,
    max_distrust: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Allow or block every page.

    ``rules`` is a short list of (site, verdict); a site is a host, which
    stands for its subdomains too, and the start of a path. The longest rule
    that fits decides. Returns one row per page: the id, ``host``, ``path``,
    ``rule`` (null if none fits), ``verdict``, and its host's ``trust`` and
    ``distrust``.

    Other pages are judged by their host. Pages allowed by a rule are seeds
    of trust, which flows along links to other hosts and from a host to the
    domain above it; blocked pages are seeds of distrust, which flows against
    the links, to those who link to blocked hosts. Both are personalised
    PageRanks over the host graph, repeated until what is still on its way is at
    most ``tolerance`` of the whole. A host is blocked if distrust makes up more
    than ``max_distrust`` of the two.

    A null url, or one without ``://``, has an empty host and path and is
    allowed; a null html has no links. Repeated rows each get a row; an empty
    table gives no rows; other columns are ignored.
    """
    url = F.coalesce(url_column, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    judged = pages.select(
        F.col(id_column).alias("id"),
        _lower(F.regexp_extract(url, parts, 1)).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
        F.regexp_extract_all(F.coalesce(html_column, F.lit("")), F.lit(ABSOLUTE_LINK), F.lit(1)).alias("targets"),
    )
    judged = materialize(judged.withColumn("judged", _longest_rule(rules)).select("*", "judged.*").drop("judged"), "urls")
    scores = _host_scores(judged, tolerance, damping)
    distrusted = F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))
    return (
        judged.join(scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            "rule",
            F.coalesce("verdict", F.when(distrusted, BLOCK).otherwise(ALLOW)).alias("verdict"),
            "trust",
            "distrust",
        )
    )


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_rule(rules: list[tuple[str, str]]) -> Column:
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _host_scores(judged: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """Trust and distrust of each host; each sums to 1 over all hosts, if it has seeds.

    The score of a host without further links returns to the seeds. That only
    scales all scores alike, so they are brought to a sum of 1 at the end.
    """
    hosts = judged.where("host != ''")
    outward = hosts.select(F.col("host").alias("source"), F.explode("targets").alias("target"))
    outward = outward.select("source", _lower(F.col("target")).alias("target"))
    upward = hosts.select("host").distinct().select(
        F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("target")
    )
    links = outward.union(upward).where("target != '' and source != target")
    links = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    flows = links.select(F.lit(ALLOW).alias("kind"), "source", "target", "n").union(
        links.select(F.lit(BLOCK), F.col("target"), F.col("source"), "n")
    )
    leaving = flows.groupBy("kind", "source").agg(F.sum("n").alias("leaving"))
    flows = materialize(
        flows.join(leaving, ["kind", "source"]).withColumn("share", F.col("n") / F.col("leaving")), "host-links"
    )
    seeds = hosts.where("verdict is not null").groupBy(F.col("verdict").alias("kind"), "host").agg(F.count("*").alias("n"))
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = materialize(
        seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("score")),
        "seeds",
    )
    moving, parts, share = seeds, [seeds], 1.0
    while share > tolerance:
        arriving = moving.withColumnRenamed("host", "source").join(flows, ["kind", "source"])
        arriving = arriving.select("kind", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        moving, found = materialize_observed(
            arriving.groupBy("kind", "host").agg(F.sum("score").alias("score")), "moving-trust", {"sum": F.sum("score")}
        )
        parts.append(moving)
        # What moves now will bring at most this much more, of a total of at least 1.
        share = (found["sum"] or 0.0) / (1 - damping)
    scores = reduce(DataFrame.union, parts).groupBy("kind", "host").agg(F.sum("score").alias("score"))
    scores = materialize(scores, "host-scores")
    totals = scores.groupBy("kind").agg(F.sum("score").alias("total"))
    scores = scores.join(F.broadcast(totals), "kind").withColumn("score", F.col("score") / F.col("total"))
    return scores.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == ALLOW, F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == BLOCK, F.col("score"))).alias("distrust"),
    )
