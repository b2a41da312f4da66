"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that occurs in a link.

    ``links`` has two columns of one orderable type. Links from a node to
    itself and links with a null end say nothing and are ignored; repeated
    links count once. Returns (node, component); without links, no rows.

    Alternates two steps until nothing changes: every node first hands its
    larger, then its smaller neighbours to the smallest node it knows. Each
    step is a few joins on the node, so the number of rounds grows with the
    logarithm of the longest chain, and each round is written out, so a lost
    executor never sends the job back to the start.
    """
    a, b = links.columns
    pairs = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    pairs, before = materialize(pairs, "links"), None
    while (now := _fingerprint(pairs)) != before:
        pairs, before = materialize(_towards_smallest(pairs), "links"), now
    members = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return members.union(roots)


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("peer")).union(
        pairs.select(F.col("low").alias("node"), F.col("high").alias("peer"))
    )
    smallest = both.groupBy("node").agg(F.min("peer").alias("peer_low"))
    handed_up = (
        both.join(smallest, "node")
        .where(F.col("peer") > F.col("node"))
        .select(F.col("peer").alias("high"), F.least("node", "peer_low").alias("low"))
        .distinct()
    )
    lowest = handed_up.groupBy("high").agg(F.min("low").alias("lowest"))
    handed_down = (
        handed_up.join(lowest, "high")
        .where(F.col("low") != F.col("lowest"))
        .select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    )
    return handed_down.union(lowest).distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.hash("high", "low"))).first())
