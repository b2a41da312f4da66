"""A Merkle manifest of a dataset: prove that single rows are unchanged.

Every row becomes a leaf, the SHA-256 of its columns. Each group of rows has a
tree over its leaves, and one more tree joins the groups' roots. Whoever holds
the final root can check any row with the few digests beside its path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.session import materialize

FANOUT = 16
DIGEST = 64  # characters of a SHA-256 in hexadecimal
# The tree above those of the groups, which are numbered from 0.
TOP = -1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# One row of {runs} holds the leaves below one node. They share all of the way up, and so all digests
# beside it, except those within their own run (first). In a run's first step each leaf has its own slot.
CLIMB = f"""
WITH RECURSIVE climb (up, slot, leaves, first, beside, subroot) AS (
  SELECT up, CAST(NULL AS INT), leaves, CAST(NULL AS STRING), '', CAST(NULL AS STRING) FROM {{runs}}
  UNION ALL
  SELECT
    n.up,
    n.slot,
    transform(c.leaves, x -> struct(x.id, x.slot, sha2(concat(
      left(n.children, {DIGEST} * coalesce(c.slot, x.slot)),
      x.folded,
      substring(n.children, {DIGEST} * coalesce(c.slot, x.slot) + {DIGEST + 1})), 256) AS folded)),
    coalesce(c.first, n.children),
    IF(c.slot IS NULL, '', concat(
      c.beside, left(n.children, {DIGEST} * c.slot), substring(n.children, {DIGEST} * c.slot + {DIGEST + 1}))),
    coalesce(c.subroot, IF(n.node.tree = {TOP}, substring(n.children, {DIGEST} * c.slot + 1, {DIGEST}), NULL))
  FROM climb c JOIN {{nodes}} n ON c.up = n.node
)
SELECT leaves, first, beside, subroot FROM climb WHERE up IS NULL
"""


@dataclass(frozen=True)
class Manifest:
    """The written levels of all trees, and the root (null for an empty dataset).

    ``nodes`` has one row per inner node: ``node`` (tree, level, place),
    ``children`` (their digests, joined), ``hash``, ``up`` (the parent's node)
    and ``slot`` (the place among the parent's children). ``runs`` has the
    leaves, those with the same parent in one row.
    """

    runs: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def digest(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as ``length:value`` in UTF-8, a null as ``-``."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def build_manifest(
    docs: DataFrame,
    columns: list[str],
    claimed: dict[str, Column] | None = None,
    id_column: str = "doc_id",
    group_column: str = "source",
) -> Manifest:
    """Hash every row's ``columns`` and build the trees, level by level.

    Within its group a row's place follows from ``id_column``, nulls first;
    rows that share an id are ordered by their digests, so the root does not
    depend on how the table is stored. The groups follow in the order of
    their values, null first. Each 16 nodes get a parent, until one is left.

    ``claimed`` replaces columns by what someone says they hold; ``prove``
    then checks the claims instead of the rows.
    """
    said = [(claimed or {}).get(c, F.col(c)) for c in columns]
    hashed = docs.select(
        F.col(id_column).alias("id"),
        F.col(group_column).alias("grp"),
        digest([F.col(c) for c in columns]).alias("hash"),
        digest(said).alias("folded"),
    )
    rows = _numbered(materialize(hashed, "leaves"), ["grp", "id", "hash", "folded"])
    groups = _numbered(
        rows.groupBy("grp").agg(F.min("place").alias("begin"), F.count("*").alias("n")), ["grp"]
    ).withColumnsRenamed({"place": "tree", "grp": "group"})
    trees, largest = groups.agg(F.count("*"), F.max("n")).first()

    node = F.struct("tree", F.lit(0).alias("level"), (F.col("place") - F.col("begin")).alias("place"))
    leaves = rows.join(groups, F.col("grp").eqNullSafe(F.col("group"))).select(
        "id", "hash", "folded", "n", node.alias("node")
    )
    runs = materialize(
        _linked(leaves, trees)
        .groupBy("up")
        .agg(
            F.array_sort(F.collect_list(F.struct("slot", "hash", "id", "folded"))).alias("leaves"),
            F.max("n").alias("n"),
        ),
        "runs",
    )
    lone = runs.where(F.col("up.tree") == TOP).select("up", F.explode("leaves").alias("leaf"))
    joined = F.array_join(F.transform("leaves", lambda leaf: leaf["hash"]), "")
    level = runs.where(F.col("up.tree") != TOP).select(F.col("up").alias("node"), joined.alias("children"), "n")
    levels = _levels(level, largest, trees)
    subroots = lone.select("up", "leaf.slot", "leaf.hash")
    for level in levels:
        subroots = subroots.union(level.where(F.col("up.tree") == TOP).select("up", "slot", "hash"))
    if trees > 1:
        levels += _levels(_parents(subroots.withColumn("n", F.lit(trees))), trees, trees)
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    # A single row is the root itself.
    single = runs.where("up IS NULL").select(F.col("leaves")[0]["hash"])
    found = nodes.where("up IS NULL").select("hash").union(single).first()
    return Manifest(runs, nodes, trees, found[0] if found else None)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in the order of some columns, from 0.

    Rows are dealt out by ranges of that order and written. Only one count
    per range reaches the driver.
    """
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = materialize(dealt.select("*", F.spark_partition_id().alias("range"), within.alias("at")), "numbered")
    begins, start = [], 0
    for number, count in written.groupBy("range").count().orderBy("range").collect():
        begins.append((number, start))
        start += count
    begins = rows.sparkSession.createDataFrame(begins, "range int, start bigint")
    placed = written.join(F.broadcast(begins), "range")
    return placed.select(*rows.columns, (F.col("at") + F.col("start")).alias("place"))


def _linked(nodes: DataFrame, trees: int) -> DataFrame:
    """Add each node's parent (``up``) and its ``slot`` there; the root has none.

    ``n`` is the number of leaves of the node's tree.
    """
    tree, level, place = (F.col(f"node.{part}") for part in ("tree", "level", "place"))
    alone = F.col("n") <= F.pow(F.lit(float(FANOUT)), level)
    up = lambda tree, level, place: F.struct(
        tree.cast("long").alias("tree"), level.cast("int").alias("level"), F.floor(place / FANOUT).alias("place")
    )
    parent = F.when(~alone, up(tree, level + 1, place))
    if trees > 1:
        parent = parent.when(tree != TOP, up(F.lit(TOP), F.lit(1), tree))
    slot = F.when(alone, tree).otherwise(place) % FANOUT
    return nodes.withColumns({"up": parent, "slot": slot.cast("int")})


def _parents(children: DataFrame) -> DataFrame:
    """The parents of nodes, at most 16 of which have the same one."""
    digests = F.array_sort(F.collect_list(F.struct("slot", "hash")))
    joined = F.array_join(F.transform(digests, lambda child: child["hash"]), "")
    return children.groupBy(F.col("up").alias("node")).agg(joined.alias("children"), F.max("n").alias("n"))


def _levels(lowest: DataFrame, leaves: int | None, trees: int) -> list[DataFrame]:
    """All levels of trees, from their lowest inner nodes up, each one written."""
    levels, width = [], leaves or 0
    while width > 1 or not levels:
        level = _linked(lowest.withColumn("hash", F.sha2("children", 256)), trees)
        levels.append(materialize(level, "nodes"))
        lowest = _parents(levels[-1].where(F.col("up.tree") == F.col("node.tree")))
        width = -(-width // FANOUT)
    return levels


def prove(manifest: Manifest) -> DataFrame:
    """Climb from every leaf to the root, and check what is claimed of it.

    Returns one row per leaf: ``id``, ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof_sha256`` (of all digests beside its way, from the left
    and from below), ``folded_root`` (what the claimed row leads to) and
    ``verified`` (whether that is the root). An empty dataset gives no rows.

    One recursive query climbs all trees at once, a level in each step, for
    as many rows as there are: its own row limit is lifted meanwhile.
    """
    spark = manifest.runs.sparkSession
    climbing = F.transform("leaves", lambda x: F.struct(*[x[c].alias(c) for c in ("id", "slot", "folded")]))
    runs = manifest.runs.select("up", climbing.alias("leaves"))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = materialize(spark.sql(CLIMB, runs=runs, nodes=manifest.nodes), "climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    root = F.lit(manifest.root).cast("string")
    # Of a single row there is no first node, and nothing beside the way.
    before = F.expr(f"coalesce(left(first, {DIGEST} * x.slot), '')")
    after = F.expr(f"coalesce(substring(first, {DIGEST} * x.slot + {DIGEST + 1}), '')")
    leaf = F.coalesce(F.expr(f"substring(first, {DIGEST} * x.slot + 1, {DIGEST})"), root)
    # A leaf that is alone in its group is that group's root.
    subroot = root if manifest.trees == 1 else F.coalesce("subroot", leaf)
    return climbed.select(F.explode("leaves").alias("x"), "first", "beside", "subroot").select(
        "x.id",
        leaf.alias("leaf"),
        subroot.alias("subroot"),
        root.alias("root"),
        F.sha2(F.concat(before, after, "beside"), 256).alias("proof_sha256"),
        F.col("x.folded").alias("folded_root"),
        (F.col("x.folded") == root).alias("verified"),
    )
