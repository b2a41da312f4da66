"""Near-duplicate embeddings by a dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.llm.arrays import as_matrix, join_labels, usable_vector
from visitledger.llm.components import connected_components
from visitledger.session import materialize

RADII = (1.0, 0.5, 0.25)
SLACK = 1e-4  # single-precision products differ by less


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tree_vectors: int = 4096,
    max_cells: int = 1024,
) -> DataFrame:
    """Link all vectors whose cosine is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked to
    it directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (it is that smallest id).

    Equal vectors are first folded into one with a count. Up to ``max_cells``
    of the vectors, chosen by hash, form the top level of the tree; every
    vector joins the nearest one. Below, each cell has trees of at most
    ``tree_vectors`` vectors with nested levels of halving radii. Two trees
    meet in a task unless the covering radii of their cells rule out a link.
    The task goes down both trees at once and drops every node pair whose
    distance exceeds the sum of both covering radii and the link distance;
    what is left is compared in double precision. Tasks return link counts and
    one link per vector, never all pairs.

    Vectors that are null, empty or zero, or hold a null or non-finite
    component, link with nothing. Shorter vectors count as padded with zeros.
    Rows without id are left out of links and have no component. Rows that
    share an id but not the vector share their links. An empty table gives no
    rows; other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = F.col("id").isNotNull() & usable_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    distinct = materialize(
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    total, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    cells = min(max_cells, ceil(total / tree_vectors))
    reach = sqrt(max(0.0, 2 - 2 * min_cosine))
    links = _links(distinct, cells, width, reach, min_cosine, tree_vectors)
    links = materialize(links, "vector-links")
    degrees = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = connected_components(links.select("id", "peer")).withColumnRenamed("node", "id")
    found = (
        distinct.join(degrees, "id", "left")
        .join(groups, "id", "left")
        .select(
            "vector",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return rows.join(found, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def _links(
    distinct: DataFrame, cells: int, width: int, reach: float, min_cosine: float, tree_vectors: int
) -> DataFrame:
    spark = distinct.sparkSession
    vector_type = distinct.schema["vector"].dataType.simpleString()
    heads = distinct.orderBy(F.xxhash64("id"), "id").limit(cells).select("vector").toArrow()
    pivots = _unit(as_matrix(heads["vector"], width))

    def assign(batches):
        for batch in batches:
            cosines = _unit(as_matrix(batch.column("vector"), width)) @ pivots.T
            nearest = cosines.argmax(axis=1)
            away = np.sqrt(np.maximum(0, 2 - 2 * cosines[np.arange(len(nearest)), nearest]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(away)],
                names=[*batch.schema.names, "cell", "away"],
            )

    schema = distinct.withColumns({"cell": F.lit(0), "away": F.lit(0.0)}).schema
    placed = materialize(distinct.mapInArrow(assign, schema), "cells")
    # At most max_cells rows, whatever the size of the table.
    sizes = placed.groupBy("cell").agg(F.count("*"), F.max("away")).collect()
    trees = {cell: ceil(count / tree_vectors) for cell, count, _ in sizes}
    first_tree = dict(zip(trees, np.cumsum([0, *trees.values()]).tolist()))
    meets = []
    for a, _, radius in sizes:
        for b, _, other_radius in sizes:
            apart = np.linalg.norm(pivots[a] - pivots[b])
            if apart <= reach + radius + other_radius + SLACK:
                meets.append((a, first_tree[a], trees[a], first_tree[b], trees[b]))
    pairs = spark.createDataFrame(meets, "cell int, own_first int, own_trees int, first int, trees int")
    own = pairs.select("cell", "own_first", "own_trees").distinct()
    planted = (
        placed.join(own, "cell")
        .withColumn("tree", F.col("own_first") + F.pmod(F.xxhash64("id"), "own_trees").cast("int"))
        .select("id", "vector", "copies", "cell", "tree")
        .groupBy("tree")
        .applyInArrow(
            _grow_tree(width), f"id long, vector {vector_type}, copies long, cell int, tree int, path array<int>"
        )
    )
    others = pairs.select(
        "cell", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("trees") - 1)).alias("other")
    )
    return (
        planted.join(others, "cell")
        .withColumns({"low": F.least("tree", "other"), "high": F.greatest("tree", "other")})
        .groupBy("low", "high")
        .applyInArrow(_compare_trees(width, reach, min_cosine), "id long, linked long, peer long")
    )


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _grow_tree(width: int) -> Callable[[pa.Table], pa.Table]:
    """Give every vector its centre (an id's place in id order) at each level.

    A level's centres lie over its radius apart and cover all vectors within
    it; they stay centres on the finer levels below.
    """

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        units = _unit(as_matrix(table["vector"], width)).astype(np.float32)
        cosines = units @ units.T
        centres: list[int] = []
        levels = []
        for radius in RADII:
            near = 1 - radius**2 / 2
            free = np.ones(len(units), dtype=bool)
            for centre in centres:
                free &= cosines[centre] < near
            while free.any():
                centre = int(free.argmax())
                centres.append(centre)
                free &= cosines[centre] < near
                free[centre] = False
            levels.append(np.array(sorted(centres)))
        path = np.empty((len(units), len(RADII)), dtype=np.int32)
        node = np.arange(len(units))
        for level in reversed(range(len(RADII))):  # a node's parent is the centre nearest to it
            nearest = levels[level][cosines[:, levels[level]].argmax(axis=1)]
            node = path[:, level] = nearest[node]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(path.ravel()), len(RADII)).cast(pa.list_(pa.int32()))
        return table.append_column("path", lists)

    return grow


def _compare_trees(width: int, reach: float, min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        trees = np.unique(table["tree"].to_numpy())
        schema = pa.schema({"id": pa.int64(), "linked": pa.int64(), "peer": pa.int64()})
        if len(trees) == 1 and table["low"][0].as_py() != table["high"][0].as_py():
            return schema.empty_table()  # the other tree has no vectors
        sides = []
        for tree in trees:
            side = table.filter(pa.compute.equal(table["tree"], int(tree))).sort_by("id")
            path = np.stack(side["path"].to_numpy())
            sides.append((side["id"].to_numpy(), side["copies"].to_numpy(), _unit(as_matrix(side["vector"], width)), path))
        (ids, copies, left, left_path), (other_ids, other_copies, right, right_path) = sides[0], sides[-1]
        rows, cols = _descend(left, left_path, right, right_path, reach)
        linked = left[rows] @ right[cols].T >= min_cosine
        if len(sides) == 1:
            linked[rows[:, None] == cols[None, :]] = False
        everyone = np.concatenate([ids, other_ids]) if len(sides) == 2 else ids
        shift = len(ids) if len(sides) == 2 else 0
        degree = np.zeros(len(everyone), dtype=np.int64)
        degree[rows] += linked @ other_copies[cols]
        if len(sides) == 2:
            degree[shift + cols] += copies[rows] @ linked
        groups = np.arange(len(everyone))
        for start in range(0, len(rows), 256):  # bounds the pairs held at once
            a, b = np.nonzero(linked[start : start + 256])
            groups = join_labels(groups, rows[start + a], shift + cols[b])
        some = np.flatnonzero(degree)
        return pa.table([everyone[some], degree[some], everyone[groups[some]]], schema=schema)

    return compare


def _descend(
    left: np.ndarray, left_path: np.ndarray, right: np.ndarray, right_path: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Vectors on either side that are left in some node pair at the bottom."""
    a, b = left.astype(np.float32), right.astype(np.float32)
    open_pairs, up_a, up_b = np.ones((1, 1), dtype=bool), np.zeros(len(a), dtype=int), np.zeros(len(b), dtype=int)
    rows, cols = np.arange(len(a)), np.arange(len(b))
    for level in range(len(RADII) + 1):
        bottom = level == len(RADII)
        nodes_a, node_a = np.unique(rows if bottom else left_path[rows, level], return_inverse=True)
        nodes_b, node_b = np.unique(cols if bottom else right_path[cols, level], return_inverse=True)
        radius_a, radius_b = _radii(a, rows, nodes_a, node_a), _radii(b, cols, nodes_b, node_b)
        parent_a, parent_b = np.zeros(len(nodes_a), dtype=int), np.zeros(len(nodes_b), dtype=int)
        parent_a[node_a], parent_b[node_b] = up_a, up_b
        limit = np.add.outer(radius_a, radius_b + np.float32(reach + SLACK))
        np.square(limit, out=limit)
        limit *= -0.5
        limit += 1 - SLACK  # the cosine at that distance
        near = a[nodes_a] @ b[nodes_b].T >= limit
        near &= open_pairs[parent_a][:, parent_b]
        keep_a, keep_b = near.any(axis=1)[node_a], near.any(axis=0)[node_b]
        rows, cols, up_a, up_b, open_pairs = rows[keep_a], cols[keep_b], node_a[keep_a], node_b[keep_b], near
    return rows, cols


def _radii(units: np.ndarray, members: np.ndarray, nodes: np.ndarray, node_of: np.ndarray) -> np.ndarray:
    """Distance from each node's centre to the farthest of its members."""
    cosines = np.einsum("ij,ij->i", units[members], units[nodes[node_of]])
    radius = np.zeros(len(nodes), dtype=np.float32)
    np.maximum.at(radius, node_of, np.sqrt(np.maximum(0, 2 - 2 * cosines)))
    return radius
