"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.llm.arrays import as_matrix, usable_vector

FAN_IN = 32


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_vectors: int = 8192,
    tile_queries: int = 2048,
) -> DataFrame:
    """The k best matches of every query vector among all other vectors.

    A component x counts as the integer floor(scale * x). The score is the
    integer inner product, exact below 2**53; ties go to the smaller id.
    Returns (query_id, rank from 1, id, score); fewer than k rows where fewer
    vectors exist.

    Queries and vectors are cut into blocks and shards. Each task multiplies
    one block by one shard and keeps the k best per query; these short lists
    then merge in a tree of fixed fan-in, so no task ever holds more than one
    tile or ``FAN_IN`` lists of one query.

    Null vectors, empty ones, and those with a null or non-finite component
    take no part, nor do rows without id. Of rows that share an id the one
    with the greatest vector stands for all. Shorter vectors count as padded
    with zeros. An empty table gives no rows; other columns are ignored.
    """
    rows = (
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
        .where(F.col("id").isNotNull() & usable_vector(F.col("vector")))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"), F.max("asks").alias("asks"))
    )
    total, asking, width = rows.agg(
        F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    shards, blocks = max(1, ceil(total / tile_vectors)), max(1, ceil(asking / tile_queries))
    spread = F.xxhash64("id")
    candidates = rows.select(
        F.col("id").alias("other_id"),
        F.col("vector").alias("other_vector"),
        F.pmod(spread, F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    queries = rows.where("asks").select(
        "id",
        "vector",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(spread, F.lit(blocks)).cast("int").alias("block"),
    )
    best = (
        queries.groupBy("shard", "block")
        .cogroup(candidates.groupBy("shard", "block"))
        .applyInArrow(
            _tile_search(k, scale, width),
            "query_id long, shard int, matches array<struct<cost: long, id: long>>",
        )
    )
    while shards > 1:
        shards = ceil(shards / FAN_IN)
        best = best.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("matches"))), 1, k).alias("matches")
        )
    return best.select("query_id", F.posexplode("matches").alias("place", "match")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("match.id").alias("id"),
        (-F.col("match.cost")).alias("score"),
    )


def _tile_search(k: int, scale: float, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Multiply one block of queries by one shard and keep k matches per query.

    Matches carry the negated score first, so that sorting them ascending
    puts high scores, then small ids, in front.
    """
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "shard": pa.int32(),
            "matches": pa.list_(pa.struct({"cost": pa.int64(), "id": pa.int64()})),
        }
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return schema.empty_table()
        candidates = candidates.sort_by("other_id")  # of equal scores, the first then have the smallest ids
        query_ids, ids = queries["id"].to_numpy(), candidates["other_id"].to_numpy()
        left = np.floor(scale * as_matrix(queries["vector"], width))
        right = np.floor(scale * as_matrix(candidates["other_vector"], width))
        reach = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        if reach < 2**24:  # every partial sum is then exact in single precision
            left, right = left.astype(np.float32), right.astype(np.float32)
        scores = left @ right.T
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        row, col = _best_places(scores, min(k, len(ids)))
        cost = -np.clip(scores[row, col].astype(np.float64), -(2.0**62), 2.0**62).astype(np.int64)
        order = np.lexsort((ids[col], cost, row))
        row, col, cost = row[order], col[order], cost[order]
        offsets = np.searchsorted(row, np.arange(len(query_ids) + 1)).astype(np.int32)
        matches = pa.StructArray.from_arrays([pa.array(cost), pa.array(ids[col])], ["cost", "id"])
        shard = np.full(len(query_ids), candidates["shard"][0].as_py(), dtype=np.int32)
        return pa.table(
            [pa.array(query_ids), pa.array(shard), pa.ListArray.from_arrays(pa.array(offsets), matches)],
            schema=schema,
        )

    return search


def _best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k greatest scores of each row, of ties the first; -inf never counts.

    However many scores tie with the k-th, no more than k places per row are held.
    """
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    row, col = np.nonzero(scores > least[:, None])
    rows, cols = [row], [col]
    missing = k - np.bincount(row, minlength=len(scores))
    tied = scores == least[:, None]
    open_rows = np.flatnonzero((missing > 0) & (least > -np.inf))
    while len(open_rows):
        first = tied[open_rows].argmax(axis=1)
        tied[open_rows, first] = False
        rows.append(open_rows)
        cols.append(first)
        missing[open_rows] -= 1
        open_rows = open_rows[missing[open_rows] > 0]
    return np.concatenate(rows), np.concatenate(cols)
