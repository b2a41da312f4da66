import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitledger.llm.vector_search import _best_places, exact_top_k

# Invented vectors, with ties, repeats and unusable ones.
VECTORS = [(i, [math.sin(i * j) for j in range(1, 9)]) for i in range(60)]
VECTORS += [(100 + i, VECTORS[3][1]) for i in range(12)]
VECTORS += [(200, None), (201, []), (202, [1.0, None]), (203, [math.nan] * 8), (204, [math.inf] * 8), (None, [1.0] * 8)]
VECTORS += [(205, [5e4] * 8), (5, VECTORS[5][1])]


def expected(k):
    usable = {
        i: [math.floor(256 * x) for x in v]
        for i, v in VECTORS
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    rows = []
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
        rows += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(rows)


@pytest.mark.parametrize(("tile_vectors", "tile_queries"), [(8192, 2048), (7, 4), (1, 3)])
def test_equals_brute_force(spark, tile_vectors, tile_queries):
    frame = spark.createDataFrame(VECTORS, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    found = exact_top_k(
        frame, F.col("vec_id") % 5 == 0, k=5, tile_vectors=tile_vectors, tile_queries=tile_queries
    )
    assert sorted(map(tuple, found.collect())) == expected(5)


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame(VECTORS[:3], "vec_id long, embedding array<float>")
    assert exact_top_k(frame, F.col("vec_id") == 0, k=5).count() == 2
    assert exact_top_k(frame.limit(0), F.col("vec_id") == 0, k=5).count() == 0
    assert exact_top_k(frame.limit(1), F.lit(True), k=5).count() == 0


def test_ties_hold_no_more_than_k_places():
    scores = np.zeros((3, 5000))
    scores[1, 4000] = 2
    scores[2, 1:] = -np.inf
    row, col = _best_places(scores, 3)
    assert sorted(zip(row.tolist(), col.tolist())) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (1, 4000), (2, 0)]
