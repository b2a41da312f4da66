import numpy as np
import pytest

from visitledger.llm.embedding_dedup import near_duplicate_vectors


def invented_vectors():
    """Random directions, chains of close ones, exact copies and unusable rows."""
    random = np.random.default_rng(7)
    centres = random.normal(size=(40, 12))
    near = [centres[i % 10] + random.normal(scale=0.12, size=12) for i in range(150)]
    vectors = [*centres, *near, *[centres[0]] * 9, 3 * centres[1]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    return rows + [(900, None), (901, []), (902, [0.0] * 12), (903, [1.0, None]), (904, [np.nan] * 12), (None, [1.0] * 12)]


def expected(rows, limit):
    usable = {i: np.array(v) for i, v in rows if i is not None and i < 900}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= limit} for i in unit}
    result = []
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            for j in links.get(todo.pop(), set()) - seen:
                seen.add(j)
                todo.append(j)
        component = None if i is None else min(seen)
        result.append((i, len(links.get(i, ())), component, component == i))
    return sorted(result, key=str)


@pytest.mark.parametrize("tree_vectors", [4096, 30, 5])
def test_equals_brute_force(spark, tree_vectors):
    rows = invented_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as tree")
    found = near_duplicate_vectors(frame, 0.95, tree_vectors=tree_vectors)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, 0.95)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(frame).count() == 0
