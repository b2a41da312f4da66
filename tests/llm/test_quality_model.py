import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents
from visitledger.llm.quality_model import fit_trees, score_quality, train


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    trees = train(docs, labels.where(~held_out), "quality")
    tested = score_quality(docs, trees).join(labels.where(held_out), "doc_id")
    good = F.col("score") >= 0.5
    caught, bad, left_alone, clean = tested.agg(
        F.count_if(~good & (F.col("quality") == 0)),
        F.count_if(F.col("quality") == 0),
        F.count_if(good & (F.col("quality") == 1)),
        F.count_if(F.col("quality") == 1),
    ).first()
    assert caught >= 0.95 * bad > 0
    assert left_alone >= 0.99 * clean > 0


def test_odd_rows_get_a_score_each(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (4, 0), (5, 0), (8, None), (None, 1), (99, 1)], "doc_id long, good int")
    trees = train(docs, labels, "good")
    scores = [r["score"] for r in score_quality(docs, trees).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_quality(docs.limit(0), trees).count() == 0
    assert train(docs, labels.limit(0), "good") is None
    assert {r["score"] for r in score_quality(docs, None).collect()} == {0.5}


def test_trees_walked_one_row_at_a_time():
    random = np.random.default_rng(3)
    rows = random.normal(size=(500, 4))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.5)).astype(float)
    trees = fit_trees(rows, labels, n_trees=30, depth=3)

    def walk(row):
        total = trees.start
        for feature, limit, leaf in zip(trees.feature, trees.limit, trees.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    scores = trees.score(rows)
    assert scores == pytest.approx([walk(row) for row in rows])
    assert ((scores > 0.5) == (labels > 0.5)).mean() > 0.95


def test_first_split_is_the_best_of_all():
    rows = np.array([[0.0, 5.0], [1.0, 4.0], [2.0, 3.0], [3.0, 2.0], [4.0, 9.0], [5.0, 0.0]] * 20)
    labels = (rows[:, 0] > 2).astype(float)
    trees = fit_trees(rows, labels, n_trees=1, depth=1)
    assert (trees.feature[0, 0], trees.limit[0, 0]) == (0, 2.0)
