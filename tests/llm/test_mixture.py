import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import documents
from visitledger.llm import mixture
from visitledger.llm.mixture import _rake, fit_topics, keep_sampled, sample_to_targets


def test_raking_meets_all_margins():
    cells = [("a", "x", 900), ("a", "y", 100), ("b", "x", 300), ("b", "y", 700)]
    kept = np.array([c[-1] for c in cells]) * _rake(cells, [0.5, 1.0], keep=0.5, rounds=200)
    assert np.allclose(kept[:2].sum(), 500) and np.allclose(kept[[0, 2]].sum(), 600)


def test_shares_move_towards_equal_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    found = sample_to_targets(docs, {"lang": 0.5, "source": 1.0}, keep=0.5)
    before = dict(docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).collect())
    after = dict(found.groupBy("lang").agg(F.sum("n_words")).collect())
    goal = {k: v**0.5 for k, v in before.items()}
    for name in before:
        share, wanted = after[name] / sum(after.values()), goal[name] / sum(goal.values())
        assert abs(share - wanted) < 0.03
    assert abs(sum(after.values()) / sum(before.values()) - 0.5) < 0.03


def test_odd_rows(spark):
    docs = documents(spark)
    targets = {"source": 0.5, "lang": 0.5, "topic": 0.5}
    assert keep_sampled(docs, targets, keep=1.0).columns == docs.columns
    assert keep_sampled(docs, targets, keep=1.0).count() == sample_to_targets(docs, targets, keep=1.0).count()
    assert sample_to_targets(docs, {"lang": 1.0}, keep=1.0).count() == docs.count()
    assert keep_sampled(docs.limit(0), targets).count() == sample_to_targets(docs.limit(0), targets).count() == 0


def test_many_sources_keep_their_names_and_targets(spark, monkeypatch):
    rows = [(i, "word " * (1 + i % 7), "en" if i % 3 else "de", f"site{i % 300}") for i in range(900)]
    docs, targets = documents(spark, rows), {"source": 0.5, "lang": 0.8}
    found = {r.doc_id: r for r in sample_to_targets(docs, targets, keep=0.8, rounds=3).collect()}
    assert all(r.source == rows[i][3] for i, r in found.items())
    assert len({r.source for r in found.values()}) > 250
    monkeypatch.setattr(mixture, "MAX_LOCAL_CELLS", 0)
    again = {r.doc_id: r.probability for r in sample_to_targets(docs, targets, keep=0.8, rounds=3).collect()}
    assert again == pytest.approx({i: r.probability for i, r in found.items()})


def test_topics_are_fitted_on_every_text(spark):
    rows = [(i, f"red green blue {'red ' * (i % 5)}", "en", "a") for i in range(6000)]
    rows += [(6000, "one two three", "en", "a"), (6001, "one two three four", "en", "a"), (6002, None, "en", "a"), (6003, "", "en", "a")]
    docs = documents(spark, rows)
    centres = fit_topics(docs.repartition(3), topics=2)
    rare, _ = mixture._profiles(pa.array(["one two three", "one two three four"]))
    mean = rare.sum(axis=0) / np.linalg.norm(rare.sum(axis=0))
    assert (centres @ mean).max() == pytest.approx(1, abs=1e-6)
    assert np.array_equal(centres, fit_topics(docs.orderBy("text").coalesce(1), topics=2))
    assert len(fit_topics(docs.where("doc_id < 6000"), topics=8)) == 5
