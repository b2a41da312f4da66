import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.plans import plan_text
from visitledger.operators import enrich


def frame(spark, values):
    return spark.createDataFrame([(None if v is None else Decimal(str(v)),) for v in values], "Receita decimal(18,4)")


def brute_p90(values):
    vals = sorted(Decimal(0) if v is None else Decimal(str(v)) for v in values)
    if not vals:
        return Decimal(0)
    h = Decimal(9) * (len(vals) - 1) / Decimal(10)
    lo = int(h)
    hi = min(lo + 1, len(vals) - 1)
    return (vals[lo] + (vals[hi] - vals[lo]) * (h - lo)).quantize(Decimal("0.000001"))


@pytest.mark.parametrize(
    "values, expected",
    [([10, 20, 30, 40], Decimal(37)), ([5, 5, 5], Decimal(5)), ([], Decimal(0)), ([None, 10], Decimal(9))],
)
def test_percentile_examples(spark, values, expected):
    assert enrich.exact_percentile(frame(spark, values)) == expected


def test_percentile_narrowing_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(enrich, "PERCENTILE_BRACKET_VALUES", 50)
    monkeypatch.setattr(enrich, "PERCENTILE_ACCURACY", 100)
    rng = random.Random(7)
    values = [round(rng.uniform(-50, 500), 2) for _ in range(3000)] + [0] * 1000 + [None] * 30
    assert enrich.exact_percentile(frame(spark, values)) == brute_p90(values)


def test_percentile_with_a_hot_value_at_the_rank(spark, monkeypatch):
    monkeypatch.setattr(enrich, "PERCENTILE_BRACKET_VALUES", 20)
    monkeypatch.setattr(enrich, "PERCENTILE_ACCURACY", 100)
    values = [7] * 2000 + list(range(100))
    assert enrich.exact_percentile(frame(spark, values)) == brute_p90(values)


def test_flag_ties_and_all_equal(spark):
    df = frame(spark, [10, 20, 30, 40])
    flagged = enrich.flag_high_value(df, Decimal(37)).orderBy("Receita").collect()
    assert [r["AltoValor"] for r in flagged] == [0, 0, 0, 1]
    same = frame(spark, [5, 5])
    assert [r["AltoValor"] for r in enrich.flag_high_value(same, enrich.exact_percentile(same)).collect()] == [1, 1]


def test_dimension_join_multiplies_repeats_and_keeps_misses(spark):
    visits = spark.createDataFrame([("1", 1), ("99", 2), (None, 3)], "ClienteId string, n int")
    dim = spark.createDataFrame([("1", "Ouro"), ("1", "Prata"), (None, "X")], "ClienteId string, Segmento string")
    rows = sorted((r["n"], r["Segmento"]) for r in enrich.enrich_dimension(visits, dim).collect())
    assert rows == [(1, "Ouro"), (1, "Prata"), (2, None), (3, None)]


def test_salted_join_equals_broadcast_join(spark):
    visits = spark.createDataFrame(
        [("1" if i % 3 else str(i), i) for i in range(300)] + [(None, 999), ("x", 998)], "ClienteId string, n int"
    )
    dim = spark.createDataFrame(
        [("1", "Ouro"), ("1", "Prata"), ("3", "Bronze"), (None, "Z")], "ClienteId string, Segmento string"
    )
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = enrich.enrich_dimension(visits, dim, broadcast_rows=0, salts=4)
        broadcast = enrich.enrich_dimension(visits, dim)
        assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, broadcast.collect()), key=str)
        plan = plan_text(salted)
        assert "SortMergeJoin" in plan and "_salt" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_approx_percentile_rank_bound(spark):
    values = list(range(1, 10001))
    row = enrich.approx_percentile(frame(spark, values)).collect()[0]
    rank = int(row["P90"])
    assert abs(rank - 9000) <= 10
    assert row["flagged"] == sum(1 for v in values if v >= row["P90"])
    assert enrich.approx_percentile(frame(spark, [])).collect()[0]["flagged"] == 0


def test_empty_dimension_gives_null_segments(spark):
    visits = spark.createDataFrame([("1", 1)], "ClienteId string, n int")
    dim = spark.createDataFrame([], "ClienteId string, Segmento string")
    assert enrich.enrich_dimension(visits, dim).select(F.col("Segmento")).collect()[0][0] is None
