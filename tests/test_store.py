import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.feed_rows import feed_df, feed_row
from visitledger import session
from visitledger.operators import store as ops
from visitledger.operators.dedup import dedup_keep_last
from visitledger.plans import landing
from visitledger.schema import STORE_SCHEMA
from visitledger.sources.manifest import PublishedFolder

T1 = dt.datetime(2027, 1, 1, 0, 0, 0)
T2 = dt.datetime(2027, 2, 1, 0, 0, 0)
OLD = dt.datetime(2020, 1, 1, 0, 0, 0)
D1, D2 = dt.date(2024, 1, 5), dt.date(2024, 2, 5)


def stored_rows(spark):
    rows = [
        (10, D1, 1, "Alfa", "PRC0001", "A", 1, Decimal("10.00"), Decimal("10.00"), OLD),  # will change
        (11, D1, 2, "Alfa", "PRC0001", "A", 1, Decimal("10.00"), Decimal("10.00"), OLD),  # identical in batch
        (12, D2, 3, "Beta", "P2", "B", 2, Decimal("5.00"), Decimal("10.00"), OLD),  # untouched
    ]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def batch_feed(spark):
    return feed_df(
        spark,
        [
            feed_row("b.csv", 2, ClienteId="1", Qtde="3", PrecoUnitario="10", Receita=""),
            feed_row("b.csv", 3, ClienteId="2", Qtde="1", PrecoUnitario="10", Receita="10"),
            feed_row("b.csv", 4, ClienteId="004", Qtde="1", PrecoUnitario="7", Receita=""),
        ],
    )


def test_a_large_month_is_written_by_several_tasks(spark, workdir, monkeypatch):
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setitem(session.TASK_BYTES, advisory, 20_000)
    rows = spark.range(0, 40_000, 1, 8).select(F.lit(D1).alias("Data"), F.xxhash64("id").alias("v"))
    files = PublishedFolder(spark, f"{workdir}/months")
    (folder,) = files.write_by_month(rows)["2024-01-01"]
    written = spark.read.parquet(f"{files.path}/{folder}")
    assert written.count() == 40_000 and len(written.inputFiles()) > 4


def test_merge_preview_statuses(spark):
    batch = ops.store_batch(ops.staged_rows(batch_feed(spark)))
    summary = {r["status"]: r["linhas"] for r in ops.merge_change_summary(stored_rows(spark), batch).collect()}
    assert summary == {"changed": 1, "unchanged": 1, "untouched": 1, "new": 1}


def test_keep_last_applies_to_the_integer_key(spark):
    rows = [feed_row("a.csv", 2, ClienteId="007", Receita="1"), feed_row("a.csv", 3, ClienteId="7", Receita="2")]
    batch = ops.store_batch(ops.staged_rows(feed_df(spark, rows))).collect()
    assert [(r["ClienteId"], r["Receita"]) for r in batch] == [(7, Decimal("2.00"))]


def test_surrogate_ids_are_distinct_and_deterministic(spark):
    keys = spark.createDataFrame(
        [(D1, i, f"P{i % 3}") for i in range(500)], "Data date, ClienteId bigint, Procedimento string"
    )
    a = {(r["ClienteId"], r["Procedimento"]): r["Id"] for r in ops.assign_surrogate_ids(keys, 1000).collect()}
    b = {(r["ClienteId"], r["Procedimento"]): r["Id"] for r in ops.assign_surrogate_ids(keys.repartition(7), 1000).collect()}
    assert a == b and len(set(a.values())) == 500 and min(a.values()) == 1001 and max(a.values()) == 1500


def test_constraint_violations_report_each_breach(spark):
    rows = [
        feed_row("a.csv", 2, ClienteId="1"),
        feed_row("a.csv", 3, ClienteId="1"),
        feed_row("a.csv", 4, ClienteId="2", Procedimento="P" * 51),
    ]
    out = ops.constraint_violations(ops.staged_rows(feed_df(spark, rows))).collect()
    kinds = sorted((r["violation"], r["coluna"], r["n"], r["line_no"]) for r in out)
    assert kinds == [("duplicate_key", None, 2, None), ("too_long", "Procedimento", 51, 4)]


def test_applied_changes_leave_none_behind(spark, workdir):
    rows = [
        feed_row("b.csv", 2, ClienteId="1", Procedimento="prc0001", Receita="20"),
        feed_row("b.csv", 3, ClienteId="2", Procedimento="PRC0001 ", Receita="10"),
        feed_row("b.csv", 4, ClienteId="5", Receita="1"),
        feed_row("b.csv", 5, ClienteId="3000000000", Receita="1"),  # over 32 bits
    ]
    feed, table = feed_df(spark, rows), stored_rows(spark)
    changes = landing.database_change_set(feed, table, f"{workdir}/quarantine")
    assert sorted((r["acao"], r["Id"], r["ClienteId"], r["Procedimento"], r["Receita"]) for r in changes.collect()) == [
        ("insert", None, 5, "PRC0001", 1),
        ("update", 10, 1, "PRC0001", 20),
    ]
    aside = spark.read.parquet(f"{workdir}/quarantine").collect()
    assert [(r["file_name"], r["line_no"], r["motivo"]) for r in aside] == [("b.csv", 5, "cliente_invalido")]
    done = changes.withColumns({"Id": F.coalesce("Id", F.lit(13)), "LoadDate": F.lit(T1)}).select(*table.columns)
    applied = table.join(changes, "Id", "left_anti").unionByName(done)
    assert landing.database_change_set(feed, applied, f"{workdir}/again").isEmpty()
