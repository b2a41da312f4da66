import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.feed_rows import feed_df, feed_row
from tests.plans import plan_text
from visitledger import session
from visitledger.operators.store import LoadRejected, staged_rows, store_batch
from visitledger.plans import report
from visitledger.plans.params import ReportParams

T = dt.datetime(2027, 3, 1, 0, 0, 0)
PARAMS = ReportParams(run_time=T)


def feed_rows(long_insurer=False):
    return [
        feed_row("a.csv", 2, ClienteId="1", Receita="10"),
        feed_row("a.csv", 3, ClienteId="1", Receita="12"),  # same key: replaces line 2
        feed_row("a.csv", 4, ClienteId="2", Receita="5", Data="2024-02-30"),  # invalid date
        feed_row("a.csv", 5, ClienteId="3", Receita="7", UF="AM"),  # filtered out
        feed_row("b.csv", 2, ClienteId="4", Qtde="-2", Receita="", source="operadoras"),
        feed_row("b.csv", 3, ClienteId="5", Operadora="X" * 51 if long_insurer else "Beta", source="operadoras"),
    ]


def dimension(spark):
    return spark.createDataFrame([("1", "Ouro"), ("4", "Prata")], "ClienteId string, Segmento string")


def snapshot(spark, folder):
    out = {}
    for name in report.PUBLISHED_TABLES:
        out[name] = sorted(map(tuple, report.read_table(spark, folder, name).collect()), key=str)
    return out


def test_counts_of_feeds_without_kept_records(spark):
    zero = {"rows": 0, "invalid": 0, "neg_qtde": 0, "neg_preco": 0, "duplicates": 0, "files": 0}
    visits, counters = report.latest_visits(feed_df(spark, feed_rows()).limit(0), PARAMS)
    assert visits.count() == 0 and counters == zero
    lost = [feed_row("a.csv", n, Data="2024-02-30", Qtde="-1") for n in (2, 3)]
    visits, counters = report.latest_visits(feed_df(spark, lost), PARAMS)
    assert visits.count() == 0 and counters == zero | {"rows": 2, "invalid": 2, "files": 1}


def test_records_reach_their_visit_before_any_task_sorts_them(spark, monkeypatch):
    plans = [plan_text(store_batch(staged_rows(feed_df(spark, feed_rows()))))]
    write = report.materialize_observed

    def noted(df, *args):
        plans.append(plan_text(df))
        return write(df, *args)

    monkeypatch.setattr(report, "materialize_observed", noted)
    report.latest_visits(feed_df(spark, feed_rows()), PARAMS)
    assert len(plans) == 2
    for plan in plans:  # operators are numbered from the scan up
        steps = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
        assert steps.count("Exchange") == 1 and steps.index("Exchange") < steps.index("Sort")


def test_more_records_make_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    write, tasks = report.materialize_observed, []

    def noted(df, *args):
        tasks.extend(re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION", plan_text(df)))
        return write(df, *args)

    monkeypatch.setattr(report, "materialize_observed", noted)
    for n in (10, 60):
        visits, _ = report.latest_visits(feed_df(spark, [feed_row("a.csv", i, ClienteId=str(i)) for i in range(n)]), PARAMS)
        assert visits.count() == n
    assert tasks == [before, "30"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_sizes_that_a_session_sets_finer_are_kept(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    try:
        for size, within in (("1m", "1m"), ("2GB", str(session.TASK_BYTES[name]))):
            spark.conf.set(name, size)
            with session.small_tasks(spark):
                assert spark.conf.get(name) == within
            assert spark.conf.get(name) == size
    finally:
        spark.conf.set(name, before)


def test_report_tables_are_written_in_tasks_for_the_size_of_the_feed(spark, workdir, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    write, tasks = report.write_reports, []

    def noted(*args):
        tasks.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return write(*args)

    monkeypatch.setattr(report, "write_reports", noted)
    feed = feed_df(spark, [feed_row("a.csv", i, ClienteId=str(i)) for i in range(12)])
    report.refresh_all(feed, dimension(spark), f"{workdir}/report", PARAMS)
    assert tasks == ["12"]


def test_partial_refreshes_equal_the_full_refresh(spark, workdir):
    folder = f"{workdir}/report"
    report.refresh_all(feed_df(spark, feed_rows()), dimension(spark), folder, PARAMS)
    before = snapshot(spark, folder)
    dash = sorted(map(tuple, report.refresh_dashboard(spark, folder).collect()), key=str)
    assert dash == before[report.DASHBOARD_TABLE]
    ranks = report.refresh_rankings(spark, folder).filter(F.col("ranking") == "Operadora").collect()
    assert sorted((r["posicao"], r["chave"], r["Receita"]) for r in ranks) == before[report.TOP_INSURERS_TABLE]


def test_audit_as_pairs_has_every_value_as_text(spark):
    audit = {f.name: None for f in report.AUDIT_SCHEMA.fields}
    frame = spark.createDataFrame([tuple(audit.values())], report.AUDIT_SCHEMA).withColumn("Percentil90_Receita", F.lit(1.5))
    pairs = [tuple(r) for r in report.audit_pairs(frame).collect()]
    assert [p[0] for p in pairs] == frame.columns
    assert dict(pairs) == {**audit, "Percentil90_Receita": "1.5"}
