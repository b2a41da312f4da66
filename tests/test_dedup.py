from decimal import Decimal

from tests.feed_rows import feed_df, feed_row
from tests.plans import plan_text
from visitledger.operators.clean import clean_report
from visitledger.operators.dedup import dedup_keep_last
from visitledger.plans.detail import filtered_feed
from visitledger.plans.params import ReportParams


def test_last_line_of_last_file_of_last_source_wins(spark):
    rows = [
        feed_row("b.csv", 9, "operadoras", Receita="4"),
        feed_row("a.csv", 3, "operadoras", Receita="3"),
        feed_row("z.csv", 2, "sigsaude", Receita="1"),
        feed_row("b.csv", 2, "operadoras", Receita="2"),
    ]
    kept = dedup_keep_last(clean_report(feed_df(spark, rows))).collect()
    assert [(r["file_name"], r["line_no"], r["Receita"]) for r in kept] == [("b.csv", 9, Decimal(4))]


def test_filter_runs_before_dedup(spark):
    rows = [feed_row("a.csv", 2, Receita="1"), feed_row("b.csv", 2, UF="XX", Receita="2")]
    kept = dedup_keep_last(filtered_feed(feed_df(spark, rows), ReportParams())).collect()
    assert [r["file_name"] for r in kept] == ["a.csv"]


def test_null_keys_are_equal_and_dedup_is_idempotent(spark):
    rows = [
        feed_row("a.csv", 2, ClienteId=None, Receita="1"),
        feed_row("a.csv", 3, ClienteId=None, Receita="2"),
        feed_row("a.csv", 4, ClienteId="7", Receita="3"),
    ]
    once = dedup_keep_last(clean_report(feed_df(spark, rows)))
    twice = dedup_keep_last(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(r["line_no"] for r in once.collect()) == [3, 4]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [feed_row(f"f{i % 7}.csv", i, ClienteId=str(i % 5), Receita=str(i)) for i in range(2, 200)]
    df = clean_report(feed_df(spark, rows))
    a = sorted(map(tuple, dedup_keep_last(df.repartition(1)).collect()))
    b = sorted(map(tuple, dedup_keep_last(df.repartition(13)).collect()))
    assert a == b


def test_dedup_combines_before_the_shuffle(spark):
    rows = [feed_row("a.csv", i) for i in range(2, 10)]
    plan = plan_text(dedup_keep_last(clean_report(feed_df(spark, rows))))
    details = plan.split("\n\n")
    partial = next(i for i, d in enumerate(details) if "partial_max_by" in d)
    exchange = next(i for i, d in enumerate(details) if d.lstrip().startswith("(") and "Exchange" in d.splitlines()[0])
    assert partial < exchange
