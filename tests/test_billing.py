import datetime as dt
from decimal import Decimal

from tests.feed_rows import feed_df, feed_row
from visitledger.operators.billing import (
    double_billed_visits,
    expected_revenue,
    reconcile_sources,
    revenue_restatement,
)
from visitledger.operators.clean import clean_report


def arrival(month):
    return dt.datetime(2024, month, 10, tzinfo=dt.timezone.utc)


def test_corrections_restate_a_reported_month(spark):
    rows = [
        feed_row("a.csv", 2, received_at=arrival(1), Receita="10"),
        feed_row("a.csv", 3, received_at=arrival(1), Receita="11"),  # replaces line 2 within the month
        feed_row("b.csv", 2, received_at=arrival(3), Receita="4"),  # corrects it two months later
        feed_row("b.csv", 3, received_at=arrival(3), Receita="7", ClienteId=None),
        feed_row("c.csv", 2, received_at=arrival(4), Receita="4"),  # re-sent unchanged
    ]
    got = revenue_restatement(clean_report(feed_df(spark, rows))).orderBy("Chegada").collect()
    assert [tuple(r) for r in got] == [
        ("2024-01", "2024-01", Decimal(11), Decimal(11), Decimal(0)),
        ("2024-01", "2024-03", Decimal(11), Decimal(7), Decimal(-7)),
        ("2024-01", "2024-04", Decimal(11), Decimal(0), Decimal(0)),
    ]
    assert revenue_restatement(clean_report(feed_df(spark, []))).count() == 0


def test_spellings_of_one_visit_are_billed_once(spark):
    rows = [
        feed_row("a.csv", 2, ClienteId="007", Procedimento="PRC-0001"),
        feed_row("b.csv", 2, ClienteId="7", Procedimento="prc 0001"),
        feed_row("a.csv", 3, ClienteId="7", Procedimento="PRC0001", source="operadoras"),  # read last
        feed_row("c.csv", 2, ClienteId="7", Procedimento="PRC0002"),
        feed_row("c.csv", 3, ClienteId="0", Procedimento="-"),
        feed_row("c.csv", 4, ClienteId="00", Procedimento=" - "),
        feed_row("c.csv", 5, ClienteId="7a", Procedimento="PRC0001"),
        feed_row("c.csv", 6, ClienteId=None, Procedimento="PRC0001"),
        feed_row("c.csv", 7, ClienteId="7", Procedimento=None),
    ]
    got = double_billed_visits(clean_report(feed_df(spark, rows))).collect()
    assert sorted((r["file_name"], r["line_no"], r["valida_file_name"], r["valida_line_no"]) for r in got) == [
        ("a.csv", 2, "a.csv", 3),
        ("b.csv", 2, "a.csv", 3),
    ]


def test_known_revenue_grows_as_earlier_months_did(spark):
    rows = [
        feed_row("a.csv", 2, received_at=arrival(1), Data="2024-01-02", Receita="100"),
        feed_row("b.csv", 2, received_at=arrival(2), Data="2024-01-03", Receita="50"),
        feed_row("b.csv", 3, received_at=arrival(2), Data="2024-02-02", Receita="10"),
        feed_row("c.csv", 2, received_at=arrival(4), Data="2024-02-03", Receita="8"),  # after the estimate
    ]
    restated = revenue_restatement(clean_report(feed_df(spark, rows)))
    got = expected_revenue(restated, dt.date(2024, 1, 1), dt.date(2024, 3, 31)).orderBy("Mes").collect()
    # After one month, known revenue had grown from 110 to 160; after two it stayed.
    assert [(r["Mes"], r["Conhecida"], round(r["Prevista"], 6), r["Final"]) for r in got] == [
        ("2024-01", 150, 150.0, 150),
        ("2024-02", 10, 10.0, 18),
        ("2024-03", 0, 0.0, 0),
    ]
    earlier = expected_revenue(restated, dt.date(2024, 1, 1), dt.date(2024, 2, 29)).orderBy("Mes").collect()
    assert [(r["Mes"], round(r["Prevista"], 6)) for r in earlier] == [("2024-01", 150.0), ("2024-02", 15.0)]


def test_each_visit_is_compared_between_sources(spark):
    rows = [
        feed_row("a.csv", 2, ClienteId="007", Procedimento="PRC-0001", Receita="5"),
        feed_row("a.csv", 3, ClienteId="7", Procedimento="prc0001", Receita="6"),  # replaces line 2
        feed_row("z.txt", 2, ClienteId="7", Procedimento="PRC0001", Receita="9", source="operadoras"),
        feed_row("a.csv", 4, ClienteId="8", Receita="1"),
        feed_row("z.txt", 3, ClienteId="08", Receita="1", source="operadoras"),
        feed_row("a.csv", 5, ClienteId=None, Receita="2"),
        feed_row("z.txt", 4, ClienteId=None, Receita="2", source="operadoras"),
        feed_row("x.txt", 2, ClienteId="8", Receita="1", source="elsewhere"),
    ]
    got = reconcile_sources(clean_report(feed_df(spark, rows))).collect()
    assert {(r["sigsaude_line_no"], r["operadoras_line_no"], r["situacao"], r["diferenca"]) for r in got} == {
        (3, 2, "divergente", 3),
        (4, 3, "igual", 0),
        (5, None, "so_sigsaude", -2),
        (None, 4, "so_operadoras", 2),
    }
    assert len(got) == 4
