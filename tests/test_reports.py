import datetime as dt
from decimal import Decimal

from tests.plans import plan_text
from visitledger.operators import reports

DETAIL = "Data date, ClienteId string, Operadora string, Procedimento string, Categoria string, Segmento string, Receita decimal(18,4)"


def detail(spark, rows):
    return spark.createDataFrame(rows, DETAIL)


def row(day, customer="1", insurer="Alfa", proc="P1", cat="A", seg="Ouro", revenue="10"):
    return (day, customer, insurer, proc, cat, seg, Decimal(revenue))


def test_ranking_cut_breaks_ties_by_key(spark):
    d = dt.date(2024, 1, 5)
    rows = [row(d, insurer=f"I{i:02d}", revenue="100") for i in range(21)]
    top = reports.top_insurers(detail(spark, rows)).collect()
    assert len(top) == 20
    assert [r["Operadora"] for r in top][:2] == ["I00", "I01"] and top[-1]["Operadora"] == "I19"
    assert [r["posicao"] for r in top] == list(range(1, 21))


def test_ranking_null_key_first_among_ties(spark):
    d = dt.date(2024, 1, 5)
    top = reports.top_insurers(detail(spark, [row(d, insurer=None), row(d, insurer="A")])).collect()
    assert [r["Operadora"] for r in top] == [None, "A"]


def test_topk_does_not_sort_the_whole_table(spark):
    d = dt.date(2024, 1, 5)
    plan = plan_text(reports.top_insurers(detail(spark, [row(d)])))
    assert "TakeOrderedAndProject" in plan


def test_dashboard_total_covers_all_customers_and_skips_empty_months(spark):
    jan, mar = dt.date(2024, 1, 5), dt.date(2024, 3, 5)
    rows = [row(jan, customer=str(c), revenue=str(10 * c)) for c in range(1, 7)] + [row(mar, customer="6", revenue="1")]
    dash = {r["Mes"]: r for r in reports.dashboard_series(detail(spark, rows)).collect()}
    assert sorted(dash) == ["2024-01", "2024-03"]
    jan_row = dash["2024-01"]
    assert jan_row["Total"] == Decimal(210)
    assert [jan_row[f"S{k}"] for k in range(1, 6)] == [Decimal(60), Decimal(50), Decimal(40), Decimal(30), Decimal(20)]
    assert dash["2024-03"]["S1"] == Decimal(1) and dash["2024-03"]["S2"] == Decimal(0)


def test_dashboard_with_fewer_series_has_null_columns(spark):
    dash = reports.dashboard_series(detail(spark, [row(dt.date(2024, 1, 5))])).collect()[0]
    assert dash["S1"] == Decimal(10) and dash["S2"] is None


def test_series_key_uses_en_dash_and_na(spark):
    rows = [row(dt.date(2024, 1, 5), customer="99", seg=None)]
    assert reports.top_series(detail(spark, rows)).collect()[0]["Chave"] == "99 – N/A"


def test_pivots_fill_the_grid_with_zero(spark):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    rows = [row(jan, insurer="A"), row(feb, insurer="B"), row(feb, insurer=None, cat=None)]
    pivot = reports.pivot_month_category_insurer(detail(spark, rows)).collect()
    assert len(pivot) == 6
    cells = {(r["Mes"], r["Categoria"], r["Operadora"]): r["Receita"] for r in pivot}
    assert cells[("2024-01", "A", "B")] == 0 and cells[("2024-02", "N/A", "N/A")] == Decimal(10)
    total = sum(r["Receita"] for r in pivot)
    assert total == Decimal(30)


def test_dashboard_by_group_long_form(spark):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    rows = [row(jan, proc="P1", revenue="5"), row(feb, proc="P2", revenue="7"), row(feb, proc=None, revenue="1")]
    out = reports.dashboard_series_by(detail(spark, rows), "Procedimento", 2).collect()
    cells = {(r["Mes"], r["serie"]): (r["posicao"], r["Receita"], r["Total"]) for r in out}
    assert cells == {
        ("2024-01", "P2"): (1, Decimal(0), Decimal(5)),
        ("2024-01", "P1"): (2, Decimal(5), Decimal(5)),
        ("2024-02", "P2"): (1, Decimal(7), Decimal(8)),
        ("2024-02", "P1"): (2, Decimal(0), Decimal(8)),
    }


def test_kpis_over_an_empty_range(spark):
    stored = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5), "A", "P", Decimal("1.00"))], "Id bigint, Data date, Operadora string, Procedimento string, Receita decimal(18,2)"
    )
    s = reports.kpi_summary(stored, dt.date(2030, 1, 1), None).collect()[0]
    assert (s["Linhas"], s["ReceitaTotal"], s["MinData"], s["MaxData"]) == (0, None, None, None)
    assert reports.kpi_top(stored, "Operadora", dt.date(2030, 1, 1), None).count() == 0


def test_null_dates_only_without_bounds(spark):
    stored = spark.createDataFrame(
        [(1, None, "A", "P", Decimal("1.00")), (2, dt.date(2024, 1, 5), "A", "P", Decimal("2.00"))],
        "Id bigint, Data date, Operadora string, Procedimento string, Receita decimal(18,2)",
    )
    assert reports.kpi_summary(stored).collect()[0]["Linhas"] == 2
    assert reports.kpi_summary(stored, dt.date(2024, 1, 1)).collect()[0]["Linhas"] == 1
    months = {r["Mes"]: r["ReceitaTotal"] for r in reports.monthly_revenue(stored).collect()}
    assert months == {None: Decimal("1.00"), dt.date(2024, 1, 1): Decimal("2.00")}


def test_segment_share_sums_to_one(spark):
    d = dt.date(2024, 1, 5)
    rows = [row(d, seg="A", revenue="1"), row(d, seg=None, revenue="3")]
    shares = {r["Segmento"]: r["share"] for r in reports.segment_revenue_share(detail(spark, rows)).collect()}
    assert shares == {"A": 0.25, "N/A": 0.75}


def test_revenue_by_segment_and_state_labels_missing_keys(spark):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 9)
    schema = "Data date, ClienteId string, Segmento string, UF string, Receita decimal(18,4)"
    rows = [
        (jan, "1", "Ouro", "SP", Decimal("10")),
        (jan, "2", "Ouro", "SP", Decimal("5.5")),
        (jan, "3", None, "RJ", Decimal("1")),
        (feb, "1", "Ouro", None, Decimal("2")),
        (feb, "4", "Prata", "SP", None),
    ]
    got = {
        (r["Mes"], r["Segmento"], r["UF"]): (r["Receita"], r["linhas"])
        for r in reports.revenue_by_segment_and_state(spark.createDataFrame(rows, schema)).collect()
    }
    assert got == {
        ("2024-01", "Ouro", "SP"): (Decimal("15.5"), 2),
        ("2024-01", "N/A", "RJ"): (Decimal("1"), 1),
        ("2024-02", "Ouro", "N/A"): (Decimal("2"), 1),
        ("2024-02", "Prata", "SP"): (None, 1),
    }


def test_customer_history_spans_all_years_of_a_series(spark):
    rows = [
        row(dt.date(2023, 11, 3), customer="1", seg="Ouro", revenue="4"),
        row(dt.date(2024, 2, 1), customer="1", seg="Ouro", revenue="6"),
        row(dt.date(2024, 7, 9), customer="1", seg="Ouro", revenue="1"),
        row(dt.date(2024, 5, 5), customer="1", seg=None, revenue="2"),
        row(dt.date(2024, 5, 6), customer=None, seg=None, revenue="3"),
    ]
    got = {
        (r["Chave"], r["Ano"]): (r["Receita"], r["linhas"], r["PrimeiroMes"], r["UltimoMes"])
        for r in reports.customer_revenue_history(detail(spark, rows)).collect()
    }
    assert got == {
        ("1 – Ouro", 2023): (Decimal("4"), 1, "2023-11", "2024-07"),
        ("1 – Ouro", 2024): (Decimal("7"), 2, "2023-11", "2024-07"),
        ("1 – N/A", 2024): (Decimal("2"), 1, "2024-05", "2024-05"),
        ("N/A – N/A", 2024): (Decimal("3"), 1, "2024-05", "2024-05"),
    }


def test_distinct_customers_are_close_to_exact(spark):
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 5)]
    rows = [row(days[i % 2], customer=str(i % 700), insurer="Alfa") for i in range(2800)]
    rows += [row(days[0], customer=None, insurer=None), row(days[0], customer="1", insurer=None)]
    got = {(r["Mes"], r["Operadora"]): r for r in reports.approx_distinct_customers(detail(spark, rows)).collect()}
    assert {key: r["linhas"] for key, r in got.items()} == {
        ("2024-01", "Alfa"): 1400, ("2024-02", "Alfa"): 1400, ("2024-01", None): 2
    }
    assert got["2024-01", None]["clientes"] == 1  # a null is no customer
    assert all(abs(got[m, "Alfa"]["clientes"] - 350) <= 18 for m in ("2024-01", "2024-02"))
