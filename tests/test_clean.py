from decimal import Decimal

from tests.feed_rows import feed_df, feed_row
from visitledger.operators import clean


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_report_fractional_quantity_imputes_with_the_fraction(spark):
    r = one(clean.clean_report(feed_df(spark, [feed_row(Qtde="2.7", PrecoUnitario="10", Receita="")])))
    assert r["Receita"] == Decimal("27")


def test_loader_fractional_quantity_is_truncated_before_imputation(spark):
    r = one(clean.normalize_for_load(feed_df(spark, [feed_row(Qtde="2.7", PrecoUnitario="10", Receita="")])))
    assert (r["Qtde"], r["Receita"]) == (2, Decimal("20"))


def test_garbage_revenue(spark):
    rows = [feed_row(Qtde="2", PrecoUnitario="10", Receita="abc")]
    assert one(clean.clean_report(feed_df(spark, rows)))["Receita"] == Decimal("20")
    assert one(clean.normalize_for_load(feed_df(spark, rows)))["Receita"] == Decimal("0")


def test_two_negatives_give_zero_not_a_positive_product(spark):
    r = one(clean.clean_report(feed_df(spark, [feed_row(Qtde="-2", PrecoUnitario="-10", Receita="")])))
    assert (r["Qtde"], r["PrecoUnitario"], r["Receita"]) == (Decimal(0), Decimal(0), Decimal(0))


def test_supplied_negative_revenue_is_kept(spark):
    r = one(clean.clean_report(feed_df(spark, [feed_row(Qtde="-1", PrecoUnitario="10", Receita="-50")])))
    assert (r["Qtde"], r["Receita"]) == (Decimal(0), Decimal("-50"))
    r = one(clean.normalize_for_load(feed_df(spark, [feed_row(Qtde="-1", PrecoUnitario="10", Receita="-50")])))
    assert (r["Qtde"], r["Receita"]) == (0, Decimal("-50"))


def test_decimal_comma_by_profile(spark):
    rows = [feed_row(PrecoUnitario="1,5", Receita="1.234,56")]
    r = one(clean.clean_report(feed_df(spark, rows)))
    assert (r["PrecoUnitario"], r["Receita"]) == (None, Decimal(0))
    r = one(clean.normalize_for_load(feed_df(spark, rows)))
    assert (r["PrecoUnitario"], r["Receita"]) == (Decimal("1.5"), Decimal(0))


def test_loader_text_defaults(spark):
    rows = [feed_row(Operadora="", Procedimento="  ", Categoria=None, ClienteId=None)]
    r = one(clean.default_strings(feed_df(spark, rows)))
    assert (r["Operadora"], r["Procedimento"], r["Categoria"], r["ClienteId"]) == ("N/A", "", "N/A", "")


def test_report_text_keeps_nulls_and_case(spark):
    r = one(clean.trim_strings(feed_df(spark, [feed_row(Operadora=" \tAlfa Saúde ", UF=None, Categoria="a ")])))
    assert (r["Operadora"], r["UF"], r["Categoria"]) == ("Alfa Saúde", None, "a")


def test_invalid_dates_are_dropped_by_both_profiles(spark):
    rows = [feed_row(line_no=i, Data=d) for i, d in enumerate(["2024-02-30", "2024", "", None, " 2024-01-05"], start=2)]
    df = feed_df(spark, rows)
    assert [r["line_no"] for r in clean.clean_report(df).collect()] == [6]
    assert clean.normalize_for_load(df).count() == 0


def test_project_for_storage_rounds_money_and_truncates_quantity(spark):
    df = clean.normalize_for_load(feed_df(spark, [feed_row(Qtde="3.9", PrecoUnitario="1.005", Receita="2.675")]))
    r = one(clean.project_for_storage(df))
    assert (r["Qtde"], r["PrecoUnitario"], r["Receita"]) == (3, Decimal("1.01"), Decimal("2.68"))
