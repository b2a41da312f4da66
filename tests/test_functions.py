import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.plans import plan_text
from visitledger.functions import (
    loader_integer,
    loader_number,
    normal_form,
    parse_loader_date,
    parse_report_date,
    report_number,
    strip,
)

D = dt.date


def values(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr.alias("x")).collect()]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    items = ["  a b ", "\t São　", "   ", None, "x y"]
    assert values(spark, items, strip("v")) == ["a b", "São", "", None, "x y"]
    assert values(spark, items, strip("v")) == [None if s is None else s.strip() for s in items]


def test_normal_form_lower_cases_after_stripping(spark):
    assert values(spark, ["  Tauá PLANOS ", None], normal_form("v")) == ["tauá planos", None]


def test_report_dates(spark):
    items = [
        "2024-1-5", "05/01/2024", "2024/01/05", "2024-01-05 10:11:12", " 2024-01-05 ",
        "2024-02-30", "2024", "ontem", "", None, "2024-01-05 25:00:00", "12024-1-5", "00/00/0000",
    ]
    expected = [D(2024, 1, 5)] * 5 + [None] * 8
    assert values(spark, items, parse_report_date("v")) == expected


def test_loader_dates_are_not_trimmed_and_take_no_time(spark):
    items = ["2024-1-5", "05/01/2024", "2024/1/5", " 2024-01-05", "2024-01-05 10:11:12", "2024-02-29", "2023-02-29"]
    expected = [D(2024, 1, 5)] * 3 + [None, None, D(2024, 2, 29), None]
    assert values(spark, items, parse_loader_date("v")) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5", Decimal("5")), (" -1.5 ", Decimal("-1.5")), ("5.", Decimal("5")), (".5", Decimal("0.5")),
        ("+2", Decimal("2")), ("1.23455", Decimal("1.2346")), ("-1.23455", Decimal("-1.2346")),
        ("1,5", None), ("1.234,56", None), ("NaN", None), ("inf", None), ("NA", None), ("abc", None),
        ("", None), (None, None), (".", None), ("1e3", None),
    ],
)
def test_report_numbers(spark, text, expected):
    assert values(spark, [text], report_number("v")) == [expected]


@pytest.mark.parametrize(
    "text, number, integer",
    [
        ("1,5", Decimal("1.5"), 1), ("1.234,56", Decimal(0), 0), ("abc", Decimal(0), 0), ("NaN", Decimal(0), 0),
        ("NA", Decimal(0), 0), ("", Decimal(0), 0), (None, Decimal(0), 0), (" 2.7 ", Decimal("2.7"), 2),
        ("-2.7", Decimal("-2.7"), -2), ("1e3", Decimal(1000), 1000), ("inf", Decimal(0), 0), ("2,0", Decimal(2), 2),
        ("1e400", Decimal(0), 0),
    ],
)
def test_loader_numbers(spark, text, number, integer):
    assert values(spark, [text], loader_number("v")) == [number]
    assert values(spark, [text], loader_integer("v")) == [integer]


def test_no_python_udf_in_cleaning_plan(spark):
    df = spark.createDataFrame([("2024-1-5", "1,5")], "d string, n string")
    plan = plan_text(df.select(parse_report_date("d"), loader_number("n"), F.lit(1)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
