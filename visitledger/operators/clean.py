"""Cleaning of raw visit records, in two profiles.

The *report* profile feeds the revenue reports: it parses dates in several
layouts (dropping rows whose date is unusable), coerces measures to numbers
(null when unparseable), clamps negative quantities and prices, imputes a
missing revenue and strips text. The *loader* profile feeds the stored fact
directly and is stricter about dates but reads decimal commas and turns
anything unreadable into 0. Both are single projections that Spark fuses
into the scan stage; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.functions.dates import parse_loader_date, parse_report_date
from visitledger.functions.numbers import (
    clamp_at_zero,
    loader_integer,
    loader_number,
    report_number,
)
from visitledger.functions.text import strip
from visitledger.schema import MEASURE_COLUMNS, MONEY_DECIMAL, TEXT_COLUMNS, WORK_DECIMAL

WORK = WORK_DECIMAL.simpleString()
MONEY = MONEY_DECIMAL.simpleString()


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace columns in place, keeping the column order."""
    return df.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- report profile


def trim_strings(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Strip surrounding Unicode white space from text columns; null stays null."""
    return _replace(df, {c: strip(F.col(c).cast("string")) for c in columns if c in df.columns})


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Measures to decimal(18,4); anything unparseable becomes null."""
    return _replace(df, {c: report_number(c) for c in MEASURE_COLUMNS})


def clamp_negatives(df: DataFrame) -> DataFrame:
    """Negative quantity and unit price become 0; revenue is left as it is."""
    return _replace(df, {c: clamp_at_zero(c, WORK) for c in ("Qtde", "PrecoUnitario")})


def impute_revenue(df: DataFrame) -> DataFrame:
    """A null revenue becomes quantity x price, a null factor counting as 0."""
    product = F.coalesce("Qtde", F.lit(0)) * F.coalesce("PrecoUnitario", F.lit(0))
    return _replace(df, {"Receita": F.coalesce(F.col("Receita"), product.try_cast(WORK))})


def with_report_date(df: DataFrame, name: str = "Data") -> DataFrame:
    """Parse the visit date by the report rules, keeping unusable ones as null."""
    return _replace(df, {name: parse_report_date(name)})


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose visit date parses; the time of day is dropped."""
    return with_report_date(df).filter(F.col("Data").isNotNull())


def clean_report(df: DataFrame) -> DataFrame:
    """Report profile in one projection: dates, numbers, clamps, imputation, text."""
    return clean_report_parsed(with_report_date(df)).filter(F.col("Data").isNotNull())


def clean_report_parsed(parsed: DataFrame) -> DataFrame:
    """The report profile over rows whose date is already parsed."""
    return impute_revenue(clamp_negatives(coerce_numeric(trim_strings(parsed))))


# ---------------------------------------------------------------- loader profile


def parse_dates_multi_format(df: DataFrame) -> DataFrame:
    """Loader dates: untrimmed y-M-d, d/M/y or y/M/d; other rows are dropped."""
    return _replace(df, {"Data": parse_loader_date("Data")}).filter(F.col("Data").isNotNull())


def parse_decimal_comma(df: DataFrame) -> DataFrame:
    """Loader numbers: ',' is a decimal point, unreadable is 0, Qtde truncated."""
    return _replace(
        df,
        {
            "Qtde": loader_integer("Qtde"),
            "PrecoUnitario": loader_number("PrecoUnitario"),
            "Receita": loader_number("Receita"),
        },
    )


def _default_text(c: str, default: str) -> Column:
    raw = F.col(c).cast("string")
    return strip(F.coalesce(F.nullif(raw, F.lit("")), F.lit(default)))


def default_strings(df: DataFrame) -> DataFrame:
    """Null or empty text becomes 'N/A' (customer id: ''), then it is stripped."""
    exprs = {c: _default_text(c, "N/A") for c in ("Operadora", "Procedimento", "Categoria")}
    exprs["ClienteId"] = _default_text("ClienteId", "")
    return _replace(df, exprs)


def normalize_for_load(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Loader normalisation into the eight staging fields.

    Quantity and price are clamped at 0; revenue is imputed as quantity x
    price only when its raw text is null, empty or exactly 'NA', otherwise
    its parsed value is kept without clamping.
    """
    keep = keep if keep is not None else [c for c in ("file_name", "line_no") if c in df.columns]
    qtde = F.greatest(loader_integer("Qtde"), F.lit(0))
    preco = F.greatest(loader_number("PrecoUnitario"), F.lit(0).cast(WORK))
    raw_receita = F.col("Receita")
    imputed = (qtde * preco).try_cast(WORK)
    receita = F.when(
        raw_receita.isNull() | raw_receita.isin("", "NA"), imputed
    ).otherwise(loader_number("Receita"))
    texts = default_strings(df)
    return texts.select(
        *[F.col(c) for c in keep],
        parse_loader_date("Data").alias("Data"),
        "ClienteId",
        "Operadora",
        "Procedimento",
        "Categoria",
        qtde.alias("Qtde"),
        preco.alias("PrecoUnitario"),
        receita.alias("Receita"),
    ).filter(F.col("Data").isNotNull())


def project_for_storage(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Shape rows into the typed staging columns of the stored fact.

    Null dates are dropped, null measures become 0, the quantity is truncated
    to an integer and money is rounded half up to 2 places.
    """
    keep = keep if keep is not None else [c for c in ("file_name", "line_no") if c in df.columns]
    zero = F.lit(0)
    return df.filter(F.col("Data").isNotNull()).select(
        *[F.col(c) for c in keep],
        F.col("Data").cast("date").alias("Data"),
        F.col("ClienteId").cast("string").alias("ClienteId"),
        F.col("Operadora").cast("string").alias("Operadora"),
        F.col("Procedimento").cast("string").alias("Procedimento"),
        F.col("Categoria").cast("string").alias("Categoria"),
        F.coalesce(F.col("Qtde"), zero).try_cast("int").alias("Qtde"),
        F.coalesce(F.col("PrecoUnitario"), zero).cast(MONEY).alias("PrecoUnitario"),
        F.coalesce(F.col("Receita"), zero).cast(MONEY).alias("Receita"),
    )
