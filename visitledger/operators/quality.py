"""Data-quality counters, quarantine and lateness over raw feed records.

Counters are single aggregations with ``count_if``; per-file and per-day
variants group by the file or arrival day, whose partial aggregation keeps
the shuffle to one row per group and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.functions.dates import parse_report_date, utc_date, utc_month_label
from visitledger.functions.numbers import report_number
from visitledger.functions.text import is_blank


def _parsed_flags(raw: DataFrame) -> DataFrame:
    """Raw rows with the report-path date and the two negative flags."""
    date_ok = parse_report_date("Data").isNotNull()
    return raw.select(
        "*",
        date_ok.alias("_date_ok"),
        (date_ok & (report_number("Qtde") < 0)).alias("_neg_qtde"),
        (date_ok & (report_number("PrecoUnitario") < 0)).alias("_neg_preco"),
    )


def _counters(prefix_names: tuple[str, str, str, str]) -> list[Column]:
    rows, invalid, neg_q, neg_p = prefix_names
    return [
        F.count(F.lit(1)).cast("bigint").alias(rows),
        F.count_if(~F.col("_date_ok")).cast("bigint").alias(invalid),
        F.count_if(F.col("_neg_qtde")).cast("bigint").alias(neg_q),
        F.count_if(F.col("_neg_preco")).cast("bigint").alias(neg_p),
    ]


def quality_counters(raw: DataFrame) -> DataFrame:
    """Rows imported, invalid dates, and negative quantities and prices zeroed."""
    names = ("Registros_importados", "Descartes_data_invalida", "Negativos_Qtde_zerados", "Negativos_Preco_zerados")
    return _parsed_flags(raw).agg(*_counters(names))


def daily_quality_counters(raw: DataFrame) -> DataFrame:
    """The same counters per UTC arrival day."""
    names = ("importados", "datas_invalidas", "qtde_negativa", "preco_negativo")
    return _parsed_flags(raw).groupBy(utc_date("received_at").alias("dia")).agg(*_counters(names))


def file_quality_summary(raw: DataFrame) -> DataFrame:
    """Per feed file: rows, unusable dates, negative measures, missing revenue."""
    flags = _parsed_flags(raw)
    return flags.groupBy("file_name").agg(
        F.min("source").alias("source"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
        F.count_if(~F.col("_date_ok")).cast("bigint").alias("datas_invalidas"),
        F.count_if(F.col("_neg_qtde")).cast("bigint").alias("qtde_negativa"),
        F.count_if(F.col("_neg_preco")).cast("bigint").alias("preco_negativo"),
        F.count_if(is_blank("Receita")).cast("bigint").alias("receita_ausente"),
    )


def reject_invalid_rows(raw: DataFrame) -> DataFrame:
    """Raw records the report path drops for an unusable date, with the reason."""
    reason = F.when(is_blank("Data"), F.lit("data_ausente")).otherwise(F.lit("data_invalida"))
    rejected = raw.filter(parse_report_date("Data").isNull())
    return rejected.select(*raw.columns, reason.alias("motivo"))


def late_arrival_report(cleaned: DataFrame) -> DataFrame:
    """Per UTC arrival month: rows, rows over 30 days late and the worst delay."""
    delay = F.datediff(utc_date("received_at"), F.col("Data"))
    return (
        cleaned.select(utc_month_label("received_at").alias("Mes"), delay.alias("atraso"))
        .groupBy("Mes")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("linhas"),
            F.count_if(F.col("atraso") > 30).cast("bigint").alias("atrasadas"),
            F.max("atraso").cast("int").alias("atraso_max"),
        )
    )


def dimension_duplicates(dimension: DataFrame) -> DataFrame:
    """Customer ids listed more than once in the (stripped) dimension."""
    return (
        dimension.filter(F.col("ClienteId").isNotNull())
        .groupBy("ClienteId")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("linhas"),
            F.count_distinct("Segmento").cast("bigint").alias("segmentos"),
        )
        .filter(F.col("linhas") > 1)
    )

