"""The enriched visit detail: the input of every report.

feed -> report cleaning -> period and allow-list filters -> keep-last dedup
-> segment join -> 90th percentile -> high-value flag. Filters come before
the dedup, so an excluded later record never displaces an earlier kept one.
The plan has one wide shuffle (the dedup aggregation) plus the dimension
join; the percentile needs several passes, so the joined rows are
written to the shared checkpoint folder first and read back, which also
cuts the lineage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.operators.clean import clean_report
from visitledger.operators.dedup import dedup_keep_last
from visitledger.operators.enrich import enrich_dimension, exact_percentile, flag_high_value
from visitledger.operators.filters import filter_allow_lists, filter_period
from visitledger.plans.params import ReportParams
from visitledger.session import materialize as write_and_read

# Columns of the published detail.
DETAIL_COLUMNS = [
    "Data",
    "ClienteId",
    "Operadora",
    "Procedimento",
    "Categoria",
    "Qtde",
    "PrecoUnitario",
    "UF",
    "Receita",
    "Obs",
    "Segmento",
    "AltoValor",
]

# Provenance kept in the saved detail so later steps can order rows.
DETAIL_PROVENANCE = ["file_name", "line_no", "source"]


def filter_cleaned(cleaned: DataFrame, params: ReportParams) -> DataFrame:
    """Cleaned records kept by the period and allow-list filters."""
    in_period = filter_period(cleaned, params.period_start, params.period_end)
    return filter_allow_lists(in_period, params.states, params.categories)


def filtered_feed(feed: DataFrame, params: ReportParams) -> DataFrame:
    """Cleaned feed records kept by the period and allow-list filters."""
    return filter_cleaned(clean_report(feed), params)


def enriched_visits(
    feed: DataFrame, dimension: DataFrame, params: ReportParams, full_rows: bool = True
) -> DataFrame:
    """Deduplicated, segment-enriched visits, before the high-value flag.

    ``full_rows=False`` drops the free-text ``Obs`` and the arrival time
    before the dedup, for reports that only aggregate: the dedup carries
    whole rows through its shuffle, so columns nobody reads are best left
    behind at the scan.
    """
    if not full_rows:
        feed = feed.drop("Obs", "received_at")
    deduped = dedup_keep_last(filtered_feed(feed, params))
    return enrich_dimension(deduped, dimension)


def materialize(df: DataFrame, name: str = "detail") -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back."""
    return write_and_read(df, name)


def flagged_detail(enriched: DataFrame) -> tuple[DataFrame, Decimal]:
    """Add AltoValor against the exact P90 of revenue; returns (detail, P90)."""
    p90 = exact_percentile(enriched, "Receita", "0.9")
    return flag_high_value(enriched, p90), p90


def build_detail(feed: DataFrame, dimension: DataFrame, params: ReportParams) -> tuple[DataFrame, Decimal]:
    """The flagged detail (with provenance columns) and its P90."""
    enriched = materialize(enriched_visits(feed, dimension, params))
    return flagged_detail(enriched)


def publish_columns(detail: DataFrame) -> DataFrame:
    """The detail with exactly the published columns."""
    return detail.select(*[F.col(c) for c in DETAIL_COLUMNS])
