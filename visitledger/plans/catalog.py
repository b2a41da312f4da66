"""Named queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the deployment's tables (``visit_feed``, ``feed_blobs``,
``customer_segments``, ``insurer_map``, ``stored_visits``). Queries that
write (refreshes and loads) work in a new folder under the session's
checkpoint root and return what they wrote, read back. Default parameters
are those of ``ReportParams`` and ``visitledger.schema``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.dates import utc_date
from visitledger.operators import (
    billing,
    clean,
    enrich,
    episodes,
    filters,
    mapping,
    quality,
    reports,
    store,
    suggestions,
)
from visitledger.operators.dedup import dedup_keep_last as dedup_rows
from visitledger.plans import detail as detail_plan
from visitledger.plans import incremental, landing, loader, tracked_loads
from visitledger.plans import report as report_plan
from visitledger.plans.params import ReportParams
from visitledger.schema import BASE_COLUMNS, DEFAULT_KPI_START, DEFAULT_RUN_TIME, FEED_SCHEMA
from visitledger.session import run_folder
from visitledger.sources import blobs, tables
from visitledger.sources.report_tables import ReportDraft
from visitledger.sources.store import StoredFactTable

PARAMS = ReportParams()


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_visit_feed(spark, folder)


def _key(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns)


# ---------------------------------------------------------------- report cleaning


def clean_report_profile(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_report(_feed(spark, folder)).select(*FEED_SCHEMA.fieldNames())


def drop_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_invalid_dates(_key(_feed(spark, folder), "file_name", "line_no", "Data"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("file_name", "line_no", "Qtde", "PrecoUnitario", "Receita")
    return clean.coerce_numeric(_key(_feed(spark, folder), *cols))


def clamp_negatives(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clamp_negatives(coerce_numeric(spark, folder))


def impute_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_revenue(clamp_negatives(spark, folder))


def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("file_name", "line_no", "ClienteId", "Operadora", "Procedimento", "Categoria", "UF")
    return clean.trim_strings(_key(_feed(spark, folder), *cols))


# ---------------------------------------------------------------- loader cleaning


def parse_dates_multi_format(spark: SparkSession, folder: str) -> DataFrame:
    return clean.parse_dates_multi_format(_key(_feed(spark, folder), "file_name", "line_no", "Data"))


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("file_name", "line_no", "Qtde", "PrecoUnitario", "Receita")
    return clean.parse_decimal_comma(_key(_feed(spark, folder), *cols))


def default_strings(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("file_name", "line_no", "ClienteId", "Operadora", "Procedimento", "Categoria")
    return clean.default_strings(_key(_feed(spark, folder), *cols))


def normalize_for_load(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_for_load(_feed(spark, folder))


def project_for_storage(spark: SparkSession, folder: str) -> DataFrame:
    return clean.project_for_storage(clean.normalize_for_load(_feed(spark, folder)))


# ---------------------------------------------------------------- filters and dedup


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_report(_feed(spark, folder))


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    kept = filters.filter_period(_cleaned(spark, folder), PARAMS.period_start, PARAMS.period_end)
    return kept.select("file_name", "line_no", "Data")


def filter_allow_lists(spark: SparkSession, folder: str) -> DataFrame:
    kept = filters.filter_allow_lists(_cleaned(spark, folder), PARAMS.states, PARAMS.categories)
    return kept.select("file_name", "line_no", "UF", "Categoria")


def filter_optional_range(spark: SparkSession, folder: str) -> DataFrame:
    stored = tables.read_stored_visits(spark, folder)
    return filters.filter_optional_range(stored, DEFAULT_KPI_START, None).select("Id", "Data")


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_rows(detail_plan.filtered_feed(_feed(spark, folder), PARAMS))


# ---------------------------------------------------------------- enrichment


def _enriched(spark: SparkSession, folder: str, full_rows: bool = True) -> DataFrame:
    feed = _feed(spark, folder)
    return detail_plan.enriched_visits(feed, tables.scan_dimension(spark, folder), PARAMS, full_rows)


def _aggregated_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched detail for reports that only sum revenue.

    Its rows are those of the flagged detail; the flag, the notes and the
    arrival times are not read by these reports, so the plan skips the
    percentile pass and runs as one job from the scan to the aggregate.
    """
    return _enriched(spark, folder, full_rows=False)


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    """The flagged detail, checkpointed (it feeds several passes)."""
    flagged, _ = detail_plan.build_detail(_feed(spark, folder), tables.scan_dimension(spark, folder), PARAMS)
    return flagged


def enrich_dimension(spark: SparkSession, folder: str) -> DataFrame:
    enriched = _enriched(spark, folder)
    return enriched.select(*[c for c in enriched.columns if c not in ("source", "received_at")])


def percentile_threshold(spark: SparkSession, folder: str) -> DataFrame:
    p90 = enrich.exact_percentile(detail_plan.materialize(_enriched(spark, folder)), "Receita", "0.9")
    return spark.range(1).select(F.lit(p90).cast(enrich.P90_TYPE).alias("P90"))


def flag_high_value(spark: SparkSession, folder: str) -> DataFrame:
    return detail_plan.publish_columns(_detail(spark, folder))


def approx_percentile_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.approx_percentile(detail_plan.materialize(_enriched(spark, folder)), "Receita", 0.9)


# ---------------------------------------------------------------- reports on the detail


def top_insurers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_insurers(_aggregated_detail(spark, folder))


def top_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_procedures(_aggregated_detail(spark, folder))


def pivot_month_category_insurer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pivot_month_category_insurer(_aggregated_detail(spark, folder))


def pivot_month_customer(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pivot_month_customer(_aggregated_detail(spark, folder))


def top_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_series(_aggregated_detail(spark, folder), 5)


def dashboard_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_series(_aggregated_detail(spark, folder), 5)


def dashboard_series_by(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_series_by(_aggregated_detail(spark, folder), "ClienteIdSegmento", 10)


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_revenue_share(_aggregated_detail(spark, folder))


def monthly_revenue_by_segment_and_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_by_segment_and_state(_aggregated_detail(spark, folder))


def customer_revenue_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_revenue_history(_aggregated_detail(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers(_aggregated_detail(spark, folder))


# ---------------------------------------------------------------- stored fact reports


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_stored_visits(spark, folder)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_summary(_stored(spark, folder), None, None)


def kpi_top_insurers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_top(_stored(spark, folder), "Operadora", None, None, 5)


def kpi_top_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_top(_stored(spark, folder), "Procedimento", None, None, 5)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue(_stored(spark, folder))


def insurer_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.insurer_monthly_revenue(_stored(spark, folder))


# ---------------------------------------------------------------- quality


def quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_counters(_feed(spark, folder))


def reject_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    rejected = quality.reject_invalid_rows(_feed(spark, folder))
    out = run_folder(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(report_plan.table(out, report_plan.QUARANTINE_TABLE))
    return spark.read.parquet(report_plan.table(out, report_plan.QUARANTINE_TABLE))


def file_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_quality_summary(_feed(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrival_report(_cleaned(spark, folder))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return billing.revenue_restatement(detail_plan.filtered_feed(_feed(spark, folder), PARAMS))


def double_billed_visits(spark: SparkSession, folder: str) -> DataFrame:
    return billing.double_billed_visits(dedup_keep_last(spark, folder))


def project_final_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each month of the reporting period as estimated at its end."""
    first, last = (dt.date.fromisoformat(d) for d in (PARAMS.period_start, PARAMS.period_end))
    return billing.expected_revenue(revenue_restatement(spark, folder), first, last)


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Visits billed by the clinics against those the insurers report."""
    return billing.reconcile_sources(clean.clean_report(_feed(spark, folder)))


def scan_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_dimension(spark, folder)


def dimension_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dimension_duplicates(tables.scan_dimension(spark, folder))


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    first = feed.filter(F.col("source") == "sigsaude")
    second = feed.filter(F.col("source") == "operadoras")
    return first.unionByName(second, allowMissingColumns=True)


# ---------------------------------------------------------------- mapping


def map_values_lookup(spark: SparkSession, folder: str) -> DataFrame:
    feed = _key(_feed(spark, folder), "file_name", "line_no", "Operadora")
    return mapping.map_values_lookup(feed, tables.read_insurer_map(spark, folder), "Operadora")


def ambiguous_map_keys(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.ambiguous_map_keys(tables.read_insurer_map(spark, folder))


def resolve_map_chains(spark: SparkSession, folder: str) -> DataFrame:
    return mapping.resolve_map_chains(tables.read_insurer_map(spark, folder))


# ---------------------------------------------------------------- store


def _staged_batch(spark: SparkSession, folder: str) -> DataFrame:
    return store.store_batch(store.staged_rows(_feed(spark, folder)))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return store.constraint_violations(store.staged_rows(_feed(spark, folder)))


def upsert_natural_key(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after merging the staged feed, written to a new store."""
    return bulk_load_merge(spark, folder)


def _merged_preview(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    target = _stored(spark, folder)
    batch = detail_plan.materialize(_staged_batch(spark, folder))
    merged = store.merge_rows(target, batch, DEFAULT_RUN_TIME)
    return detail_plan.materialize(merged), target


def assign_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    merged, target = _merged_preview(spark, folder)
    new_keys = merged.filter(F.col("status") == "new").select("Data", "ClienteId", "Procedimento")
    with_ids = store.assign_surrogate_ids(new_keys, store.max_id(target))
    return with_ids.select("Data", "ClienteId", "Procedimento", "Id")


def stamp_load_date(spark: SparkSession, folder: str) -> DataFrame:
    merged, _ = _merged_preview(spark, folder)
    return merged.select("Data", "ClienteId", "Procedimento", "LoadDate", "touched")


def merge_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    return store.merge_change_summary(_stored(spark, folder), _staged_batch(spark, folder))


def _bulk_load(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    out = run_folder(spark, f"load-{mode}")
    target = StoredFactTable(spark, report_plan.table(out, "stored_visits"))
    loader.seed_store(target, _stored(spark, folder))
    try:
        loader.bulk_load(_feed(spark, folder), target, mode, DEFAULT_RUN_TIME)
    except store.LoadRejected:
        if mode != "append":
            raise
        # A rejected append leaves the store as it was, and that is the answer.
    return target.read()


def bulk_load_append(spark: SparkSession, folder: str) -> DataFrame:
    return _bulk_load(spark, folder, "append")


def bulk_load_truncate(spark: SparkSession, folder: str) -> DataFrame:
    return _bulk_load(spark, folder, "truncate")


def bulk_load_merge(spark: SparkSession, folder: str) -> DataFrame:
    return _bulk_load(spark, folder, "merge")


def withdraw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that change when the insurers' files of 2025 are taken back out of the store."""
    out = run_folder(spark, "withdraw")
    target = StoredFactTable(spark, report_plan.table(out, "stored_visits"))
    loader.seed_store(target, _stored(spark, folder))
    loads = tracked_loads.TrackedLoads(target, report_plan.table(out, "loads"))
    feed = _feed(spark, folder)
    loads.load(feed, report_plan.table(out, report_plan.QUARANTINE_TABLE), DEFAULT_RUN_TIME)
    wrong = feed.where((F.col("source") == "operadoras") & (F.year(utc_date("received_at")) == 2025))
    return loads.withdraw(wrong, DEFAULT_RUN_TIME).visits


def database_change_set(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts and updates that bring the database's visit table up to date with the feed."""
    quarantine = report_plan.table(run_folder(spark, "change-set"), report_plan.QUARANTINE_TABLE)
    return landing.database_change_set(_feed(spark, folder), _stored(spark, folder), quarantine)


# ---------------------------------------------------------------- refresh jobs


def _refresh(spark: SparkSession, folder: str) -> tuple[str, report_plan.RefreshResult]:
    out = run_folder(spark, "refresh")
    target = StoredFactTable(spark, report_plan.table(out, "stored_visits"))
    loader.seed_store(target, _stored(spark, folder))
    result = report_plan.refresh_all(_feed(spark, folder), tables.scan_dimension(spark, folder), out, PARAMS, target)
    return out, result


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    _, result = _refresh(spark, folder)
    return result.detail


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    out, _ = _refresh(spark, folder)
    return report_plan.read_table(spark, out, report_plan.AUDIT_TABLE)


def run_audit_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The run audit as label/value rows, the way the audit sheet shows it."""
    return report_plan.audit_pairs(run_audit(spark, folder))


def append_load_log(spark: SparkSession, folder: str) -> DataFrame:
    out, _ = _refresh(spark, folder)
    return report_plan.read_table(spark, out, report_plan.LOAD_LOG_TABLE)


def load_log_history(spark: SparkSession, folder: str) -> DataFrame:
    """The load log after refreshing at the end of every year of arrivals."""
    out = run_folder(spark, "refresh-history")
    target = StoredFactTable(spark, report_plan.table(out, "stored_visits"))
    loader.seed_store(target, _stored(spark, folder))
    return report_plan.refresh_by_year(_feed(spark, folder), tables.scan_dimension(spark, folder), out, PARAMS, target)


def revenue_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month, segment and state, with every subtotal."""
    return reports.revenue_subtotals(_aggregated_detail(spark, folder))


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored visits as episodes of care."""
    return episodes.care_episodes(_stored(spark, folder), max_gap_days=30)


def suggest_insurer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical names for the insurer spellings that the map lacks."""
    insurers = _feed(spark, folder).select("Operadora")
    return suggestions.suggest_names(insurers, tables.read_insurer_map(spark, folder), "Operadora")


def refresh_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The report's months after each quarter of arrivals, taken in one by one."""
    report = incremental.IncrementalReport(spark, run_folder(spark, "incremental"), PARAMS)
    return incremental.refresh_by_quarter(_feed(spark, folder), tables.scan_dimension(spark, folder), report)


def _saved_detail(spark: SparkSession, folder: str) -> str:
    """Build and save the enriched detail in a new report folder."""
    out = run_folder(spark, "detail")
    flagged, _ = detail_plan.build_detail(_feed(spark, folder), tables.scan_dimension(spark, folder), PARAMS)
    report = ReportDraft(spark, out)
    report.replace(report_plan.DETAIL_TABLE, flagged.select(*detail_plan.DETAIL_PROVENANCE, *detail_plan.DETAIL_COLUMNS))
    report.publish()
    return out


def scan_saved_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The saved enriched detail read back (fails if it is absent or empty)."""
    return detail_plan.publish_columns(report_plan.read_saved_detail(spark, _saved_detail(spark, folder)))


def write_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The tables a full refresh publishes, with their row counts."""
    out, _ = _refresh(spark, folder)
    return report_plan.published_tables(spark, out)


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return report_plan.refresh_dashboard(spark, _saved_detail(spark, folder), PARAMS.top_n)


def refresh_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return report_plan.refresh_rankings(spark, _saved_detail(spark, folder), 20)


# ---------------------------------------------------------------- raw feed files


def _blobs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_feed_blobs(spark, folder)


def file_dialect_profile(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.file_dialect_profile(_blobs(spark, folder))


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.scan_delimited(_blobs(spark, folder))


def scan_lossy_decode(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.scan_lossy_decode(_blobs(spark, folder))


def scan_multi_source(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.scan_multi_source(_blobs(spark, folder))


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.ingest_manifest(_blobs(spark, folder))


def trim_headers(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.trim_headers(_blobs(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return blobs.conform_schema(_blobs(spark, folder))


def refresh_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched detail of a full refresh from raw feed files."""
    out = run_folder(spark, "refresh-files")
    landing.refresh_from_files(
        _blobs(spark, folder),
        tables.scan_dimension(spark, folder),
        tables.read_insurer_map(spark, folder),
        out,
        PARAMS,
        blobs.semicolon_if_mixed(),
    )
    saved = report_plan.read_saved_detail(spark, out)
    return saved.select(
        F.col("file_name").alias("path"), "line_no", *BASE_COLUMNS, "extras", "Segmento", "AltoValor"
    )


def load_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after merging raw feed files into a copy of it."""
    out = run_folder(spark, "load-files")
    target = StoredFactTable(spark, report_plan.table(out, "stored_visits"))
    loader.seed_store(target, _stored(spark, folder))
    quarantine = report_plan.table(out, report_plan.QUARANTINE_TABLE)
    landing.load_from_files(_blobs(spark, folder), target, quarantine, DEFAULT_RUN_TIME, blobs.semicolon_if_mixed())
    return target.read()
