"""Report refresh jobs: full refresh, dashboard-only and rankings-only.

A full refresh builds the enriched detail once, writes it, and fans out to
every report from the written table; it then merges the detail into the
stored fact and writes the run audit last (also when the merge fails, in
which case the failure is raised after the audit is written). The partial
refreshes read the saved detail and never touch the feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitledger.functions.dates import utc_date
from visitledger.operators import reports
from visitledger.operators.clean import (
    clamp_negatives,
    coerce_numeric,
    impute_revenue,
    project_for_storage,
    trim_strings,
    with_report_date,
)
from visitledger.operators.dedup import feed_read_order
from visitledger.operators.enrich import enrich_dimension, exact_percentile, flag_high_value
from visitledger.operators.filters import in_allow_lists, in_period, parse_bound
from visitledger.operators.store import LoadRejected, batch_metrics, check_batch_metrics, store_batch
from visitledger.plans.detail import (
    DETAIL_COLUMNS,
    DETAIL_PROVENANCE,
    materialize,
    publish_columns,
)
from visitledger.plans.params import ReportParams
from visitledger.schema import KEY_COLUMNS
from visitledger.session import materialize_observed, small_tasks
from visitledger.sources.report_tables import ReportDraft, ReportTables
from visitledger.sources.store import StoredFactTable

# Table names of a report folder.
DETAIL_TABLE = "detalhe"
TOP_INSURERS_TABLE = "ranking_operadoras"
TOP_PROCEDURES_TABLE = "ranking_procedimentos"
DASHBOARD_TABLE = "painel"
PIVOT_TABLE = "pivot_mes_categoria_operadora"
DIMENSION_TABLE = "dim_clientes"
AUDIT_TABLE = "auditoria"
LOAD_LOG_TABLE = "cargas_log"
QUARANTINE_TABLE = "quarentena"

# Records that a report leaves out are counted in this many groups, so that no task gets all of them.
UNKEPT_GROUPS = 4096

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("Execucao", T.TimestampNTZType()),
        T.StructField("Periodo_inicio", T.DateType()),
        T.StructField("Periodo_fim", T.DateType()),
        T.StructField("Moeda", T.StringType()),
        T.StructField("UF_incluir", T.StringType()),
        T.StructField("Categoria_incluir", T.StringType()),
        T.StructField("Arquivos_lidos", T.LongType()),
        T.StructField("Registros_importados", T.LongType()),
        T.StructField("Registros_filtrados", T.LongType()),
        T.StructField("Descartes_data_invalida", T.LongType()),
        T.StructField("Negativos_Qtde_zerados", T.LongType()),
        T.StructField("Negativos_Preco_zerados", T.LongType()),
        T.StructField("Duplicados_removidos", T.LongType()),
        T.StructField("Percentil90_Receita", T.DecimalType(38, 6)),
        T.StructField("Persistidos_SQL", T.LongType()),
    ]
)

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Execucao", T.TimestampNTZType()),
        T.StructField("LinhasLidas", T.LongType()),
        T.StructField("LinhasPersistidas", T.LongType()),
        T.StructField("P90Receita", T.DecimalType(18, 2)),
        T.StructField("Observacao", T.StringType()),
    ]
)


class DetailUnavailable(Exception):
    """The saved enriched detail is absent or empty."""


@dataclass
class RefreshResult:
    detail: DataFrame
    audit: dict


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a report folder, as it was published last."""
    return ReportTables(spark, folder).read(name)


def parsed_records(feed: DataFrame) -> DataFrame:
    """Feed records with their dates, numbers and texts read; unusable dates are null."""
    return coerce_numeric(trim_strings(with_report_date(feed)))


def latest_visits(
    feed: DataFrame,
    params: ReportParams,
    recode: Callable[[DataFrame], DataFrame] | None = None,
    parsed: bool = False,
) -> tuple[DataFrame, dict]:
    """Clean, recode, filter and deduplicate the feed, and count what happens to its rows.

    One pass parses every record and sends it to its group: that of its natural
    key if it is kept, else one of ``UNKEPT_GROUPS``, to which only its marks go.
    No task sorts rows before that, and the number of tasks follows that of the
    records, so a task's memory grows neither with the files nor with the feed.
    The counts are sums over the groups, observed in the stage that writes, where
    Spark applies each partition's once.
    ``parsed`` says that the feed comes from ``parsed_records``.
    """
    records = feed if parsed else parsed_records(feed)
    if recode:
        records = recode(records)
    dated = F.col("Data").isNotNull()
    wanted = dated & in_period(params.period_start, params.period_end)
    wanted = wanted & in_allow_lists(params.states, params.categories)
    marked = records.withColumns(
        {
            "_invalid": ~dated,
            "_neg_qtde": dated & (F.col("Qtde") < 0),
            "_neg_preco": dated & (F.col("PrecoUnitario") < 0),
            "_kept": F.coalesce(wanted, F.lit(False)),
        }
    )
    rows = impute_revenue(clamp_negatives(marked))
    marks = ["_invalid", "_neg_qtde", "_neg_preco"]
    unkept = F.when(~F.col("_kept"), F.pmod(F.xxhash64("file_name", "line_no"), F.lit(UNKEPT_GROUPS)))
    keys = [*KEY_COLUMNS, "_unkept"]
    slim = rows.select(*[F.when(F.col("_kept"), F.col(c)).alias(c) for c in feed.columns], *marks, unkept.alias("_unkept"))
    is_kept = F.col("_unkept").isNull()
    size = feed.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file_name").alias("files")).first()
    with small_tasks(feed.sparkSession, size["rows"]):
        groups = (
            slim.repartition(*keys)
            .groupBy(*[F.col(c).alias(f"_{c}") for c in keys])
            .agg(
                F.max_by(F.when(is_kept, F.struct(*feed.columns)), F.when(is_kept, feed_read_order())).alias("_row"),
                F.count(F.lit(1)).alias("_n"),
                *[F.count_if(c).alias(c) for c in marks],
            )
        )
        has_row = F.col("_row").isNotNull()
        total = lambda value: F.coalesce(F.sum(value), F.lit(0))
        written, counters = materialize_observed(
            groups,
            "dedup",
            {
                "rows": total(F.col("_n")),
                "invalid": total(F.col("_invalid")),
                "neg_qtde": total(F.col("_neg_qtde")),
                "neg_preco": total(F.col("_neg_preco")),
                "duplicates": total(F.when(has_row, F.col("_n") - 1)),
            },
        )
    return written.where(has_row).select("_row.*"), {**counters, "files": size["files"]}


def audit_row(params: ReportParams, counters: dict, kept: int, p90: Decimal, persisted: int) -> dict:
    return {
        "Execucao": params.run_time,
        "Periodo_inicio": parse_bound(params.period_start),
        "Periodo_fim": parse_bound(params.period_end),
        "Moeda": params.currency,
        "UF_incluir": ", ".join(params.states),
        "Categoria_incluir": ", ".join(params.categories),
        "Arquivos_lidos": int(counters["files"]),
        "Registros_importados": int(counters["rows"]),
        "Registros_filtrados": int(kept),
        "Descartes_data_invalida": int(counters["invalid"]),
        "Negativos_Qtde_zerados": int(counters["neg_qtde"]),
        "Negativos_Preco_zerados": int(counters["neg_preco"]),
        "Duplicados_removidos": int(counters["duplicates"]),
        "Percentil90_Receita": p90,
        "Persistidos_SQL": int(persisted),
    }


def audit_frame(spark: SparkSession, audit: dict) -> DataFrame:
    """The run audit as a one-row typed table."""
    return spark.createDataFrame([tuple(audit[f.name] for f in AUDIT_SCHEMA.fields)], AUDIT_SCHEMA)


def audit_pairs(audit: DataFrame) -> DataFrame:
    """The audit as label/value pairs, for display."""
    as_text = audit.select([F.col(c).cast("string").alias(c) for c in audit.columns])
    return as_text.unpivot([], audit.columns, "Indicador", "Valor")


def merge_detail(detail: DataFrame, store: StoredFactTable, run_time: dt.datetime) -> None:
    """Merge the saved detail into the stored fact."""
    staged = project_for_storage(detail, keep=DETAIL_PROVENANCE)
    last = store_batch(staged, feed_read_order(), store.collation)
    batch, metrics = materialize_observed(last, "merge-batch", batch_metrics())
    check_batch_metrics(metrics)
    store.merge(batch, run_time)


def write_reports(
    by_insurer: DataFrame, by_procedure: DataFrame, by_customer: DataFrame, report: ReportDraft, top_n: int = 5
) -> None:
    """Write both rankings, the dashboard table and the month x pair pivot.

    Each comes from the detail, or from revenue that is summed by what it shows.
    """
    report.replace_all(
        {
            TOP_INSURERS_TABLE: lambda: reports.top_insurers(by_insurer),
            TOP_PROCEDURES_TABLE: lambda: reports.top_procedures(by_procedure),
            DASHBOARD_TABLE: lambda: reports.dashboard_series(by_customer, top_n),
            PIVOT_TABLE: lambda: reports.pivot_month_category_insurer(by_insurer),
        }
    )


def append_load_log(spark: SparkSession, report: ReportDraft, audit: dict, note: str = "") -> None:
    """Append one load-log record for a refresh; earlier records are kept."""
    last = _load_log(spark, report).agg(F.max("Id")).first()[0] or 0
    p90 = Decimal(audit["Percentil90_Receita"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    row = (
        int(last) + 1,
        audit["Execucao"],
        audit["Registros_importados"],
        audit["Persistidos_SQL"],
        p90,
        (note or f"refresh; {audit['Registros_filtrados']} rows kept")[:200],
    )
    record = spark.createDataFrame([row], LOAD_LOG_SCHEMA)
    report.append(LOAD_LOG_TABLE, record.withColumn("Execucao", F.col("Execucao").cast("timestamp_ntz")))


def refresh_all(
    feed: DataFrame,
    dimension: DataFrame,
    folder: str,
    params: ReportParams,
    store: StoredFactTable | None = None,
    recode: Callable[[DataFrame], DataFrame] | None = None,
    keep: Sequence[str] = (),
    parsed: bool = False,
) -> RefreshResult:
    """Full report refresh into ``folder``; merges into ``store`` when given.

    ``recode`` changes values of the cleaned records before they are filtered
    and deduplicated. ``keep`` names further feed columns for the saved detail.
    ``parsed`` says that the feed comes from ``parsed_records``.
    All tables are published together at the end; until then, and if the
    refresh is stopped, ``folder`` shows the report before.
    """
    spark = feed.sparkSession
    report = ReportDraft(spark, folder)
    visits, counters = latest_visits(feed, params, recode, parsed)
    with small_tasks(spark, counters["rows"]):
        enriched = enrich_dimension(visits, dimension)
        p90 = exact_percentile(materialize(enriched.select("Receita"), "revenue"), "Receita", "0.9")
        detail = flag_high_value(enriched, p90)
        written = Observation("detail_rows")
        counted = detail.select(*DETAIL_PROVENANCE, *DETAIL_COLUMNS, *keep).observe(written, F.count(F.lit(1)).alias("rows"))
        saved = report.replace(DETAIL_TABLE, counted)
        kept = int(written.get["rows"])
        write_reports(saved, saved, saved, report, params.top_n)
        report.replace(DIMENSION_TABLE, dimension)

        persisted, error = 0, None
        if store is not None:
            try:
                merge_detail(saved, store, params.run_time)
                persisted = kept
            except Exception as exc:  # the audit is written before the failure is raised
                error = exc

    audit = audit_row(params, counters, kept, p90, persisted)
    append_load_log(spark, report, audit)
    report.replace(AUDIT_TABLE, audit_frame(spark, audit))
    report.publish()
    if error is not None:
        raise error
    return RefreshResult(publish_columns(saved), audit)


def refresh_by_year(
    feed: DataFrame, dimension: DataFrame, folder: str, params: ReportParams, store: StoredFactTable
) -> DataFrame:
    """Repeat the refreshes of past year ends into one folder; returns its load log.

    For each UTC year in which records arrived, one refresh runs over all
    records received by its end. A rejected merge is logged with no rows
    persisted, and the next year follows. Records are parsed once for all runs.
    """
    spark = feed.sparkSession
    feed = materialize(parsed_records(feed), "parsed")
    arrivals = feed.select(F.year(utc_date("received_at")).alias("year")).distinct().orderBy("year")
    for year in [row["year"] for row in arrivals.collect()]:
        end = dt.datetime(year + 1, 1, 1)
        received = feed.where(F.col("received_at") < F.lit(end.replace(tzinfo=dt.timezone.utc)))
        try:
            refresh_all(received, dimension, folder, replace(params, run_time=end), store, parsed=True)
        except LoadRejected:
            continue
    return _load_log(spark, ReportTables(spark, folder))


def _load_log(spark: SparkSession, report: ReportTables) -> DataFrame:
    """All load-log records of a report; none before its first refresh."""
    if LOAD_LOG_TABLE not in report:
        return spark.createDataFrame([], LOAD_LOG_SCHEMA)
    return report.read(LOAD_LOG_TABLE)


PUBLISHED_TABLES = [
    DETAIL_TABLE,
    TOP_INSURERS_TABLE,
    TOP_PROCEDURES_TABLE,
    DASHBOARD_TABLE,
    PIVOT_TABLE,
    DIMENSION_TABLE,
    AUDIT_TABLE,
    LOAD_LOG_TABLE,
]


def published_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table of a report folder: its name and row count."""
    report = ReportTables(spark, folder)
    counts = [report.read(name).select(F.lit(name).alias("tabela")) for name in PUBLISHED_TABLES]
    union = counts[0]
    for part in counts[1:]:
        union = union.unionByName(part)
    return union.groupBy("tabela").agg(F.count(F.lit(1)).cast("bigint").alias("linhas"))


def read_saved_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The saved enriched detail; raises DetailUnavailable if absent or empty."""
    report = ReportTables(spark, folder)
    if DETAIL_TABLE not in report:
        raise DetailUnavailable(f"no saved detail in {folder}")
    detail = report.read(DETAIL_TABLE)
    if detail.isEmpty():
        raise DetailUnavailable(f"the saved detail in {folder} has no rows")
    return detail


def refresh_dashboard(spark: SparkSession, folder: str, top_n: int = 5) -> DataFrame:
    """Rebuild the dashboard table from the saved detail and overwrite it."""
    detail = read_saved_detail(spark, folder)
    report = ReportDraft(spark, folder)
    dashboard = report.replace(DASHBOARD_TABLE, reports.dashboard_series(detail, top_n))
    report.publish()
    return dashboard


def refresh_rankings(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Rebuild both revenue rankings from the saved detail, one table each, published together."""
    detail = read_saved_detail(spark, folder)
    report = ReportDraft(spark, folder)
    insurers = report.replace(TOP_INSURERS_TABLE, reports.top_insurers(detail, n))
    procedures = report.replace(TOP_PROCEDURES_TABLE, reports.top_procedures(detail, n))
    report.publish()
    return insurers.select(
        F.lit("Operadora").alias("ranking"), "posicao", F.col("Operadora").alias("chave"), "Receita"
    ).unionByName(
        procedures.select(
            F.lit("Procedimento").alias("ranking"), "posicao", F.col("Procedimento").alias("chave"), "Receita"
        )
    )
