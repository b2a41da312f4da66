"""Jobs that start from a landing folder of raw feed files.

Each file is parsed once, in its own dialect, and written as Parquet under
the checkpoint folder; everything after that reads columns, not text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from visitledger.operators.dedup import IGNORE_CASE
from visitledger.operators.mapping import map_values_lookup
from visitledger.operators.store import misfit_reason, pending_changes, staged_rows, store_batch
from visitledger.plans.params import ReportParams
from visitledger.plans.report import RefreshResult, refresh_all
from visitledger.session import materialize, materialize_observed, small_tasks
from visitledger.sources.blobs import feed_records
from visitledger.sources.store import StoredFactTable


@dataclass(frozen=True)
class FileLoadReport:
    """Records read, records staged, staged rows set aside, and visits persisted."""

    rows_read: int
    rows_staged: int
    rows_quarantined: int
    rows_persisted: int


def canonical_values(visits: DataFrame, insurer_map: DataFrame) -> DataFrame:
    """Insurers by their canonical names, and 'PRC-0123' written as 'PRC0123'."""
    named = map_values_lookup(visits, insurer_map, "Operadora").drop("ambiguous")
    code = F.regexp_replace("Procedimento", "^PRC-([0-9]{4})$", "PRC$1")
    return named.withColumn("Procedimento", code)


def refresh_from_files(
    files: DataFrame,
    dimension: DataFrame,
    insurer_map: DataFrame,
    folder: str,
    params: ReportParams,
    delimiters: dict[str, str] | Column | None = None,
) -> RefreshResult:
    """Full report refresh into ``folder`` from raw feed files.

    ``files`` is a listing as ``list_landing`` gives it; ``delimiters`` is
    that of ``feed_records``. The saved detail keeps each record's extra
    fields. Nothing is merged into the stored fact.
    """
    feed = materialize(feed_records(files, delimiters), "feed")
    recode = lambda visits: canonical_values(visits, insurer_map)
    return refresh_all(feed, dimension, folder, params, recode=recode, keep=["extras"])


def set_aside_misfits(feed: DataFrame, quarantine: str, customer_type: str = "bigint") -> tuple[DataFrame, dict]:
    """Staged rows that the stored fact can hold, and how many rows were staged and set aside.

    The others are written to the new folder ``quarantine`` with their file,
    line and reason (``motivo``).
    """
    staged, counts = materialize_observed(
        staged_rows(feed).withColumn("motivo", misfit_reason(customer_type)),
        "staged",
        {"rows": F.count(F.lit(1)), "misfits": F.count("motivo")},
    )
    staged.where("motivo is not null").write.parquet(quarantine)
    return staged.where("motivo is null").drop("motivo"), counts


def database_change_set(feed: DataFrame, table: DataFrame, quarantine: str, collation: str = IGNORE_CASE) -> DataFrame:
    """The inserts and updates that bring a database's visit table up to date with the feed.

    ``table`` is the present content of the database table, whose customer ids
    have 32 bits and whose keys compare by ``collation``. See ``pending_changes``
    for the rows returned and ``set_aside_misfits`` for ``quarantine``.
    """
    fitting, _ = set_aside_misfits(feed, quarantine, "int")
    changes = pending_changes(table, store_batch(fitting, collation=collation), collation)
    return changes.withColumn("ClienteId", F.col("ClienteId").cast("int"))


def load_from_files(
    files: DataFrame,
    store: StoredFactTable,
    quarantine: str,
    run_time: dt.datetime,
    delimiters: dict[str, str] | Column | None = None,
) -> FileLoadReport:
    """Merge raw feed files into the stored fact by the loader rules.

    Staged rows that the store cannot hold are written to the new folder
    ``quarantine`` with their file, line and reason (``motivo``). They are set
    aside before the last row of each visit is chosen, so they never displace
    a row that fits.
    """
    read = Observation("records")
    feed = feed_records(files, delimiters).observe(read, F.count(F.lit(1)).alias("rows"))
    fitting, counts = set_aside_misfits(feed, quarantine)
    with small_tasks(files.sparkSession, counts["rows"]):
        last = store_batch(fitting, collation=store.collation)
        batch, persisted = materialize_observed(last, "batch", {"rows": F.count(F.lit(1))})
    store.merge(batch, run_time)
    return FileLoadReport(read.get["rows"], counts["rows"], counts["misfits"], persisted["rows"])
