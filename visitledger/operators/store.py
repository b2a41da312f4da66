"""Staging and merging visits into the stored fact.

The merge is a full outer join of the stored rows with the staged rows on
the natural key (Data, ClienteId, Procedimento) with null-safe equality.
Both sides are unique on the key, so the join has no hot keys. New keys get
surrogate ids above the current maximum: rows are spread over hash buckets
of the key, each bucket's count gives its offset (one small collect of at
most ``buckets`` rows), and ``row_number`` within the bucket finishes the
numbering. Ids are therefore deterministic for the same input, which keeps
a recomputed task from handing out different ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import ntz_literal
from visitledger.operators.clean import normalize_for_load, project_for_storage
from visitledger.operators.dedup import feed_read_order, keep_last, visit_key
from visitledger.schema import KEY_COLUMNS, STAGING_COLUMNS, STORE_COLUMNS, STORE_WIDTHS

VALUE_COLUMNS = ["Operadora", "Categoria", "Qtde", "PrecoUnitario", "Receita"]


class LoadRejected(Exception):
    """A batch broke a constraint of the stored fact; nothing was written."""


def staged_rows(feed: DataFrame) -> DataFrame:
    """Loader-normalised feed records in the staging shape, with provenance."""
    keep = [c for c in ("file_name", "line_no", "source", "received_at") if c in feed.columns]
    return project_for_storage(normalize_for_load(feed, keep=keep), keep=keep)


def integer_customer(c: str = "ClienteId", kind: str = "bigint") -> Column:
    """Stored customer id: the stripped text as an integer ('' is 0)."""
    return F.when(F.col(c) == "", F.lit(0).cast(kind)).otherwise(F.col(c).try_cast(kind))


def unreadable_customer(kind: str = "bigint") -> Column:
    """True for a staged row whose customer id is given but not a number of this type."""
    return F.coalesce(F.col("ClienteId") != "", F.lit(False)) & integer_customer(kind=kind).isNull()


def store_batch(staged: DataFrame, order: Column | None = None, collation: str | None = None) -> DataFrame:
    """One staged row per stored key (integer customer id), the last in order.

    ``collation`` compares procedures as in ``visit_key``. Customers whose id is
    not a number stay apart by its text, in the column ``invalid_customer``; a
    load with any of them is rejected.
    """
    keyed = staged.withColumns(
        {"invalid_customer": F.when(unreadable_customer(), F.col("ClienteId")), "ClienteId": integer_customer()}
    )
    return keep_last(keyed, [*visit_key(collation), "invalid_customer"], order, combine_first=False)


def constraint_violations(staged: DataFrame) -> DataFrame:
    """Staged rows that would break key uniqueness or the stored text widths."""
    dups = (
        staged.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit("duplicate_key").alias("violation"),
            "Data",
            F.col("ClienteId").cast("string").alias("ClienteId"),
            "Procedimento",
            F.lit(None).cast("string").alias("coluna"),
            "n",
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
        )
    )
    has_provenance = "file_name" in staged.columns
    breaches = F.array_compact(
        F.array(
            *[
                F.when(F.length(c) > width, F.struct(F.lit(c).alias("coluna"), F.length(c).cast("bigint").alias("n")))
                for c, width in STORE_WIDTHS.items()
            ]
        )
    )
    too_wide = staged.withColumn("breach", F.explode(breaches)).select(
        F.lit("too_long").alias("violation"),
        "Data",
        F.col("ClienteId").cast("string").alias("ClienteId"),
        "Procedimento",
        "breach.coluna",
        "breach.n",
        (F.col("file_name") if has_provenance else F.lit(None)).cast("string").alias("file_name"),
        (F.col("line_no") if has_provenance else F.lit(None)).cast("bigint").alias("line_no"),
    )
    return dups.unionByName(too_wide)


def too_long() -> Column:
    """True for a staged row whose text exceeds a stored width."""
    cond = None
    for column, width in STORE_WIDTHS.items():
        part = F.coalesce(F.length(column) > width, F.lit(False))
        cond = part if cond is None else (cond | part)
    return cond


def misfit_reason(customer_type: str = "bigint") -> Column:
    """Why the store cannot hold a staged row; null when it can."""
    invalid = unreadable_customer(customer_type)
    return F.when(too_long(), F.lit("texto_longo")).when(invalid, F.lit("cliente_invalido"))


def width_violations(staged: DataFrame) -> DataFrame:
    """Staged rows whose text exceeds a stored width."""
    return staged.filter(too_long())


def batch_metrics() -> dict:
    """Counters gathered while a staged batch is written: rows, width breaches and unreadable customers."""
    return {
        "rows": F.count(F.lit(1)),
        "too_long": F.count_if(too_long()),
        "invalid_customers": F.count("invalid_customer"),
    }


def check_batch_metrics(metrics: dict) -> None:
    """Raise LoadRejected when the written batch has rows that the store cannot hold."""
    if metrics["too_long"]:
        raise LoadRejected("a staged text exceeds the stored column width")
    if metrics["invalid_customers"]:
        raise LoadRejected(f"{metrics['invalid_customers']} visits have a customer id that is not a number")


def check_constraints(staged: DataFrame, keys_unique: bool = False) -> None:
    """Raise LoadRejected when a staged key repeats or a text is too long.

    ``keys_unique`` skips the key check for batches built by keep-last.
    """
    if not width_violations(staged).isEmpty():
        raise LoadRejected("a staged text exceeds the stored column width")
    if keys_unique:
        return
    dups = staged.groupBy(*KEY_COLUMNS).count().filter(F.col("count") > 1)
    if not dups.isEmpty():
        raise LoadRejected("a natural key occurs more than once in the batch")


def same_key(left: DataFrame, right: DataFrame, collation: str | None = None) -> Column:
    """Whether rows of both sides have the same natural key; procedures are compared as in ``visit_key``."""
    cond = None
    for k in KEY_COLUMNS:
        sides = left[k], right[k]
        if collation and k == "Procedimento":
            sides = [F.collate(side, collation) for side in sides]
        part = sides[0].eqNullSafe(sides[1])
        cond = part if cond is None else (cond & part)
    return cond


def pending_changes(target: DataFrame, batch: DataFrame, collation: str | None = None) -> DataFrame:
    """The inserts and updates that bring a visit table up to date with a batch.

    ``batch`` has one row per key. A row that no stored key equals is an
    'insert' without Id. Each stored row that differs from the batch row of its
    key is an 'update' with its own Id and spelling of the procedure. Nothing is
    deleted, and applied changes leave none behind.
    """
    t, s = target.alias("t"), batch.alias("s")
    new = F.col("t.Data").isNull()  # staged visits have a date, and keys are equal
    differs = F.lit(False)
    for v in VALUE_COLUMNS:
        differs = differs | ~F.col(f"t.{v}").eqNullSafe(F.col(f"s.{v}"))
    code = F.when(new, F.col("s.Procedimento")).otherwise(F.col("t.Procedimento"))
    return (
        s.join(t, same_key(s, t, collation), "left")
        .where(new | differs)
        .select(
            F.when(new, "insert").otherwise("update").alias("acao"),
            "t.Id",
            *[(code if c == "Procedimento" else F.col(f"s.{c}")).alias(c) for c in STAGING_COLUMNS],
        )
    )


def merge_rows(target: DataFrame, batch: DataFrame, run_time: dt.datetime, collation: str | None = None) -> DataFrame:
    """Full outer join of stored and staged rows; new keys have a null Id.

    Matched rows take the staged values and the run time, keeping their Id and key;
    unmatched stored rows are unchanged. ``touched`` marks staged keys and
    ``status`` says whether a key is new, changed, unchanged or untouched.
    """
    t = target.select(*STORE_COLUMNS).withColumn("_in_t", F.lit(True)).alias("t")
    s = batch.select(*KEY_COLUMNS, *VALUE_COLUMNS).withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, same_key(t, s, collation), "full_outer")
    in_s = F.col("s._in_s").isNotNull()
    in_t = F.col("t._in_t").isNotNull()
    differs = None
    for v in VALUE_COLUMNS:
        part = ~F.col(f"t.{v}").eqNullSafe(F.col(f"s.{v}"))
        differs = part if differs is None else (differs | part)
    status = (
        F.when(in_s & ~in_t, F.lit("new"))
        .when(in_s & differs, F.lit("changed"))
        .when(in_s, F.lit("unchanged"))
        .otherwise(F.lit("untouched"))
    )
    pick = {c: F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")) for c in KEY_COLUMNS}
    pick |= {c: F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) for c in VALUE_COLUMNS}
    return joined.select(
        F.col("t.Id").alias("Id"),
        *[pick[c].alias(c) for c in STORE_COLUMNS if c in pick],
        F.when(in_s, ntz_literal(run_time)).otherwise(F.col("t.LoadDate")).alias("LoadDate"),
        in_s.alias("touched"),
        status.alias("status"),
    )


def assign_surrogate_ids(rows: DataFrame, start_after: int, buckets: int | None = None) -> DataFrame:
    """Give every row a distinct Id above ``start_after``, deterministically.

    Rows are hashed into buckets; a bucket's offset is the number of rows in
    the buckets before it (a running sum over at most ``buckets`` counts),
    and rows are numbered by key within their bucket. The counts and the
    numbering share one shuffle of the rows.
    """
    spark = rows.sparkSession
    buckets = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(buckets)).cast("int")
    with_bucket = rows.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets_df = F.broadcast(
        counts.select("_bucket", (F.lit(start_after) + F.coalesce(before, F.lit(0))).cast("bigint").alias("_offset"))
    )
    order = [F.col(k).asc_nulls_first() for k in KEY_COLUMNS]
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        with_bucket.join(offsets_df, "_bucket")
        .withColumn("Id", (F.col("_offset") + place).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def max_id(stored: DataFrame) -> int:
    value = stored.agg(F.max("Id")).first()[0]
    return int(value) if value is not None else 0


def finish_merge(merged: DataFrame, start_after: int) -> DataFrame:
    """Stored rows after a merge: existing Ids kept, new keys numbered."""
    existing = merged.filter(F.col("Id").isNotNull())
    inserted = assign_surrogate_ids(merged.filter(F.col("Id").isNull()).drop("Id"), start_after)
    return existing.unionByName(inserted.select(*existing.columns))


def merge_change_summary(target: DataFrame, batch: DataFrame) -> DataFrame:
    """How many keys a merge would insert, change, leave equal or not touch."""
    merged = merge_rows(target, batch, dt.datetime(1970, 1, 1))
    return merged.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("linhas"))


def new_rows_for_append(batch: DataFrame, start_after: int, run_time: dt.datetime) -> DataFrame:
    """Staged rows as stored rows with new Ids and the load time."""
    rows = batch.select(*KEY_COLUMNS, *VALUE_COLUMNS)
    with_ids = assign_surrogate_ids(rows, start_after)
    return with_ids.withColumn("LoadDate", ntz_literal(run_time)).select(*STORE_COLUMNS)
