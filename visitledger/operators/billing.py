"""Reports on how the feed corrects itself: restated and expected revenue, double billing, sources that disagree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import month_label, utc_month_label
from visitledger.functions.text import WHITESPACE
from visitledger.operators.dedup import feed_read_order, stream_order
from visitledger.schema import KEY_COLUMNS


def revenue_restatement(records: DataFrame) -> DataFrame:
    """Revenue of each visit month as it was known after each arrival month.

    ``records`` are cleaned and filtered, not deduplicated. A visit counts with
    the last record received so far. ``Novas`` is the revenue of visits first
    received in the arrival month ``Chegada``; ``Correcoes`` is what its records
    changed in visits received earlier; ``Receita`` is the running total.

    A visit's records are reduced to one per arrival month before they are
    compared, in the map tasks already, so one that is re-sent often stays small.
    """
    monthly = records.groupBy(*KEY_COLUMNS, utc_month_label("received_at").alias("Chegada")).agg(
        F.coalesce(F.max_by("Receita", stream_order()), F.lit(0)).alias("valor")
    )
    before = F.lag("valor").over(Window.partitionBy(*KEY_COLUMNS).orderBy("Chegada"))
    changes = monthly.withColumn("antes", before).groupBy(month_label("Data").alias("Mes"), "Chegada").agg(
        F.coalesce(F.sum(F.when(F.col("antes").isNull(), F.col("valor"))), F.lit(0)).alias("Novas"),
        F.coalesce(F.sum(F.col("valor") - F.col("antes")), F.lit(0)).alias("Correcoes"),
    )
    so_far = Window.partitionBy("Mes").orderBy("Chegada").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum(F.col("Novas") + F.col("Correcoes")).over(so_far)
    amounts = {"Receita": known, "Novas": F.col("Novas"), "Correcoes": F.col("Correcoes")}
    return changes.select("Mes", "Chegada", *[v.cast("decimal(28,4)").alias(c) for c, v in amounts.items()])


def expected_revenue(restated: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What each month's revenue will come to once its late and corrected visits are in.

    ``restated`` is the result of ``revenue_restatement``. The estimate is made
    at the end of month ``last``, for every month from ``first`` on (chain
    ladder): a month's known revenue grows with age as that of the months
    before it did. ``Conhecida`` is the revenue known then, ``Prevista`` the
    estimate and ``Final`` the revenue known after all records. A month without
    revenue at some age in any earlier month is taken not to grow at that age.

    Only sums by month and arrival month are compared, so the tables here have
    at most one row for each pair of months.
    """
    spark = restated.sparkSession
    ages = (last.year - first.year) * 12 + last.month - first.month
    months = spark.range(ages + 1).select(
        F.add_months(F.lit(first), F.col("id").cast("int")).alias("inicio"), (F.lit(ages) - F.col("id")).alias("idade")
    )
    months = months.withColumn("Mes", month_label("inicio"))
    changes = restated.select("Mes", "Chegada", (F.col("Novas") + F.col("Correcoes")).alias("valor"))
    reached = months.select("*", F.explode(F.sequence(F.lit(0), "idade")).alias("k"))
    reached = reached.withColumn("ate", month_label(F.add_months("inicio", F.col("k").cast("int"))))
    arrived = changes.withColumnsRenamed({"Mes": "_mes"})
    known = (
        reached.join(arrived, (F.col("Mes") == F.col("_mes")) & (F.col("Chegada") <= F.col("ate")), "left")
        .groupBy("Mes", "idade", "k")
        .agg(F.coalesce(F.sum("valor"), F.lit(0)).alias("valor"))
    )
    following = F.lead("valor").over(Window.partitionBy("Mes").orderBy("k"))
    growth = (
        known.withColumn("depois", following)
        .where("k < idade")
        .groupBy("k")
        .agg(F.sum("valor").cast("double").alias("antes"), F.sum("depois").cast("double").alias("depois"))
        .select(F.col("k").alias("_k"), F.when(F.col("antes") == 0, 1.0).otherwise(F.col("depois") / F.col("antes")).alias("fator"))
    )
    final = changes.groupBy(F.col("Mes").alias("_mes")).agg(F.sum("valor").alias("final"))
    return (
        known.where("k = idade")
        .join(growth, F.col("_k") >= F.col("idade"), "left")
        .groupBy("Mes", "valor")
        .agg(F.array_sort(F.collect_list(F.when(F.col("_k").isNotNull(), F.struct("_k", "fator")))).alias("fatores"))
        .withColumn("fator", F.aggregate("fatores", F.lit(1.0), lambda product, step: product * step["fator"]))
        .join(final, F.col("Mes") == F.col("_mes"), "left")
        .select(
            "Mes",
            F.col("valor").cast("decimal(28,4)").alias("Conhecida"),
            (F.col("valor").cast("double") * F.col("fator")).alias("Prevista"),
            F.coalesce("final", F.lit(0)).cast("decimal(28,4)").alias("Final"),
        )
    )


def _same_visit() -> dict[str, Column]:
    """Customer number and procedure code however they are spelled; null where a row can match no other."""
    code = F.translate(F.lower("Procedimento"), WHITESPACE + "-", "")
    comparable = F.col("ClienteId").rlike("^[0-9]+$") & (code != "")
    return {
        "_cliente": F.when(comparable, F.ltrim("ClienteId", F.lit("0"))),
        "_codigo": F.when(comparable, code),
    }


def reconcile_sources(visits: DataFrame, left: str = "sigsaude", right: str = "operadoras") -> DataFrame:
    """Visits as billed by one source and as reported by another, side by side.

    ``visits`` are cleaned, not deduplicated. They are matched as in
    ``double_billed_visits``; a row that can match no other is a visit of its
    own. A source's last row of a visit, by file and line, counts. Returns each
    side's row and revenue, ``situacao`` ('igual', 'divergente', or 'so_' and the
    only source) and ``diferenca``, the right side's revenue less the left one's.

    Both sides come from one aggregation, which starts in the map tasks, so a
    visit that is re-sent often stays small.
    """
    keyed = visits.where(F.col("source").isin(left, right)).withColumns(_same_visit())
    alone = F.when(F.col("_codigo").isNull(), F.struct("file_name", "line_no"))
    place = F.struct("file_name", "line_no")
    row = F.struct("file_name", "line_no", "Receita")
    sides = keyed.groupBy("Data", "_cliente", "_codigo", alone.alias("_alone")).agg(
        *[F.max_by(row, F.when(F.col("source") == side, place)).alias(f"_{side}") for side in (left, right)]
    )
    ours, theirs = (F.col(f"_{side}.Receita") for side in (left, right))
    status = (
        F.when(F.col(f"_{right}").isNull(), f"so_{left}")
        .when(F.col(f"_{left}").isNull(), f"so_{right}")
        .when(ours.eqNullSafe(theirs), "igual")
        .otherwise("divergente")
    )
    return sides.select(
        "Data",
        *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in (left, right) for c in ("file_name", "line_no", "Receita")],
        status.alias("situacao"),
        (F.coalesce(theirs, F.lit(0)) - F.coalesce(ours, F.lit(0))).cast("decimal(19,4)").alias("diferenca"),
    )


def double_billed_visits(visits: DataFrame) -> DataFrame:
    """Surplus billings of visits whose customer or procedure is spelled in several ways.

    ``visits`` are deduplicated. Customers are equal by number, procedures by
    their letters and digits in any case. The last row of a visit in read order
    is the valid one, named in ``valida_file_name`` and ``valida_line_no``; each
    other row is returned. Rows without a numeric customer or a procedure match
    no other.
    """
    comparable = visits.withColumns(_same_visit()).where("_codigo is not null")
    # Rows of one visit differ in spelling, so there are only a few of them.
    spellings = Window.partitionBy("Data", "_cliente", "_codigo").orderBy(feed_read_order().desc())
    ranked = comparable.withColumns(
        {
            "_place": F.row_number().over(spellings),
            "valida_file_name": F.first("file_name").over(spellings),
            "valida_line_no": F.first("line_no").over(spellings),
        }
    )
    return ranked.where("_place > 1").select(
        "file_name", "line_no", *KEY_COLUMNS, "Receita", "valida_file_name", "valida_line_no"
    )
