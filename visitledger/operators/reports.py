"""Revenue reports over the enriched visit detail and over the stored fact.

Aggregations are partial-then-final hash aggregates, so each map task
combines its rows before the shuffle and hot keys cost no more than cold
ones. Top-k reports sort only the aggregated groups and take k
(``TakeOrderedAndProject``). Pivots are returned in long form; their grid is
built from the distinct months (a calendar-bounded list) times the observed
series, which is exactly the size of the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitledger.functions.dates import month_label, month_start
from visitledger.functions.text import label_null
from visitledger.operators.filters import filter_optional_range
from visitledger.session import materialize

SUM_TYPE = "decimal(28,4)"
STORED_SUM_TYPE = "decimal(28,2)"

# Separator of a customer series key: space, en dash (U+2013), space.
SERIES_SEPARATOR = " – "

# Largest number of top series joined by broadcast.
TOP_BROADCAST_ROWS = 100_000


def series_key(customer: str = "ClienteId", segment: str = "Segmento") -> Column:
    """Customer series key such as '15 – Premium'; nulls shown as 'N/A'."""
    return F.concat(label_null(customer), F.lit(SERIES_SEPARATOR), label_null(segment))


def group_key(group: str) -> Column:
    """Series key of a dashboard grouping."""
    if group == "ClienteIdSegmento":
        return series_key()
    if group in ("ClienteId", "Operadora", "Procedimento"):
        return label_null(group)
    raise ValueError(f"unknown series grouping: {group}")


def ranked_top(df: DataFrame, key: str, value: str, n: int, sum_type: str = SUM_TYPE) -> DataFrame:
    """The n keys with the largest sum of ``value``.

    Order: sum descending with a null sum last, ties by key ascending with a
    null key first. ``posicao`` is the 1-based place.
    """
    order = [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()]
    sums = df.groupBy(key).agg(F.sum(value).cast(sum_type).alias(value))
    top = sums.orderBy(*order).limit(n)
    place = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(place.alias("posicao"), key, value)


def top_insurers(detail: DataFrame, n: int = 20) -> DataFrame:
    return ranked_top(detail, "Operadora", "Receita", n)


def top_procedures(detail: DataFrame, n: int = 20) -> DataFrame:
    return ranked_top(detail, "Procedimento", "Receita", n)


def _distinct_months(df: DataFrame) -> list[str]:
    """Distinct month labels; at most twelve per calendar year of data."""
    return sorted(r[0] for r in df.select("Mes").distinct().collect() if r[0] is not None)


def _month_grid(series: DataFrame, months: list[str]) -> DataFrame:
    """Every series row repeated once per month, as column ``Mes``."""
    month_array = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<string>")
    return series.withColumn("Mes", F.explode(month_array))


def pivot_month_category_insurer(detail: DataFrame) -> DataFrame:
    """Revenue per month and (Categoria, Operadora) pair, gaps as 0, long form."""
    keyed = detail.select(
        month_label("Data").alias("Mes"),
        label_null("Categoria").alias("Categoria"),
        label_null("Operadora").alias("Operadora"),
        "Receita",
    )
    sums = materialize(keyed.groupBy("Mes", "Categoria", "Operadora").agg(F.sum("Receita").alias("Receita")), "pivot")
    months = _distinct_months(sums)
    grid = _month_grid(sums.select("Categoria", "Operadora").distinct(), months)
    return grid.join(sums, ["Mes", "Categoria", "Operadora"], "left").select(
        "Mes", "Categoria", "Operadora", F.coalesce("Receita", F.lit(0)).cast(SUM_TYPE).alias("Receita")
    )


def monthly_series_sums(detail: DataFrame) -> DataFrame:
    """Revenue per month and customer series key, written once.

    Its size is months x series, far below the detail's, and the dashboard,
    the top series and the customer pivot all finish from it.
    """
    keyed = detail.select(month_label("Data").alias("Mes"), series_key().alias("Chave"), "Receita")
    return materialize(keyed.groupBy("Mes", "Chave").agg(F.sum("Receita").alias("Receita")), "series")


def pivot_month_customer(detail: DataFrame) -> DataFrame:
    """Revenue per month and customer series key, gaps as 0, long form."""
    sums = monthly_series_sums(detail)
    months = _distinct_months(sums)
    grid = _month_grid(sums.select("Chave").distinct(), months)
    return grid.join(sums, ["Mes", "Chave"], "left").select(
        "Mes", "Chave", F.coalesce("Receita", F.lit(0)).cast(SUM_TYPE).alias("Receita")
    )


def top_series(detail: DataFrame, n: int = 5) -> DataFrame:
    """The n customer series with the most revenue over the whole period."""
    return ranked_top(detail.select(series_key().alias("Chave"), "Receita"), "Chave", "Receita", n)


def dashboard_series(detail: DataFrame, n: int = 5) -> DataFrame:
    """Per month: Total over all rows, then S1..Sn for the top series in rank order.

    The detail is aggregated once to month x series sums; the n top keys
    (the only rows that reach the driver) and the table come from those.
    Sk is null when fewer than k series exist.
    """
    sums = monthly_series_sums(detail)
    keys = [r["Chave"] for r in ranked_top(sums, "Chave", "Receita", n).orderBy("posicao").collect()]
    zero = F.lit(0).cast(SUM_TYPE)
    columns = [F.sum("Receita").cast(SUM_TYPE).alias("Total")]
    for k in range(n):
        if k < len(keys):
            hit = F.when(F.col("Chave") == F.lit(keys[k]), F.col("Receita")).otherwise(zero)
            columns.append(F.sum(hit).cast(SUM_TYPE).alias(f"S{k + 1}"))
        else:
            columns.append(F.lit(None).cast(SUM_TYPE).alias(f"S{k + 1}"))
    return sums.groupBy("Mes").agg(*columns).orderBy("Mes")


def dashboard_series_by(detail: DataFrame, group: str = "ClienteIdSegmento", n: int = 10) -> DataFrame:
    """Monthly dashboard in long form for any grouping and number of series."""
    keyed = detail.select(month_label("Data").alias("Mes"), group_key(group).alias("serie"), "Receita")
    per_month = materialize(keyed.groupBy("Mes", "serie").agg(F.sum("Receita").alias("Receita")), "series-by")
    totals = per_month.groupBy("Mes").agg(F.sum("Receita").cast(SUM_TYPE).alias("Total"))
    top = ranked_top(per_month, "serie", "Receita", n).select("posicao", "serie")
    if n <= TOP_BROADCAST_ROWS:
        top = F.broadcast(top)
    months = _distinct_months(totals)
    grid = _month_grid(top, months)
    return (
        grid.join(per_month, ["Mes", "serie"], "left")
        .join(totals, "Mes", "left")
        .select(
            "Mes",
            "posicao",
            "serie",
            F.coalesce("Receita", F.lit(0)).cast(SUM_TYPE).alias("Receita"),
            "Total",
        )
    )


def segment_revenue_share(detail: DataFrame) -> DataFrame:
    """Each segment's share of the month's revenue (null when the total is 0)."""
    sums = (
        detail.select(month_label("Data").alias("Mes"), label_null("Segmento").alias("Segmento"), "Receita")
        .groupBy("Mes", "Segmento")
        .agg(F.sum("Receita").cast(SUM_TYPE).alias("Receita"))
    )
    total = F.sum("Receita").over(Window.partitionBy("Mes"))
    share = F.when(total == 0, F.lit(None)).otherwise(F.col("Receita").cast("double") / total.cast("double"))
    return sums.select("Mes", "Segmento", "Receita", share.alias("share"))


def revenue_by_segment_and_state(detail: DataFrame) -> DataFrame:
    """Revenue and visit count per month, customer segment and state.

    Regional reporting beyond the top lists: one aggregation with map-side
    partial sums, so each task ships at most one row per group it saw and the
    result grows with months x segments x states, not with the visits. A
    missing segment or state is labelled 'N/A'.
    """
    return (
        detail.select(
            month_label("Data").alias("Mes"),
            label_null("Segmento").alias("Segmento"),
            label_null("UF").alias("UF"),
            "Receita",
        )
        .groupBy("Mes", "Segmento", "UF")
        .agg(
            F.sum("Receita").cast(SUM_TYPE).alias("Receita"),
            F.count(F.lit(1)).cast("bigint").alias("linhas"),
        )
    )


def revenue_subtotals(detail: DataFrame) -> DataFrame:
    """Revenue, rows and customers by month, segment and state, with all subtotals.

    ``nivel`` tells which columns a row totals: 4 for the month, 2 for the
    segment, 1 for the state, added up. It also tells a missing segment or
    state from a total, as both are null. An empty detail gives no rows.

    Customers are not additive, so rows are first summed by customer; only
    these sums are repeated for the eight levels.
    """
    by_customer = (
        detail.groupBy(month_label("Data").alias("Mes"), "Segmento", "UF", "ClienteId")
        .agg(F.sum("Receita").alias("Receita"), F.count(F.lit(1)).alias("linhas"))
    )
    return (
        by_customer.cube("Mes", "Segmento", "UF")
        .agg(
            F.grouping_id().cast("int").alias("nivel"),
            F.sum("Receita").cast(SUM_TYPE).alias("Receita"),
            F.sum("linhas").alias("linhas"),
            F.count_distinct("ClienteId").alias("clientes"),
        )
    )


def customer_revenue_history(detail: DataFrame) -> DataFrame:
    """Revenue and visits per customer series and year, with the series' span.

    Each row also carries the series' first and last visit month over the
    whole detail, so customers that start, stop or change segment show up
    by their span. The visits are aggregated to one row per series and year
    first (combined map-side, so a customer with a large share of the feed
    never lands whole in one task); the span is then a window over those
    few rows per series.
    """
    yearly = (
        detail.select(series_key().alias("Chave"), F.year("Data").alias("Ano"), "Data", "Receita")
        .groupBy("Chave", "Ano")
        .agg(
            F.sum("Receita").cast(SUM_TYPE).alias("Receita"),
            F.count(F.lit(1)).cast("bigint").alias("linhas"),
            F.min("Data").alias("_first"),
            F.max("Data").alias("_last"),
        )
    )
    series = Window.partitionBy("Chave")
    return yearly.select(
        "Chave",
        "Ano",
        "Receita",
        "linhas",
        month_label(F.min("_first").over(series)).alias("PrimeiroMes"),
        month_label(F.max("_last").over(series)).alias("UltimoMes"),
    )


def approx_distinct_customers(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and exact rows per month and insurer."""
    return (
        detail.select(month_label("Data").alias("Mes"), "Operadora", "ClienteId")
        .groupBy("Mes", "Operadora")
        .agg(
            F.approx_count_distinct("ClienteId", rsd).cast("bigint").alias("clientes"),
            F.count(F.lit(1)).cast("bigint").alias("linhas"),
        )
    )


# ---------------------------------------------------------------- stored fact


def monthly_revenue(stored: DataFrame) -> DataFrame:
    """Stored revenue per calendar month, the month as its first day."""
    return stored.groupBy(month_start("Data").alias("Mes")).agg(
        F.sum("Receita").cast(STORED_SUM_TYPE).alias("ReceitaTotal")
    )


def insurer_monthly_revenue(stored: DataFrame) -> DataFrame:
    """Stored revenue and rows per month and insurer."""
    return stored.groupBy(month_start("Data").alias("Mes"), "Operadora").agg(
        F.sum("Receita").cast(STORED_SUM_TYPE).alias("ReceitaTotal"),
        F.count(F.lit(1)).cast("bigint").alias("linhas"),
    )


def kpi_summary(stored: DataFrame, start=None, end=None) -> DataFrame:
    """Rows, revenue total and date range of the stored fact in a range."""
    selected = filter_optional_range(stored, start, end)
    return selected.agg(
        F.count(F.lit(1)).cast("bigint").alias("Linhas"),
        F.sum("Receita").cast(STORED_SUM_TYPE).alias("ReceitaTotal"),
        F.min("Data").alias("MinData"),
        F.max("Data").alias("MaxData"),
    )


def kpi_top(stored: DataFrame, key: str, start=None, end=None, n: int = 5) -> DataFrame:
    """Top n values of ``key`` by stored revenue within a date range."""
    selected = filter_optional_range(stored, start, end).select(key, "Receita")
    return ranked_top(selected, key, "Receita", n, STORED_SUM_TYPE)
