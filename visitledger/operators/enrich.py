"""Segment enrichment and the high-value flag.

The dimension join is a left equi-join on the stripped customer id. The
dimension is broadcast only after its row count is checked against a bound;
above it the join is salted, so a customer holding a large share of the
visits spreads over several tasks (adaptive skew-join handling remains on
as a second guard).

The 90th percentile is exact with linear interpolation. ``percentile`` would
gather every distinct value in one task, so instead the two needed ranks are
bracketed with ``percentile_approx``, the rows below the bracket are counted,
and only the values inside the bracket (a bounded number) are ranked on the
driver. The bracket is narrowed until it is small enough.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension, in rows, that is broadcast to every task.
DIMENSION_BROADCAST_ROWS = 2_000_000

# Salts of the dimension join when the dimension is too large to broadcast.
JOIN_SALTS = 16

# Largest number of distinct values brought to the driver to finish a
# percentile; wider brackets are narrowed on the cluster first.
PERCENTILE_BRACKET_VALUES = 200_000

# Accuracy of percentile_approx while narrowing (rank error <= n / accuracy).
PERCENTILE_ACCURACY = 10_000

# Each narrowing step shrinks the bracket by about accuracy / 4, so a few
# steps suffice for any input size; the bound only guards against a loop.
MAX_NARROWING_STEPS = 64

P90_TYPE = "decimal(38,6)"


def enrich_dimension(
    visits: DataFrame,
    dimension: DataFrame,
    broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
    salts: int = JOIN_SALTS,
) -> DataFrame:
    """Left join of visits with the customer dimension on ClienteId.

    Every match gives one row, so a customer listed twice doubles its visits;
    unmatched visits and null ids get a null Segmento.

    A dimension within ``broadcast_rows`` (checked by counting it) is
    broadcast. A larger one is joined on (ClienteId, salt): each visit gets a
    salt from a hash of its columns and every dimension row is repeated once
    per salt, so one customer's visits spread over ``salts`` join tasks.
    """
    dim = dimension.select("ClienteId", "Segmento").filter(F.col("ClienteId").isNotNull())
    if dim.count() <= broadcast_rows:
        joined = visits.join(F.broadcast(dim), on="ClienteId", how="left")
        return joined.select(*visits.columns, "Segmento")
    hashable = [f.name for f in visits.schema if not isinstance(f.dataType, T.MapType)]
    salt = F.pmod(F.xxhash64(*hashable), F.lit(salts)).cast("int")
    salted_visits = visits.withColumn("_salt", salt)
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = salted_visits.join(salted_dim, on=["ClienteId", "_salt"], how="left")
    return joined.select(*visits.columns, "Segmento")


def values_at_ranks(values: DataFrame, lo_rank: int, hi_rank: int, n: int) -> tuple[Decimal, Decimal]:
    """Values at 0-based ranks lo_rank <= hi_rank of one column ``v`` of n rows."""
    lo_val, hi_val = None, None  # bracket bounds (inclusive); None = open
    below = 0  # rows strictly below the bracket
    inside = n
    margin_factor = 2
    for _ in range(MAX_NARROWING_STEPS):
        bracket = values
        if lo_val is not None:
            bracket = bracket.filter(F.col("v") >= F.lit(lo_val))
        if hi_val is not None:
            bracket = bracket.filter(F.col("v") <= F.lit(hi_val))
        if lo_val is not None and lo_val == hi_val:
            return lo_val, lo_val
        small = inside <= PERCENTILE_BRACKET_VALUES
        if not small:
            distinct = bracket.agg(F.approx_count_distinct("v", 0.05).alias("d")).first()["d"]
            small = distinct * 1.2 <= PERCENTILE_BRACKET_VALUES
        if small:
            counts = bracket.groupBy("v").count().orderBy("v").collect()
            seen = below
            found = {}
            for row in counts:
                nxt = seen + row["count"]
                for r in (lo_rank, hi_rank):
                    if r not in found and seen <= r < nxt:
                        found[r] = row["v"]
                seen = nxt
            return found[lo_rank], found[hi_rank]
        margin = margin_factor * math.ceil(inside / PERCENTILE_ACCURACY) + 1
        lo_target = max(lo_rank - below - margin, 0)
        hi_target = min(hi_rank - below + margin, inside - 1)
        denom = max(inside - 1, 1)
        approx = bracket.agg(
            F.percentile_approx("v", [lo_target / denom, hi_target / denom], PERCENTILE_ACCURACY).alias("q")
        ).first()["q"]
        new_lo, new_hi = approx[0], approx[1]
        stats = values.agg(
            F.count_if(F.col("v") < F.lit(new_lo)).alias("below"),
            F.count_if((F.col("v") >= F.lit(new_lo)) & (F.col("v") <= F.lit(new_hi))).alias("inside"),
        ).first()
        if stats["below"] <= lo_rank and stats["below"] + stats["inside"] > hi_rank:
            if stats["inside"] >= inside and new_lo == lo_val and new_hi == hi_val:
                margin_factor *= 2
            lo_val, hi_val = new_lo, new_hi
            below, inside = stats["below"], stats["inside"]
        else:
            margin_factor *= 4
    raise RuntimeError("percentile bracket did not narrow; input changed during the computation?")


def exact_percentile(df: DataFrame, column: str = "Receita", p: str | float = "0.9") -> Decimal:
    """Exact, linearly interpolated quantile; nulls count as 0; no rows gives 0."""
    values = df.select(F.coalesce(F.col(column), F.lit(0)).alias("v"))
    n = values.count()
    if n == 0:
        return Decimal(0)
    h = Fraction(str(p)) * (n - 1)
    lo_rank = math.floor(h)
    hi_rank = math.ceil(h)
    v_lo, v_hi = values_at_ranks(values, lo_rank, hi_rank, n)
    return interpolate(v_lo, v_hi, h - lo_rank)


def interpolate(low: Decimal, high: Decimal, share: Fraction) -> Decimal:
    """The value ``share`` of the way from ``low`` to ``high``, to six places."""
    result = Decimal(low) + (Decimal(high) - Decimal(low)) * Decimal(share.numerator) / Decimal(share.denominator)
    return result.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def flag_high_value(df: DataFrame, threshold: Decimal, column: str = "Receita") -> DataFrame:
    """AltoValor = 1 when the value (null as 0) reaches the threshold; ties flagged."""
    reaches = F.coalesce(F.col(column), F.lit(0)) >= F.lit(threshold).cast(P90_TYPE)
    return df.withColumn("AltoValor", F.when(reaches, F.lit(1)).otherwise(F.lit(0)))


def approx_percentile(df: DataFrame, column: str = "Receita", p: float = 0.9, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantile and the exact count of rows reaching it.

    The quantile is a value of the input whose rank is within n / accuracy of
    p x n; one pass computes it and a second counts the flagged rows.
    """
    values = df.select(F.coalesce(F.col(column), F.lit(0)).alias("v"))
    q = values.agg(F.percentile_approx("v", p, accuracy).alias("q")).first()["q"]
    spark = df.sparkSession
    if q is None:
        return spark.createDataFrame([(Decimal(0), 0)], f"P90 {P90_TYPE}, flagged bigint")
    flagged = values.agg(F.count_if(F.col("v") >= F.lit(q)).alias("flagged"))
    return flagged.select(F.lit(q).cast(P90_TYPE).alias("P90"), F.col("flagged").cast("bigint"))
