"""Value recoding through from-to maps.

A map table (``De``, ``Para``) is matched on the normal form of ``De``
(stripped, lower-cased). A normal form whose entries name more than one
``Para`` is ambiguous and is never applied, only reported. Map tables are
configuration-sized; they are broadcast after a row-count check and joined
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitledger.functions.text import normal_form
from visitledger.session import materialize

# Largest map, in entries, that is broadcast to every task.
MAP_BROADCAST_ROWS = 1_000_000

# Chain resolution checkpoints its state every this many steps.
CHAIN_CHECKPOINT_EVERY = 8


def _maybe_broadcast(df: DataFrame, rows: int | None = None) -> DataFrame:
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= MAP_BROADCAST_ROWS else df


def map_entries(mapping: DataFrame) -> DataFrame:
    """One row per normal form: its target and whether it is ambiguous."""
    entries = mapping.filter(F.col("De").isNotNull() & F.col("Para").isNotNull()).select(
        normal_form("De").alias("chave"), F.col("Para")
    )
    return entries.groupBy("chave").agg(
        F.min("Para").alias("Para"),
        (F.count_distinct("Para") > 1).alias("ambiguous"),
    )


def ambiguous_map_keys(mapping: DataFrame) -> DataFrame:
    """Normal forms that map to more than one target, with their targets."""
    entries = mapping.filter(F.col("De").isNotNull() & F.col("Para").isNotNull()).select(
        normal_form("De").alias("chave"), F.col("Para")
    )
    return (
        entries.groupBy("chave")
        .agg(F.sort_array(F.collect_set("Para")).alias("destinos"))
        .filter(F.size("destinos") > 1)
    )


def map_values_lookup(df: DataFrame, mapping: DataFrame, column: str = "Operadora") -> DataFrame:
    """Recode ``column`` through the map; unmapped and ambiguous values stay.

    Adds ``ambiguous`` (true when the value's normal form is ambiguous).
    """
    entries = _maybe_broadcast(map_entries(mapping).withColumnRenamed("chave", "_nf"))
    joined = df.withColumn("_nf", normal_form(column)).join(entries, "_nf", "left")
    ambiguous = F.coalesce(F.col("ambiguous"), F.lit(False))
    recoded = F.when(F.col("Para").isNotNull() & ~ambiguous, F.col("Para")).otherwise(F.col(column))
    out = [recoded.alias(column) if c == column else F.col(c) for c in df.columns]
    return joined.select(*out, ambiguous.alias("ambiguous"))


def map_values_inline(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace exact matches of ``column`` by the literal map's values.

    Matching is exact (case and white space significant); null stays null;
    a replaced value is not looked up again.
    """
    spark = df.sparkSession
    if not mapping:
        return df
    pairs = spark.createDataFrame(sorted(mapping.items()), "_from string, _to string")
    pairs = _maybe_broadcast(pairs, len(mapping))
    joined = df.join(pairs, df[column] == pairs["_from"], "left")
    out = [F.coalesce(F.col("_to"), df[column]).alias(column) if c == column else df[c] for c in df.columns]
    return joined.select(*out)


def resolve_map_chains(mapping: DataFrame) -> DataFrame:
    """Follow map chains to their final target.

    From each unambiguous normal form, replace the value by its target and
    repeat with the target's normal form while that has an unambiguous entry
    and differs from the current one. ``passos`` counts replacements; when a
    normal form would repeat, ``ciclo`` is true and the chain stops at the
    value reached before the repeat. Every step adds a new normal form to the
    path, so the loop ends after at most as many steps as there are entries.
    """
    entries = map_entries(mapping).filter(~F.col("ambiguous")).select("chave", "Para")
    entries = _maybe_broadcast(materialize(entries, "map-entries"))
    lookup = entries.select(F.col("chave").alias("_next"), F.col("Para").alias("_target"))
    state = entries.select(
        "chave",
        F.col("Para").alias("final"),
        F.lit(1).alias("passos"),
        F.array("chave").alias("_seen"),
        F.col("chave").alias("_current"),
        F.lit(False).alias("ciclo"),
        F.lit(True).alias("_active"),
    )
    step = 0
    while state.filter("_active").limit(1).count() > 0:
        step += 1
        probe = state.withColumn("_next", normal_form("final")).join(lookup, "_next", "left")
        has_entry = F.coalesce(
            F.col("_active") & F.col("_target").isNotNull() & (F.col("_next") != F.col("_current")), F.lit(False)
        )
        repeats = has_entry & F.array_contains("_seen", F.col("_next"))
        advance = has_entry & ~repeats
        state = probe.select(
            "chave",
            F.when(advance, F.col("_target")).otherwise(F.col("final")).alias("final"),
            F.when(advance, F.col("passos") + 1).otherwise(F.col("passos")).alias("passos"),
            F.when(advance, F.array_append("_seen", F.col("_next"))).otherwise(F.col("_seen")).alias("_seen"),
            F.when(advance, F.col("_next")).otherwise(F.col("_current")).alias("_current"),
            (F.col("ciclo") | repeats).alias("ciclo"),
            advance.alias("_active"),
        )
        if step % CHAIN_CHECKPOINT_EVERY == 0:
            state = materialize(state, "map-chains")
    return state.select("chave", "final", F.col("passos").cast("int"), "ciclo")
