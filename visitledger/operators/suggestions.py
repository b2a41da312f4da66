"""Suggest canonical names for spellings that a from-to map does not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.functions.text import normal_form, strip
from visitledger.operators.mapping import map_entries
from visitledger.session import materialize

# Texts that stand for a missing name.
NO_NAMES = ["", "NA", "N/A", "NULL"]


def _pairs_of_letters(text: str) -> Column:
    """Each two neighbouring characters, the ends counting as characters too."""
    padded = F.concat(F.lit("\x02"), F.col(text), F.lit("\x03"))
    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda at: F.substring(padded, at, F.lit(2)))
    )


def suggest_names(values: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """The closest names for each uncovered spelling of ``column``; ties give several rows.

    Names are the map's targets. A spelling is covered if it is a name or its
    normal form has a map entry. ``distancia`` is the edit distance between
    normal forms, ``linhas`` the number of rows with the spelling.

    Texts are compared only if they share two neighbouring letters. Where such
    a name is not near enough to rule out all others, those whose length allows
    a smaller or equal distance are compared as well, so no closer name is missed.
    """
    named = lambda text: text.isNotNull() & ~text.isin(NO_NAMES)
    names = mapping.select(strip("Para").alias("sugestao")).where(named(F.col("sugestao"))).distinct()
    names = materialize(names.withColumn("name", normal_form("sugestao")), "names")
    shortest = names.agg(F.min(F.length("name"))).first()[0]
    if shortest is None:
        shortest = 0
    spellings = values.groupBy(strip(column).alias(column)).agg(F.count(F.lit(1)).alias("linhas"))
    uncovered = (
        spellings.where(named(F.col(column)))
        .join(names, F.col(column) == F.col("sugestao"), "left_anti")
        .withColumn("spelling", normal_form(column))
        .join(map_entries(mapping), F.col("spelling") == F.col("chave"), "left_anti")
    )
    uncovered = materialize(uncovered, "spellings")

    distance = F.levenshtein("spelling", "name").alias("distancia")
    found = [column, "linhas", "spelling", "sugestao", distance]
    near = (
        uncovered.withColumn("letters", F.explode(_pairs_of_letters("spelling")))
        .join(names.withColumn("letters", F.explode(_pairs_of_letters("name"))), "letters")
        .select(column, "linhas", "spelling", "sugestao", "name")
        .distinct()
        .select(*found)
    )
    near = materialize(near, "near-names")
    best = near.groupBy(F.col(column).alias("of")).agg(F.min("distancia").alias("best"))
    # Each edit touches two pairs of letters, so texts that share none are at least half their length apart.
    # No distance exceeds the longer text's length.
    reach = F.coalesce("best", F.greatest(F.length("spelling"), F.lit(shortest)))
    unsure = uncovered.join(best, F.col(column) == F.col("of"), "left").where(2 * reach > F.length("spelling"))
    lengths = F.sequence(F.greatest(F.length("spelling") - reach, F.lit(0)), F.length("spelling") + reach)
    far = unsure.withColumn("length", F.explode(lengths)).join(names.withColumn("length", F.length("name")), "length")
    every = near.union(far.select(*found)).distinct()
    least = every.groupBy(F.col(column).alias("of")).agg(F.min("distancia").alias("least"))
    closest = every.join(least, (F.col(column) == F.col("of")) & (F.col("distancia") == F.col("least")))
    return closest.select(column, "sugestao", "distancia", "linhas")
