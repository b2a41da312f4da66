"""Find licence phrases and licence texts in documents by diagonal voting."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that name a licence.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Well-known sentences of licence texts and notices.
LICENSE_TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the "
    "gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without "
    "fee is hereby granted": "isc",
}
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
EVERY_DOCUMENT = -1


def scan_licenses(
    docs: DataFrame,
    names: dict[str, str] = LICENSE_NAMES,
    texts: dict[str, str] = LICENSE_TEXTS,
    min_score: float = 0.6,
    max_drift: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licence labels and their places in every document.

    Returns one row per row of ``docs``: the id, ``n_words``; ``n_names``,
    ``first_word`` and ``last_word`` (places where a phrase of ``names``
    stands word for word, and the first and last of them); ``name_labels``
    and ``labels``, sorted and comma-joined, the latter with the labels of
    ``texts`` found; and ``score``, the best share of a text or phrase found.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. Each pair of neighbouring words is joined by hash to the
    places where it stands in a phrase or text. Pairs that keep the same
    distance to their places there lie on one diagonal and vote for it;
    diagonals at most ``max_drift`` words apart merge, which allows for
    inserted and missing words. A span counts if it has all pairs of a name,
    or ``min_score`` of those of a text within a stretch at most ``max_drift``
    words longer than the text; a pair's repeats there count once.

    A null text counts as empty. Repeated rows each get a row; an empty table
    gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    templates = [(p.split(), label, True) for p, label in names.items()]
    templates += [(p.split(), label, False) for p, label in texts.items()]
    pairs = [(EVERY_DOCUMENT, 0, "", "", "", False, 1)]
    for number, (words, label, is_name) in enumerate(templates):
        assert len(words) > 1 and not any(re.search(r"[^a-z0-9]", w) for w in words), words
        pairs += [
            (number, at, a, b, label, is_name, len(words) - 1) for at, (a, b) in enumerate(zip(words, words[1:]))
        ]
    places = spark.createDataFrame(
        pairs, "template int, place int, a string, b string, label string, is_name boolean, pairs int"
    )
    places = places.withColumn("pair", _pair_hash(F.col("a"), F.col("b")))

    lower = F.translate(F.coalesce(text_column, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(
        F.col(id_column).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.array_remove(F.split(lower, NOT_WORD), "").alias("words"),
    ).select("*", F.size("words").alias("n_words"))
    # Place -1 meets the empty pair of the first template row, so that every document stays.
    rolling = words.select(
        "*", F.explode(F.sequence(F.lit(-1), F.greatest(F.col("n_words") - 2, F.lit(-1)))).alias("at")
    )
    first = F.when(F.col("at") < 0, "").otherwise(F.get("words", F.col("at")))
    second = F.when(F.col("at") < 0, "").otherwise(F.get("words", F.col("at") + 1))
    same = (_pair_hash(first, second) == F.col("pair")) & (first == F.col("a")) & (second == F.col("b"))
    # The templates are a fixed list of a few hundred words.
    hits = rolling.join(F.broadcast(places), same)
    votes = hits.groupBy(
        "row", "id", "n_words", "template", "label", "is_name", "pairs", (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.collect_list("place").alias("places"))
    lengths = sorted({len(words) - 1 for words, _, is_name in templates if not is_name})
    return _spans(votes.withColumn("votes", F.size("places")), lengths, min_score, max_drift).withColumnRenamed("id", id_column)


def _pair_hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _spans(votes: DataFrame, lengths: list[int], min_score: float, max_drift: int) -> DataFrame:
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    jump = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_template) > max_drift, F.lit(False))
    # Names must stand word for word, so each of their diagonals is a span of its own.
    chained = (
        votes.withColumn("span", F.when(F.col("is_name"), F.col("diagonal")).otherwise(F.lit(0)))
        .withColumn("jump", jump.cast("int"))
        .withColumn("span", F.col("span") + F.when(F.col("is_name"), 0).otherwise(F.sum("jump").over(by_template)))
    )
    real = F.col("template") != EVERY_DOCUMENT
    # Chains of diagonals can be of any length and repeat pairs, so those with enough votes are
    # verified: how many different places of the text does one stretch of its length have?
    by_span = Window.partitionBy("row", "template", "span")
    enough = real & ~F.col("is_name") & (F.sum("votes").over(by_span) >= min_score * F.col("pairs"))
    places = F.when(F.col("enough"), F.col("places")).otherwise(F.array(F.lit(None).cast("int")))
    hits = chained.withColumn("enough", enough).withColumn("place", F.explode(places))
    hits = hits.withColumn("at", F.col("diagonal") + F.col("place"))
    covered = F.lit(0)
    for pairs in lengths:
        stretch = by_span.orderBy("at").rangeBetween(0, pairs + max_drift - 1)
        covered = F.when(F.col("pairs") == pairs, F.size(F.collect_set("place").over(stretch))).otherwise(covered)
    spans = (
        hits.withColumn("covered", F.when(F.col("is_name"), F.col("votes")).otherwise(covered))
        .groupBy("row", "id", "n_words", "template", "label", "is_name", "pairs", "span")
        .agg(F.max("covered").alias("votes"), F.min("diagonal").alias("start"))
        .withColumn("share", F.col("votes") / F.col("pairs"))
    )
    named = real & F.col("is_name") & (F.col("votes") == F.col("pairs"))
    found = named | (real & ~F.col("is_name") & (F.col("share") >= min_score))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (
        spans.groupBy("row", "id", "n_words")
        .agg(
            F.count_if(named).alias("n_names"),
            F.min(F.when(named, F.col("start"))).alias("first_word"),
            F.max(F.when(named, F.col("start"))).alias("last_word"),
            labels(named).alias("name_labels"),
            labels(found).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
