"""Keep-last deduplication on the natural key.

"Last" needs an explicit read order: source rank, then file name, then line.
The operator is one aggregation, ``max_by(row, order)`` per key. Spark runs
it as a partial aggregation in every map task before the shuffle, so a hot
key (one customer may hold a large share of the feed) is collapsed to one
row per map task and never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitledger.schema import KEY_COLUMNS, SOURCE_RANKS

IGNORE_CASE = "UTF8_LCASE_RTRIM"


def source_rank(c: str = "source") -> Column:
    """Rank of a source folder in read order; unknown sources come last."""
    expr = None
    for name, rank in SOURCE_RANKS.items():
        expr = F.when(F.col(c) == name, F.lit(rank)) if expr is None else expr.when(F.col(c) == name, F.lit(rank))
    return expr.otherwise(F.lit(len(SOURCE_RANKS) + 1))


def feed_read_order() -> Column:
    """Read order of feed records: (source rank, file_name, line_no)."""
    return F.struct(source_rank().alias("r"), F.col("file_name").alias("f"), F.col("line_no").alias("l"))


def stream_order() -> Column:
    """Arrival order of feed records: (received_at, file_name, line_no)."""
    return F.struct(F.col("received_at").alias("t"), F.col("file_name").alias("f"), F.col("line_no").alias("l"))


def visit_key(collation: str | None = None) -> list[Column]:
    """The natural key; with a collation, procedures that are equal under it are one.

    ``IGNORE_CASE`` compares as databases commonly do: case and trailing spaces
    don't matter, accents do.
    """
    return [F.collate(c, collation) if collation and c == "Procedimento" else F.col(c) for c in KEY_COLUMNS]


def keep_last(
    df: DataFrame, key=KEY_COLUMNS, order: Column | None = None, combine_first: bool = True
) -> DataFrame:
    """One row per key: the row that is greatest in ``order``.

    Null key values are equal to each other (they form one group). Rows tied
    on the order are copies of one record, so either may stay. Applying it
    twice changes nothing.

    Combining before the shuffle sorts all rows of a map task, whose memory
    grows with the files. ``combine_first=False`` brings rows to their key
    first, which also ships each column once; it suits keys that few rows share.
    """
    order = feed_read_order() if order is None else order
    if not combine_first:
        df = df.repartition(*key)
    columns = df.columns
    payload = F.struct(*[F.col(c) for c in columns])
    latest = (
        df.groupBy(*key)
        .agg(F.max_by(payload, order).alias("_row"))
        .select("_row.*")
    )
    return latest.select(*columns)


def dedup_keep_last(df: DataFrame, collation: str | None = None) -> DataFrame:
    """Report-path dedup over cleaned and filtered feed records."""
    return keep_last(df, visit_key(collation), feed_read_order())
