"""Readers for the Parquet tables a deployment keeps in one folder.

A folder holds one dataset per table name (``visit_feed``, ``feed_blobs``,
``customer_segments``, ``insurer_map``, ``stored_visits``). Readers select
only the columns a job needs, so Parquet column pruning applies at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.functions.text import strip
from visitledger.session import path_exists

def table_path(folder: str, name: str) -> str:
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_visit_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw visit records: provenance plus every field as written."""
    return read_table(spark, folder, "visit_feed")


def read_stored_visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_visits")


def read_insurer_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "insurer_map").select("De", "Para")


def read_feed_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed files, one row per file."""
    return read_table(spark, folder, "feed_blobs")


def scan_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Customer segment dimension with both columns stripped; repeats kept.

    An absent dimension gives an empty table with the two columns, so the
    enrichment join still runs and every visit gets a null segment.
    """
    if not path_exists(spark, table_path(folder, "customer_segments")):
        return spark.createDataFrame([], "ClienteId string, Segmento string")
    return strip_dimension(read_table(spark, folder, "customer_segments"))


def strip_dimension(raw: DataFrame) -> DataFrame:
    """Both columns stripped; one that the table lacks is null."""
    found = {c: F.col(c) if c in raw.columns else F.lit(None) for c in ("ClienteId", "Segmento")}
    return raw.select([strip(value.cast("string")).alias(c) for c, value in found.items()])
