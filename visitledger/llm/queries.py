"""The operators with production parameters, applied to the tables of a folder."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitledger.llm import (
    embedding_dedup,
    language_id,
    language_model,
    license_scan,
    link_trust,
    merkle,
    mixture,
    packing,
    quality_model,
    simhash,
    token_alignment,
    vector_search,
    web_archive,
)
from visitledger.session import run_folder

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
# Exponents that move each column's shares towards equal ones.
MIXTURE = {"source": 0.7, "lang": 0.7, "topic": 0.9}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, storing repeated payloads once, and read the archives back."""
    archives = run_folder(spark, "archives")
    web_archive.write_archives(_table(spark, folder, "pages"), archives)
    records = web_archive.read_archives(spark, archives, with_payload=False)
    return web_archive.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the corpus as a whole makes each document."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics weigh more alike."""
    return mixture.sample_to_targets(_table(spark, folder, "documents"), MIXTURE)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and texts in every document."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    return found.withColumnsRenamed({"n_names": "n_base", "name_labels": "base_labels"})


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by url rules and the trust of its host."""
    return link_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them.

    Documents whose id has checksum 2 modulo 4 are held out, for measuring.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _table(spark, folder, "documents")
    models = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, models).withColumn("held_out", held_out)


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match over every document."""
    return token_alignment.align_tokens(_table(spark, folder, "documents"))


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against a Merkle manifest, a fifth of them after their case was lost.

    The fifth, by a checksum of the id, plays a copy that lower-cased its texts.
    """
    docs = _table(spark, folder, "documents")
    lost_case = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    claimed = {"text": F.when(lost_case, _ascii_lower("text")).otherwise(F.col("text"))}
    manifest = merkle.build_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], claimed)
    return merkle.prove(manifest).withColumnRenamed("id", "doc_id")


def _ascii_lower(column: str) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them.

    Documents whose id has checksum 0 modulo 5 are held out, for measuring.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = _table(spark, folder, "documents")
    trees = quality_model.train(docs, _table(spark, folder, "labels").where(~held_out), "quality")
    return quality_model.score_quality(docs, trees).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
