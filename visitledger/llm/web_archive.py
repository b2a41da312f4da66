"""WARC archives of web pages in which repeated payloads are stored once."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EOL = "\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_payload: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one WARC 1.1 record per page to gzipped archives in ``folder``.

    Of the pages with one payload of at least ``min_payload`` bytes, that with
    the smallest id becomes a response record and the others revisit records
    that refer to it and hold no payload. Ids, sizes and digests alone are
    shuffled by digest to find them.

    A null payload counts as empty, a null url as an empty one; control
    characters and spaces in urls are left out. Pages without id are always
    responses, and so are repeated rows of the first page. An empty table
    gives a folder without records. Other columns are not stored.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
        payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    headers = rows.where(F.octet_length("payload") >= min_payload).select("id", "digest").where("id is not null")
    first = headers.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    revisits = (
        headers.join(first.where("last_id > first_id"), "digest")
        .where("id > first_id")
        .select("id", "digest", "first_id")
        .distinct()
    )
    records = rows.join(revisits, ["id", "digest"], "left").select(_record().alias("value"))
    records.write.option("lineSep", EOL + EOL).option("compression", "gzip").text(folder)


def _record_id(page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws("/", page_id.cast("string"), digest).cast("binary"))
    return F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record() -> Column:
    """The whole record but for the two line ends that close it."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page_id, url, digest, first_id = F.col("id"), F.col("url"), F.col("digest"), F.col("first_id")
    http = f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}{EOL}"
    revisit = first_id.isNotNull()
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(page_id, digest)),
        F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.concat(F.lit("X-Page-ID: "), page_id.cast("string")),
        F.when(revisit, f"WARC-Profile: {IDENTICAL_PAYLOAD}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(first_id, digest))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(
            F.lit("Content-Length: "),
            (F.when(revisit, 0).otherwise(F.octet_length("payload")) + len(http)).cast("string"),
        ),
    ]
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    return F.concat(F.concat_ws(EOL, *lines), F.lit(EOL + EOL + http), body)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, one row each.

    Columns: record_id, record_type, page_id, url, payload_digest,
    payload_bytes, refers_to_record and, if asked for, payload. A revisit
    record has no payload and no size of its own. A payload that does not
    match its digest stops the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    columns = "record_id string, record_type string, page_id long, url string, payload_digest string, "
    columns += "payload_bytes long, refers_to_record string, payload binary"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in columns.split(", ")]
        types = [pa.int64() if c.endswith("long") else pa.binary() if c.endswith("binary") else pa.string() for c in columns.split(", ")]
        schema = pa.schema(zip(names, types))
        rows, held = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for record in _parse_archive(content.as_buffer()):
                    held += record["payload_bytes"] or 0
                    rows.append(record if with_payload else record | {"payload": None})
                    if held > 32_000_000 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    records = files.mapInArrow(parse, columns)
    return records if with_payload else records.drop("payload")


def _parse_archive(content: pa.Buffer) -> Iterator[dict]:
    with gzip.GzipFile(fileobj=pa.BufferReader(content)) as archive:
        while archive.readline():
            header = {}
            while line := archive.readline().decode().rstrip(EOL):
                name, _, value = line.partition(": ")
                header[name] = value
            block = archive.read(int(header["Content-Length"]))
            archive.read(len(EOL + EOL))
            payload = block[block.index(b"\r\n\r\n") + 4 :]
            digest = header["WARC-Payload-Digest"].removeprefix("sha256:")
            stored = header["WARC-Type"] != "revisit"
            if stored and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"record {header['WARC-Record-ID']} does not match its digest")
            yield {
                "record_id": header["WARC-Record-ID"],
                "record_type": header["WARC-Type"],
                "page_id": int(header["X-Page-ID"]) if "X-Page-ID" in header else None,
                "url": header["WARC-Target-URI"],
                "payload_digest": digest,
                "payload_bytes": len(payload) if stored else None,
                "refers_to_record": header.get("WARC-Refers-To"),
                "payload": payload if stored else None,
            }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the size and page of the response they refer to.

    Joins on the payload digest; adds ``refers_to``, null for responses. A
    revisit whose response is missing keeps null in both.
    """
    originals = (
        records.where("record_type = 'response'")
        .groupBy("payload_digest", F.col("record_id").alias("refers_to_record"))
        .agg(F.max("payload_bytes").alias("original_bytes"), F.min("page_id").alias("refers_to"))
    )
    return (
        records.join(originals, ["payload_digest", "refers_to_record"], "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes"))
        .drop("original_bytes")
    )
