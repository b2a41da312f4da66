import hashlib
import tempfile

from pyspark.sql import functions as F

from visitledger.llm.web_archive import read_archives, resolve_revisits, write_archives

# Invented pages: repeats, small payloads, line ends and archive headers inside.
BIG = "<p>é\r\n\r\nWARC/1.1\r\n\r\n</p>" * 20
PAGES = [
    (5, "http://a.example/1", BIG),
    (3, "http://a.example/2", BIG),
    (9, "http://b.example/ x\r\ny", BIG),
    (3, "http://a.example/2", BIG),
    (1, None, None),
    (2, "http://c.example", ""),
    (7, "http://c.example/7", "small"),
    (8, "http://c.example/8", "small"),
    (None, "http://c.example/none", BIG),
    (10, "http://d.example", "x" * 300_000),
]


def test_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(0))
    write_archives(pages, folder)
    records = resolve_revisits(read_archives(spark, folder)).collect()
    first = {BIG: 3}
    wanted = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        repeats = page_id is not None and page_id > first.get(html, page_id)
        wanted.append(
            (
                page_id,
                "".join((url or "").split()),
                hashlib.sha256(payload).hexdigest(),
                len(payload),
                "revisit" if repeats else "response",
                3 if repeats else None,
                None if repeats else payload,
            )
        )
    fields = ["page_id", "url", "payload_digest", "payload_bytes", "record_type", "refers_to"]
    found = [(*[r[f] for f in fields], None if r.payload is None else bytes(r.payload)) for r in records]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/new"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert resolve_revisits(read_archives(spark, folder, with_payload=False)).count() == 0
