import gzip
import hashlib

from pyspark.sql import functions as F

from starling.llm.warc import read_archives, write_archives

SCHEMA = "payload string, page_id long, url string, html string"


def test_pages_round_trip_in_chunks(spark, tmp_path):
    big = "<p>é" * 50_000
    rows = [(5, big), (3, big), (3, big), (9, "x" * 100), (8, "x" * 100), (1, "y" * 99), (2, "y" * 99), (4, None), (6, ""), (None, "z" * 200), (7, "a\r\n\r\nWARC/1.1\r\n" * 20)]
    df = spark.createDataFrame([("-", i, None if i == 1 else f"http://x/{i}\n", h) for i, h in rows], SCHEMA).repartition(3)
    files = write_archives(df, str(tmp_path / "w"))
    assert files.agg(F.sum("records")).first()[0] == len(rows)
    chunks = read_archives(files, chunk_bytes=4096).collect()
    last = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in chunks if r.is_last), key=str)
    first = {5: 3, 9: 8}
    expected = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in first else "response", first.get(i)) for i, h in rows]
    assert last == sorted(expected, key=str)
    pieces = sorted((r.chunk, bytes(r.data)) for r in chunks if r.page_id == 7)
    assert b"".join(p for _, p in pieces).decode() == rows[-1][1]
    assert max(len(r.data) for r in chunks) == 4096
    text = gzip.open(files.first().path).read()
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_no_pages(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "w"))
    assert read_archives(files).collect() == []
