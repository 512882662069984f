"""Web pages to WARC archives and back as a table of payload chunks.

Archives are standard compressed WARC 1.1, one gzip member per record, with
HTTP responses as content. Of pages with equal payloads only one is stored;
the others are revisit records that name it. Reading yields one row per
payload chunk with the digest and length so far, so a record of any size
passes through a task in pieces, and its last chunk carries the figures of
the whole payload.

A NULL payload is empty. A page without an id is archived under the id
``none`` and can only be named by others if no page of its group has an id.
Rows that repeat the smallest id of a group are stored in full each.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.files import new_file, open_filesystem
from starling.llm.tables import saved

CHUNK_BYTES = 1 << 20
LEAST_SHARED_BYTES = 100
_RECORD = "urn:x-page:"
_CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk long, data binary, "
    "is_last boolean, bytes_so_far long, sha256_so_far string, payload_bytes long, payload_digest string"
)


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [f"{k}: {re.sub(r'[\x00-\x1f]', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def _name(page_id) -> str:
    return f"<{_RECORD}{'none' if pd.isna(page_id) else int(page_id)}>"


def _write_record(out: BinaryIO, row, date: str) -> None:
    revisit = not pd.isna(row.refers_to)
    payload = b"" if revisit else row.payload.encode() if isinstance(row.payload, str) else row.payload
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": int(row.size)})
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(row.page_id),
        "WARC-Date": date,
        "WARC-Target-URI": row.url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{row.digest}",
        "WARC-Refers-To": _name(row.refers_to) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    for piece in (_header("WARC/1.1", fields), http, payload, b"\r\n\r\n"):
        out.write(packer.compress(piece))
    out.write(packer.flush())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives every page under ``folder``; returns a row (path, records) per file."""
    text = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), text.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    firsts = rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("digest", "first")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, n = f"part-{TaskContext.get().partitionId():05}.warc.gz", 0
        with new_file(folder, name) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    _write_record(out, row, date)
                    n += 1
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    written = rows.join(firsts, "digest", "left").withColumn("refers_to", refers).drop("first")
    return saved(written.mapInPandas(run, "path string, records long"), "warc-files")


def _fields(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields in lower case up to the blank line, and the bytes read."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _page(name: str | None) -> int | None:
    found = re.search(rf"{_RECORD}(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_records(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """A tuple in the order of the chunk table for each chunk of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head, _ = _fields(stream)
        left, declared = int(head["content-length"]), None
        if head.get("content-type", "").startswith("application/http"):
            http, size = _fields(stream)
            left, declared = left - size, int(http.get("content-length", 0))
        kind, digest = head["warc-type"], head.get("warc-payload-digest", "").removeprefix("sha256:")
        sha, done, chunk = hashlib.sha256(), 0, 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {head.get('warc-record-id')} is cut off")
            left, done = left - len(data), done + len(data)
            sha.update(data)
            about = (declared, digest) if kind == "revisit" else (done, sha.hexdigest())
            about = about if not left else (None, None)
            yield (_page(head.get("warc-record-id")), head.get("warc-target-uri"), kind, _page(head.get("warc-refers-to")), chunk, data, not left, done, sha.hexdigest(), *about)
            chunk += 1
            if not left:
                break


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives whose ``path`` is in ``files``.

    ``payload_bytes`` and ``payload_digest`` stand on the last chunk: measured
    for stored payloads, as declared for revisits, which store none.
    """
    columns = [c.split()[0] for c in _CHUNKS.split(", ")]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=columns)
            return out.astype({c: "Int64" for c in ("page_id", "refers_to", "payload_bytes")})

        for batch in batches:
            for path in batch["path"]:
                filesystem, own = open_filesystem(path)
                with filesystem.open_input_stream(own, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in read_records(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[5])
                        if size >= chunk_bytes or len(rows) >= 5000:
                            yield frame(rows)
                            rows, size = [], 0
                    yield frame(rows)

    return files.repartition(max(1, files.count())).select("path").mapInPandas(run, _CHUNKS)
