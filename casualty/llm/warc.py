"""Web archives (WARC 1.1): write pages as records, index them, and read selected records back.

Each task writes archives of its own into the shared folder, one gzip member
per record, and returns an index row per record: file, offset, length, URL and
payload digest. The index is stored first. Records are then read from it alone:
the selected rows are sorted by place, and neighbouring byte ranges are read
at once. An archive of a task that failed is in no index row.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.sources.tables import new_run_folder

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT = 100
#: Bytes after which a task begins a new archive, that one read fetches, and that it may skip between records.
ARCHIVE_BYTES, READ_BYTES, SKIP_BYTES = 1 << 30, 8 << 20, 64 << 10
INDEX = (
    "id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, "
    "file string, offset long, length long"
)
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _id(key: int | None, digest: str) -> str:
    return f"<urn:x-page:{digest if key is None else key}>"


def record_bytes(kind: str, key: int | None, url: str | None, digest: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or without it where it revisits another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": _id(key, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url and _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if kind == "response" else _id(refers_to, digest),
        "WARC-Profile": None if kind == "response" else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, the payload's length as its HTTP header states it, and the payload stored."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b": ")[2]), payload


def write_archives(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html", date: dt.datetime | None = None) -> DataFrame:
    """Write a record per page into a new shared folder and return the stored index.

    Of pages with equal payloads of ``LEAST_REVISIT`` bytes or more, the one
    with the smallest key holds the payload and the others refer to it. A null
    html is an empty payload; a null key is never the smallest unless all are.
    """
    folder = new_run_folder(pages.sparkSession, "web-archive")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    digested = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        digested.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1 AND first IS NOT NULL").select(F.col("digest").alias("of"), "first")
    )
    records = digested.join(repeated, F.col("digest") == F.col("of"), "left").withColumn(
        "refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for key, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                kind = "response" if refers_to is None else "revisit"
                member = gzip.compress(record_bytes(kind, key, url, digest, payload, refers_to, stamp), 4, mtime=0)
                out.write(member)
                rows.append((key, url, digest, len(payload), kind, refers_to, f"{folder}/{name}", at, len(member)))
                at += len(member)
            if rows:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                names = [f.split()[0] for f in INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if out is not None:
            out.close()

    records.select("id", "url", "payload", "digest", "refers_to").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_ranges(places: list[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes at each (file, offset, length), given in order; neighbouring ranges are read at once."""
    begin = 0
    while begin < len(places):
        file, start, length = places[begin]
        stop, end = start + length, begin + 1
        while end < len(places) and places[end][0] == file and 0 <= places[end][1] - stop <= SKIP_BYTES and places[end][1] + places[end][2] - start <= READ_BYTES:
            stop, end = places[end][1] + places[end][2], end + 1
        store, path = fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as source:
            data = source.read_at(stop - start, start)
        for _, offset, size in places[begin:end]:
            yield data[offset - start : offset - start + size]
        begin = end


def read_records(selected: DataFrame) -> DataFrame:
    """Read the records of the selected index rows: id, url, type, digest and refers_to as archived, and the payload.

    ``payload_bytes`` is the full payload's length; a revisit's own ``payload`` is null.
    """
    schema = "id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, payload binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, urls, *places = (c.to_pylist() for c in batch.columns)
            places = list(zip(*places, strict=True))
            for at in range(0, len(places), 500):
                rows = []
                for key, url, member in zip(keys[at:], urls[at:], read_ranges(places[at : at + 500])):
                    fields, size, payload = parse_record(gzip.decompress(member))
                    kind, target = fields["WARC-Type"], fields.get("WARC-Refers-To")
                    rows.append((key, url, fields["WARC-Payload-Digest"].partition(":")[2], size, kind, target and int(target[1:-1].rpartition(":")[2]), payload if kind == "response" else None))
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [f.split()[0] for f in schema.split(", ")])

    ordered = selected.select("id", "url", "file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, schema)
