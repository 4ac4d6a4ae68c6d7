"""Write web pages as WARC records in ZIP-packaged archives, and read them back by range.

Each archive is a ZIP file with two stored members: the records, each compressed
on its own, and an index that gives every record's place.  Pages with equal
payloads are stored once; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.storage import new_file_name, new_folder, open_folder, read_input, stored
from ridelens.llm.zip_archive import members, stored_place

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.idx"
#: Payloads below this are always stored, as a revisit record would save little.
LEAST_SHARED_BYTES = 1000
ARCHIVE_BYTES = 128 << 20
#: Payloads that are read back at once: so many rows, or so many bytes if that is less.
READ_ROWS, READ_BYTES = 256, 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None, bytes | None]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, payload) of one WARC record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    written = warc["WARC-Record-ID"].strip("<>").removeprefix(PAGE_URN)
    page = int(written) if written else None
    digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers_to = warc.get("WARC-Refers-To")
    if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged archive: the payload of page {page} does not match its digest")
    return (page, int(fields(http)["Content-Length"]), digest, warc["WARC-Type"],
            None if refers_to is None else int(refers_to.strip("<>").removeprefix(PAGE_URN)), payload if refers_to is None else None)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write all ``pages`` (page_id, url, html) into archives in ``folder``; returns their paths.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one
    with the largest page_id is the response and the others revisit it.  A null
    html is an empty payload and a null url is left out.  Rows that repeat a
    page_id each get a record, and so does a null page_id, which is always a response.  ``date`` is the capture time that records state.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row:
            path, at, index = new_file_name(root, "pages", ".wacz"), 0, []
            with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as records:
                    while row and at < ARCHIVE_BYTES:
                        packed = gzip.compress(record_bytes(*row, date), 5, mtime=0)
                        records.write(packed)
                        index.append(f"{at} {len(packed)}\n")
                        at, row = at + len(packed), next(rows, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    marked = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (marked.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    rows = marked.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers_to)
    return stored(rows.mapInArrow(of_batches, "path string"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives that ``archives`` lists by path.

    Returns page_id, payload_bytes, payload_digest (hex SHA-1), record_type,
    refers_to and payload (null for revisits).  A payload that does not match
    its digest is an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with files.open_input_file(path) as file:
                held = members(file)
                index, start = held[INDEX], stored_place(file, held[RECORDS])
                lines = file.read_at(index.size, stored_place(file, index)).decode().split("\n")[:-1]
                found, size = [], 0
                for number, line in enumerate(lines, 1):
                    at, length = map(int, line.split(" "))
                    record = parse_record(gzip.decompress(file.read_at(length, start + at)))
                    found.append(record)
                    size += len(record[-1] or b"")
                    if len(found) == READ_ROWS or size >= READ_BYTES or number == len(lines):
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)
                        found, size = [], 0

    spread = archives.repartition(max(1, archives.count()))
    return spread.mapInArrow(of_batches, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary")


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page of the ``pages`` table and list the records read back."""
    folder = new_folder(spark, "web-archive")
    return read_archives(write_archives(read_input(spark, tables_dir, "pages"), folder), folder).drop("payload")
