"""Archives read back record by record, and ZIP directories, on rows made up for the tests."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from ridelens.llm import web_archive
from ridelens.llm.zip_archive import members, stored_place


def test_pages_round_trip(spark, scratch):
    long, other = "é" * 600, "x" * 1000
    pages = [(1, "http://a.example/\r\nX: 1", long), (5, None, long), (3, "u", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (7, "u", ""),
             (8, "u", other), (9, "u", "x" * 999), (10, "u", "x" * 999), (11, "u", "a\r\n\r\nb\r\n\r\n" * 200)]
    frame = spark.createDataFrame([(*p, "extra") for p in pages], "page_id bigint, url string, html string, digest string")
    got = {r.page_id: r for r in web_archive.read_archives(web_archive.write_archives(frame, scratch), scratch).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        refers_to = 5 if page in (1, 3) else None
        assert got[page][:-1] == (page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers_to else "response", refers_to)
        assert got[page].payload == (None if refers_to else payload)


def test_pages_without_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "READ_BYTES", 1500)
    frame = spark.createDataFrame([(None, "u", "x" * 1000), (None, "u", "x" * 1000), (4, "u", "x" * 1000)], "page_id bigint, url string, html string")
    got = web_archive.read_archives(web_archive.write_archives(frame.coalesce(1), scratch), scratch).collect()
    assert [(r.page_id, r.record_type, len(r.payload)) for r in sorted(got, key=str)] == [(4, "response", 1000)] + [(None, "response", 1000)] * 2


def test_empty_table(spark, scratch):
    frame = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(frame, scratch), scratch).collect() == []


def test_damaged_payload_is_an_error():
    record = web_archive.record_bytes(1, None, b"text", hashlib.sha1(b"other").hexdigest(), None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="does not match"):
        web_archive.parse_record(record)


@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06 looks like an end record"])
@pytest.mark.parametrize("wide", [False, True])
def test_stored_members_are_found(comment, wide, monkeypatch):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(out := io.BytesIO(), "w") as archive:
        archive.writestr("first", b"a" * 50)
        archive.writestr("second", b"b" * 70)
        archive.writestr("packed", b"c" * 900, zipfile.ZIP_DEFLATED)
        archive.comment = comment
    file = pa.BufferReader(out.getvalue())
    found = members(file)
    assert list(found) == ["first", "second", "packed"]
    assert file.read_at(found["second"].size, stored_place(file, found["second"])) == b"b" * 70
    with pytest.raises(ValueError, match="compressed"):
        stored_place(file, found["packed"])
