"""Web archives: an exact round trip of invented pages, with odd ones among them."""

from __future__ import annotations

import glob
import hashlib
import io

import pytest
import zstandard

from convspark.llm import archives

LONG = "<p>stone river garden</p>" * 100
PAGES = [
    (1, "https://a.example/1", LONG), (2, "https://a.example/2?q=ä b\n", LONG), (3, None, LONG), (4, "u", "<p>short</p>"), (5, "u", "<p>short</p>"),
    (6, "u", None), (7, "u", ""), (8, "u", "é" * 500), (9, "u", "é" * 500), (10, "u", "é" * 499), (11, "u", "é" * 499),
    (12, "u", archives.SEPARATOR * 3 + "\r\n\r\n" + "x" * 2000), (13, "u", "long text " * 300_000),
    (None, "u", LONG), (14, "u", "twice" * 300), (14, "u", "twice" * 300), (14, "u", "other" * 300), (15, "u", "twice" * 300),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives") / "new")
    archives.write_archives(spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3), path)
    return path


def test_pages_come_back_as_they_were(spark, folder):
    found = archives.read_archives(spark, folder).collect()
    assert len(found) == len(PAGES)
    largest = {}
    for page_id, _, html in PAGES:
        if page_id is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(page_id, largest.get(html, 0))
    want = []
    for page_id, url, html in PAGES:
        raw = (html or "").encode()
        other = None if page_id is None or largest.get(html, page_id) == page_id else largest[html]
        kind = "response" if other is None else "revisit"
        want.append((page_id, kind, other, hashlib.sha1(raw).hexdigest(), len(raw), None if other else html or ""))
    columns = ("page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "html")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=repr) == sorted(want, key=repr)
    urls = {r["page_id"]: r["url"] for r in found}
    assert urls[1] == "https://a.example/1" and urls[2] == "https://a.example/2?q=%C3%A4%20b%0A" and urls[3] is None


def test_a_file_is_a_zstandard_stream_that_holds_its_dictionary(folder):
    for path in glob.glob(f"{folder}/part-*"):
        raw = open(path, "rb").read()
        assert raw[:4] == b"\x5d\x2a\x4d\x18"
        size = int.from_bytes(raw[4:8], "little")
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw[8 : 8 + size]))
        text = reader.stream_reader(io.BytesIO(raw[8 + size :]), read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: re") and text.endswith(b"\r\n\r\n")


def test_an_empty_table_gives_no_records(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_a_damaged_payload_is_found():
    record = archives.warc_record("2026-01-01T00:00:00Z", 1, "u", "text", hashlib.sha1(b"text").hexdigest(), 4, None)
    assert archives.parse_record(record)[-1] == "text"
    with pytest.raises(ValueError, match="damaged"):
        archives.parse_record(record.replace(b"text\r\n\r\n", b"test\r\n\r\n"))
