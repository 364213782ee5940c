"""Archives written and read back against payloads hashed directly, and read as plain gzip text."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest

from restock.llm import warc


def stored(spark, tmp_path, rows, **sizes):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, chunk string").repartition(3)
    folder = str(tmp_path / "archives")
    warc.write_archives(warc.payload_chunks(pages, **sizes), folder)
    return warc.archived_pages(spark, folder), folder


def test_round_trip_with_chunks_and_revisits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ROW_BYTES", 300)
    monkeypatch.setattr(warc, "ROWS_PER_FILE", 2)  # segments of a page reach over files
    long = "é\r\n\r\nWARC/1.1 " * 400
    rows = [(1, "http://a/ x\r\ny", long, "c"), (2, None, long, "c"), (9, "u", long, "c"), (3, "u", None, "c"), (4, "u", "", "c"), (5, "u", "short", "c"), (6, "u", "short", "c"), (None, "u", long, "c")]
    rows += [(i, f"http://h/{i}", f"{i} " * i, "c") for i in range(20, 90)]
    pages, _ = stored(spark, tmp_path, rows, chunk_bytes=97)
    got = {r.page_id: r for r in pages.collect()}
    assert len(got) == len(rows)
    for page, _, html, _ in rows:
        payload, r = (html or "").encode(), got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        copies = html == long and page != 9
        assert (r.record_type, r.refers_to) == (("revisit", 9) if copies else ("response", None))


def test_files_are_plain_warc(spark, tmp_path):
    _, folder = stored(spark, tmp_path, [(7, "http://a/b", "<p>one</p>", "c")])
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{folder}/part-*"))
    head, http, body = text.split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Target-URI: http://a/b\r\n" in head
    assert http.startswith(b"HTTP/1.1 200") and body == b"<p>one</p>\r\n\r\n"
    assert f"Content-Length: {len(http) + 4 + 10}".encode() in head


def test_repeated_rows_and_no_rows(spark, tmp_path):
    page = (1, "u", "x" * 2000, "c")
    got, _ = stored(spark, tmp_path, [page, page, (0, "u", "x" * 2000, "c")], chunk_bytes=900)
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got.collect()) == [(0, "revisit", 1), (1, "response", None), (1, "response", None)]
    none, _ = stored(spark, tmp_path / "none", [])
    assert none.count() == 0


def test_damage_is_noticed():
    record = gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
    with pytest.raises(ValueError, match="cut short"):
        list(map(warc.parsed, warc.members(memoryview(record))))
    with pytest.raises(ValueError, match="cut short"):
        list(warc.members(memoryview(record[:-9])))
