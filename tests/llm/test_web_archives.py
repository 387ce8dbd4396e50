"""Web archives: exact round trips, revisits, and damaged archives.  All pages are made up for the tests."""

from __future__ import annotations

import hashlib
import tempfile

import pytest
import zstandard

from offerlens.llm import warc

SCHEMA = "page_id bigint, url string, html string, digest string, refers_to int, text string"
LONG = "<p>the same long page</p>" * 5


def folder() -> str:
    return tempfile.mkdtemp(prefix="offerlens-archives-") + "/archives"


def page_rows() -> list[tuple]:
    htmls = [None, "", "short", "short", LONG, LONG, "é" * 50, "é" * 50, "é" * 49 + "x", "a\r\n\r\nb\r\n\r\n", "z" * 3_000_000]
    urls = ["https://shop.example/a b\r\nX: y", None, "", "https://shop.example/é"]
    rows = [(i, urls[i % 4], h, "d", 1, "t") for i, h in enumerate(htmls)]
    rows += [(5, None, LONG, None, None, None), (4, None, LONG, None, None, None), (None, None, LONG, None, None, None)]
    return rows + [(i, None, f"<html>{i}</html>" * 20, None, None, None) for i in range(100, 400)]


def test_pages_come_back_and_copies_are_revisits(spark):
    target = folder()
    pages = spark.createDataFrame(page_rows(), SCHEMA)
    written = warc.write_archives(pages.coalesce(2), target, archive_bytes=20_000)
    assert written.count() > 2
    rows = warc.read_archives(warc.list_archives(spark, target)).collect()
    assert len(rows) == len(page_rows()) == sum(r["n_records"] for r in written.collect())
    assert all(r["problem"] is None for r in rows)
    want = []
    for page_id, url, html, *_ in page_rows():
        body = (html or "").encode()
        first = {LONG: 4, "é" * 50: 6}.get(html, page_id)
        again = page_id is not None and page_id != first
        want.append((f"urn:page:{page_id}", "revisit" if again else "response", f"urn:page:{first}" if again else None,
                     len(body), hashlib.sha256(body).hexdigest(), None if again else body))
    got = [(r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"],
            None if r["payload"] is None else bytes(r["payload"])) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r["target_uri"] for r in rows if r["record_id"] == "urn:page:0"} == {"https://shop.example/a%20b%0D%0AX:%20y"}


def test_no_pages(spark):
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], SCHEMA), folder())).count() == 0


def record() -> bytes:
    return warc.make_record(7, "https://shop.example/", b"hello", hashlib.sha256(b"hello").hexdigest(), None, "2026-01-01T00:00:00Z")


@pytest.mark.parametrize("old, new, problem", [
    (b"WARC/1.1", b"HTTP/1.1", "no version line"),
    (b"WARC-Date", b"WARC-Dote", "no warc-date"),
    (b"WARC-Type: ", b"WARC-Type ", "header line without a name"),
    (b"hello", b"hell", "content-length differs from the record"),
    (b"hello", b"jello", "payload differs from its digest"),
    (b"Content-Length: 5", b"Content-Length: 6", "payload length differs from the response's"),
])
def test_damaged_records_are_named(spark, old, new, problem):
    """The records around a damaged one are still read, with and without a packed dictionary."""
    words = zstandard.train_dictionary(1000, [f"{i} some words {i * i}".encode() * 9 for i in range(500)])
    for packed in (words.as_bytes(), zstandard.ZstdCompressor().compress(words.as_bytes())):
        path = folder() + ".warc.zst"
        press = zstandard.ZstdCompressor(dict_data=words)
        head = warc.DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
        frames = [press.compress(r) for r in (record(), record().replace(old, new), record())]
        with open(path, "wb") as f:
            f.write(head + b"".join(frames) + frames[0][:-9])
        rows = warc.read_archives(spark.createDataFrame([(f"file:{path}",)], "path string")).orderBy("record_no").collect()
        assert [r["problem"] for r in rows] == [None, problem, None, "frame cut short"]
        assert [r["payload"] and bytes(r["payload"]) for r in rows] == [b"hello", None, b"hello", None]


def test_digests_in_base_32():
    # The SHA-1 of an empty payload as other archive tools write it.
    assert warc.plain_digest("sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ") == ("sha1", hashlib.sha1(b"").hexdigest())
