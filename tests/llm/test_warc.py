"""Web archives: an exact round trip, references to equal pages, and splits of any size."""

import pytest

from aerolog.llm import warc

# Pages made up for the test; the fourth holds what looks like an archive's own record.
PAGES = [
    (1, "http://a.example/\r\nX: y", "<p>long</p>" * 30),
    (2, None, "<p>long</p>" * 30),
    (3, "http://a.example/3", "short"),
    (4, "http://a.example/4", "WARC/1.1\r\n\r\n\x1f\x8b\x08 é" * 9),
    (5, "http://a.example/5", "short"),
    (6, "http://a.example/6", None),
    (7, "http://a.example/7", ""),
    (None, "http://a.example/8", "<p>long</p>" * 30),
    (1, "http://a.example/", "<p>long</p>" * 30),
]


@pytest.mark.parametrize("split_bytes", [37, 500, 1 << 20])
def test_round_trip(spark, scratch, split_bytes):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(2)
    files = warc.write_archives(warc.payloads(pages), f"file://{scratch}/archive")
    rows = warc.read_archives(files, split_bytes).collect()
    assert len(rows) == len(PAGES)
    stored = sorted((r["record_id"], bytes(r["payload"]).decode()) for r in rows if r["record_type"] == "response")
    later = {2, None}
    assert stored == sorted((f"<urn:page:{i}>", html or "") for i, _, html in PAGES if i not in later)
    revisits = [(r["record_id"], r["refers_to"], r["payload_bytes"]) for r in rows if r["record_type"] == "revisit"]
    assert sorted(revisits, key=str) == sorted([("<urn:page:2>", "<urn:page:1>", 330), (None, "<urn:page:1>", 330)], key=str)


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(warc.payloads(pages), f"file://{scratch}/archive")).count() == 0
