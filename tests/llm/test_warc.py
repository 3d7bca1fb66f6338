import gzip
import hashlib

import pytest

from arrears.llm import warc

PAGE = "<p>" + "é" * 100
ROWS = [
    (7, "http://a.example.com/x", PAGE), (2, "http://b.example.com/y?q=1", PAGE), (9, "http://a.example.com/x", PAGE),
    (3, None, None), (4, "http://a.example.com/x", "short"), (5, "", "short"), (None, "http://c.example.org", "k\r\n\r\n" * 50),
    (6, "https://[broken", "big" * 60_000),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    pages = spark.createDataFrame([(*r, 0) for r in ROWS], "page_id long, url string, html string, digest int")
    warc.write_archives(pages, f"{folder}/warc")
    captures = warc.scan_archives(spark, f"{folder}/warc")
    return folder, warc.build_index(captures, f"{folder}/index")


def test_captures(archived):
    found = {r["page_id"]: r for r in warc.index_captures(archived[1]).collect()}
    assert len(found) == len(ROWS)
    for page_id, url, page in ROWS:
        payload, row = (page or "").encode(), found[page_id]
        revisit = page == PAGE and page_id != 2
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"], row["url"]) == (("revisit", 2) if revisit else ("response", None)) + (url,)


def test_keys_are_in_order(archived):
    blocks = archived[1].orderBy("first_key").collect()
    keys = [row[0] for b in blocks for row in warc._lines(b["block"])]
    assert keys == sorted(keys) and "com,example,b)/y?q=1" in keys


def test_lookup_reads_the_stored_payload(archived):
    found = warc.read_captures(archived[1], ["http://a.example.com/x", "http://nowhere.example", "http://b.example.com/y?q=1"]).collect()
    assert {r["page_id"]: r["payload"] and bytes(r["payload"]).decode() for r in found} == {7: None, 9: None, 4: "short", 2: PAGE}
    assert warc.read_captures(archived[1], ["http://nowhere.example"]).count() == 0


def test_files_are_plain_gzip_streams(archived, spark):
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{archived[0]}/warc").collect()
    data = b"".join(gzip.decompress(f["content"]) for f in files)
    assert data.count(b"WARC/1.1\r\n") == len(ROWS)


def test_a_repeated_page_id_keeps_all_its_payloads(spark, tmp_path):
    other = PAGE + " changed"
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", PAGE), (2, "u", other)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc")
    found = {(r["page_id"], r["payload_digest"]): r["record_type"] for r in warc.scan_archives(spark, f"{tmp_path}/warc").collect()}
    first, second = (hashlib.sha256(p.encode()).hexdigest() for p in (PAGE, other))
    assert found == {(1, first): "response", (2, first): "revisit", (2, second): "response"}


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
