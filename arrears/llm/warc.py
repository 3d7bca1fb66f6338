"""Web archives and their two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so that one
record can be read without the rest of its file.  A page whose payload equals
that of a page with a smaller ID is written as a revisit that names it;
payloads too short to be worth the reference are always written in full.

The index lists all captures in the order of their URL keys, which start with
the host's labels from last to first and so keep each domain together.  Lines
are packed into compressed blocks, and a sparse directory holds the first and
last key of each block.  A lookup searches the directory, then the few blocks
it names, and reads only the byte ranges they give.

Files are written and read by Spark alone, so archives may lie in any store
that Spark reaches.  A null page is empty; a null URL has the empty key.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import pages, staged
from arrears.plans.storage import new_run_folder

#: Smallest payload, in bytes, that a revisit may stand for.
REVISIT_BYTES = 100
#: Records of one archive file, which tasks read whole.
FILE_RECORDS = 20_000
#: Captures in one block of the index.
BLOCK_LINES = 3_000
COMPRESSION = 4

#: An empty gzip member, which ends each record's line in the file and means nothing to readers.
SEPARATOR = gzip.compress(b"", mtime=0).decode("latin-1")

CAPTURES = "url_key string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, path string, offset long, length long"
CAPTURE_NAMES = [column.split()[0] for column in CAPTURES.split(", ")]


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels in reverse, then path and query, without the scheme."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record: the page as an HTTP response, or a revisit without its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        headers.append(("WARC-Refers-To", _record_id(refers_to)))
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in headers), "\r\n"]).encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's WARC headers, HTTP headers and payload."""

    def split(data: bytes) -> tuple[dict[str, str], bytes]:
        head, _, rest = data.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines if ": " in line), rest

    warc, rest = split(record)
    http, payload = split(rest[: int(warc["Content-Length"])])
    return warc, http, payload


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write all pages as compressed WARC files into a new folder."""
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    digests = pages.select(pages["page_id"].cast("long").alias("page_id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    digests = staged(digests.where(F.col("size") >= REVISIT_BYTES).drop("size"), "payload-digests")
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Staged, so that Spark moves the pages for the join only if the revisits are too many to send around.
    revisits = digests.join(staged(shared, "shared-payloads"), "digest").where("page_id > refers_to")
    revisits = staged(revisits.select(F.col("page_id").alias("_revisit"), F.col("digest").alias("_digest"), "refers_to").distinct(), "revisits")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            made = [gzip.compress(warc_record(*row, date), COMPRESSION, mtime=0) for row in rows]
            yield pa.record_batch({"record": pa.array(made, pa.binary())})

    columns = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), payload.alias("payload"))
    # By payload too, since a page ID may come with several payloads.
    same = (columns["page_id"] == revisits["_revisit"]) & (F.sha2(columns["payload"], 256) == revisits["_digest"])
    found = columns.join(revisits, same, "left").select("page_id", "url", "payload", "refers_to")
    members = found.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    # The text writer puts bytes out as they are, which makes each file one stream of gzip members.
    members.write.option("lineSep", SEPARATOR).option("encoding", "ISO-8859-1").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and data of every gzip member that isn't empty."""
    at, view = 0, memoryview(content)
    while at < len(content):
        reader, end, parts = zlib.decompressobj(wbits=31), at, []
        while not reader.eof and end < len(content):
            parts.append(reader.decompress(view[end : end + 65_536]))
            end = min(end + 65_536, len(content))
        end -= len(reader.unused_data)
        if data := b"".join(parts):
            yield at, end - at, data
        at = end


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives in a folder and list their captures, with digests of what was read."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if k == "string" else pa.int64()) for n, k in (c.split() for c in CAPTURES.split(", "))])
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for offset, length, data in _members(content):
                    warc, http, payload = read_record(data)
                    url, revisit = warc.get("WARC-Target-URI"), warc["WARC-Type"] == "revisit"
                    size = int(http["Content-Length"]) if revisit else len(payload)
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
                    rows.append((url_key(url), _page_id(warc["WARC-Record-ID"]), url, size, digest, warc["WARC-Type"], _page_id(warc.get("WARC-Refers-To")), path, offset, length))
                yield pa.record_batch([pa.array(list(v), f.type) for v, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(scan, CAPTURES)


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures as sorted compressed blocks: first_key, last_key, lines, block."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[dict]) -> pa.RecordBatch:
            lines = "\n".join(json.dumps([row[n] for n in CAPTURE_NAMES], ensure_ascii=False) for row in rows)
            return pa.record_batch({"first_key": [rows[0]["url_key"]], "last_key": [rows[-1]["url_key"]], "lines": [len(rows)], "block": [zlib.compress(lines.encode())]})

        rows: list[dict] = []
        for batch in batches:
            rows += batch.to_pylist()
            while len(rows) >= BLOCK_LINES:
                yield block(rows[:BLOCK_LINES])
                rows = rows[BLOCK_LINES:]
        if rows:
            yield block(rows)

    # Page ID as a second key lets Spark split the captures of one URL or host.
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(pack, "first_key string, last_key string, lines long, block binary").write.parquet(folder)
    return captures.sparkSession.read.parquet(folder)


def _lines(block: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]


def index_captures(index: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The captures in an index: all of them, or those with one of the (sorted) URL keys."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if k == "string" else pa.int64()) for n, k in (c.split() for c in CAPTURES.split(", "))])
        for batch in batches:
            for block in batch.column(0).to_pylist():
                rows = _lines(block)
                if keys is not None:
                    stored = [row[0] for row in rows]
                    rows = [row for key in keys for row in rows[bisect_left(stored, key) : bisect_left(stored, key + "\0")]]
                if rows:
                    yield pa.record_batch([pa.array(list(v), f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    return index.select("block").mapInArrow(unpack, CAPTURES)


def read_captures(index: DataFrame, urls: Iterable[str]) -> DataFrame:
    """The stored payloads of some URLs: url, page_id, payload; a revisit has a null payload.

    Only the directory's keys are read for all blocks; then the blocks that can
    hold the URLs, and of the archives the files and byte ranges these give.
    """
    spark = index.sparkSession
    keys = sorted({url_key(url) for url in urls})

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            found = [(a, b) for a, b in spans if (i := bisect_left(keys, a)) < len(keys) and keys[i] <= b]
            yield pa.record_batch({"first_key": pa.array([a for a, _ in found], pa.string()), "last_key": pa.array([b for _, b in found], pa.string())})

    directory = index.select("first_key", "last_key").mapInArrow(holding, "first_key string, last_key string").distinct()
    blocks = index.join(directory, ["first_key", "last_key"], "left_semi")
    captures = [row for row in index_captures(blocks, keys).collect()]  # as many as the URLs asked for have
    ranges: dict[str, list[tuple]] = {}
    for row in captures:
        ranges.setdefault(row["path"], []).append((row["offset"], row["length"], row["url"], row["page_id"]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for offset, length, url, page_id in ranges[path]:
                    warc, _, payload = read_record(gzip.decompress(content[offset : offset + length]))
                    yield pa.record_batch({"url": pa.array([url]), "page_id": pa.array([page_id], pa.int64()), "payload": pa.array([None if warc["WARC-Type"] == "revisit" else payload], pa.binary())})

    if not ranges:
        return spark.createDataFrame([], "url string, page_id long, payload binary")
    files = spark.read.format("binaryFile").load(sorted(ranges))
    return files.select("path", "content").mapInArrow(read, "url string, page_id long, payload binary")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive pages, read the archives back, index them, and list every capture from the index."""
    spark = pages.sparkSession
    folder = new_run_folder(spark, "archive")
    write_archives(pages, f"{folder}/warc")
    captures = staged(scan_archives(spark, f"{folder}/warc"), "captures")
    index = build_index(captures, f"{folder}/index")
    return index_captures(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "url_key", "path", "offset", "length")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The archive capture of every page."""
    return archive_pages(pages(spark, root))
