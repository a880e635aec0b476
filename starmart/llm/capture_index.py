"""Web archives with a two-level capture index.

Pages become WARC records, each compressed on its own, in files that Spark
tasks write side by side. The index sorts all captures by reversed host and
path, cuts them into compressed blocks and keeps only each block's first key in
a sparse directory. A lookup searches the directory, reads the few blocks that
can hold its key, and then exactly the bytes of the records found.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import saved
from starmart.workspace import read_table, work_folder

BLOCK_LINES = 3000
FILE_BYTES = 1 << 30
READ_SPAN = 64 << 20

_URL = re.compile(r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", re.I | re.S)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "key string, page_id long, file string, start long, length long"
RECORD = "url string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then the path, without the fragment."""
    match = _URL.match(url or "")
    if not match:
        return (url or "").partition("#")[0].lower()
    host, port, path = match.groups()
    return ",".join(reversed(host.lower().split("."))) + (port or "") + ")" + (path or "/")


def _record(url: str, page_id: int | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, which still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {json.dumps(url)[1:-1]}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"] if refers_to is not None else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _parsed(data: bytes) -> dict:
    """A record's fields, with the payload checked against its digest."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"Damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    return {
        "url": json.loads(f'"{fields["WARC-Target-URI"]}"'),
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(http.decode().rsplit("Content-Length: ", 1)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record under ``folder``; returns the captures.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is stored and the others refer to it. Pages without a
    page_id refer to a stored copy if one has an id, and are stored otherwise;
    rows that share the largest page_id are all stored. A null html is an empty
    payload and a null url an empty one. A task that is repeated writes new
    files, and only the files of finished tasks are named in the result.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
    ).withColumn("sha1", F.sha1("html"))
    copies = (
        pages.where(F.length("html") >= least_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1")
        .select("sha1", "stored")
    )
    refers = F.when((F.length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    marked = pages.join(copies, "sha1", "left").select("page_id", "url", "html", "sha1", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "sha1", "refers_to"))):
                    page_id, url, html, sha1, refers_to = (x.as_py() for x in row)
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    data = _record(url, page_id, html, base64.b32encode(bytes.fromhex(sha1)).decode(), refers_to, date)
                    out.write(data)
                    rows.append({"key": url_key(url), "page_id": page_id, "file": name, "start": at, "length": len(data)})
                    at += len(data)
                yield _batch(rows, _CAPTURE)
        finally:
            if out is not None:
                out.close()

    return saved(marked.mapInArrow(write, CAPTURE), "captures")


_CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())])
_RECORD = pa.schema([
    ("url", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
_BLOCK = pa.schema([("key", pa.string()), ("shard", pa.string()), ("start", pa.int64()), ("length", pa.int64())])


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


@dataclass
class CaptureIndex:
    """Where an index lies, and the first and last key of each of its shards, in order."""

    folder: str
    shards: list[tuple[str, str, str]]


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort ``captures`` into compressed blocks with a sparse directory per shard.

    Captures of one key are ordered by page_id and may fill many blocks and
    shards. Only one line per shard, that is per task, reaches the driver.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, directory, at, lines, last = uuid.uuid4().hex, [], 0, [], ""
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}.blocks") as out:

            def block() -> int:
                data = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), mtime=0)
                out.write(data)
                directory.append([lines[0][0], at, len(data)])
                return at + len(data)

            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(row)
                    last = row[0]
                    if len(lines) == block_lines:
                        at, lines = block(), []
            if lines:
                at = block()
        with files.open_output_stream(f"{root}/{name}.directory") as out:
            out.write(json.dumps(directory).encode())
        if directory:
            yield pa.record_batch([pa.array([directory[0][0]]), pa.array([last]), pa.array([name])], names=["first", "last", "shard"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id", "file", "start")
    shards = ordered.select("key", "page_id", "file", "start", "length").mapInArrow(write, "first string, last string, shard string").collect()
    return CaptureIndex(folder, sorted(tuple(s) for s in shards))


def find_captures(index: CaptureIndex, keys: DataFrame) -> DataFrame:
    """All captures of each distinct non-null ``key``; keys that were never captured give no row."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(index.folder)
        firsts, lasts = [s[0] for s in index.shards], [s[1] for s in index.shards]

        @lru_cache(4)
        def directory(shard: str) -> tuple[list[str], list]:
            with files.open_input_stream(f"{root}/{shard}.directory") as f:
                blocks = json.loads(f.read())
            return [b[0] for b in blocks], blocks

        for batch in batches:
            rows = []
            for key in batch.column("key").to_pylist():
                for _, _, shard in index.shards[bisect_left(lasts, key) : bisect_right(firsts, key)]:
                    heads, blocks = directory(shard)
                    # The block before the first one that starts with the key can end with it.
                    for _, start, length in blocks[max(bisect_left(heads, key) - 1, 0) : bisect_right(heads, key)]:
                        rows.append({"key": key, "shard": shard, "start": start, "length": length})
                    if len(rows) >= 10_000:
                        yield _batch(rows, _BLOCK)
                        rows = []
            yield _batch(rows, _BLOCK)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(index.folder)
        place, lines = None, {}
        for batch in batches:
            for key, shard, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if (shard, start) != place:
                    with files.open_input_file(f"{root}/{shard}.blocks") as f:
                        data = gzip.decompress(f.read_at(length, start))
                    place, lines = (shard, start), {}
                    for line in map(json.loads, data.decode().split("\n")):
                        lines.setdefault(line[0], []).append(dict(zip(_CAPTURE.names, line)))
                if key in lines:
                    yield _batch(lines[key], _CAPTURE)

    wanted = keys.select("key").where("key is not null").distinct()
    blocks = wanted.sortWithinPartitions("key").mapInArrow(search, "key string, shard string, start long, length long")
    return blocks.repartition("shard", "start").sortWithinPartitions("shard", "start", "key").mapInArrow(read, CAPTURE)


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of ``captures``, read by byte range and checked; without ``payloads`` that column is null."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, start, length in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "length"))):
                if file != name:
                    name, source = file, files.open_input_file(f"{root}/{file}")
                record = _parsed(source.read_at(length, start))
                rows.append(record if payloads else record | {"payload": None})
                if len(rows) == 500:
                    yield _batch(rows, _RECORD)
                    rows = []
            yield _batch(rows, _RECORD)

    near = captures.repartition("file", F.floor(F.col("start") / READ_SPAN)).sortWithinPartitions("file", "start")
    return near.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index them, and read every page back through the index."""
    pages = read_table(spark, data_dir, "pages")
    folder = work_folder(spark, "archives")
    captures = write_archives(pages, f"{folder}/warc")
    index = build_index(captures, f"{folder}/index")
    found = find_captures(index, captures.select("key"))
    return read_records(found, f"{folder}/warc", payloads=False).drop("payload", "url")
