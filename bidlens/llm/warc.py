"""Web archives (WARC 1.1): a writer, and a reader that salvages damaged files.

Each record is a gzip member of its own. When a member or record fails its
checks, the reader looks for the next valid member or version line, goes on
there and reports the bytes in between as a gap. The same goes for the unpacked
data of a member that holds several records. What is read from a member, and
gaps inside it, are reported at the member's place.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.scan import stored

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
RECORD = ("file string, offset long, length long, record_type string, record_id string, refers_to string, "
          "uri string, payload_bytes long, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page: int, uri: str, payload: bytes, first: int | None, date: str) -> bytes:
    """One record: a response, or a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', uri)}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response"]
    if first is not None:
        head += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int) -> tuple[dict, int] | None:
    """The record that starts at ``at`` and its end, if it passes all checks."""
    end = data.find(b"\r\n\r\n", at)
    if not VERSION.match(data, at) or end < 0:
        return None
    head = {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
    size = head.get("content-length", "")
    stop = end + 4 + int(size) if size.isdecimal() else len(data) + 1
    block = data[end + 4:stop]
    if data[stop:stop + 4] != b"\r\n\r\n" or head.get("warc-block-digest", "").removeprefix("sha1:") not in ("", digest(block)):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
    bare = lambda name: head.get(name, "").strip("<>").removeprefix("urn:page:") or None
    revisit = head.get("warc-type") == "revisit"
    return {"record_type": head.get("warc-type"), "record_id": bare("warc-record-id"), "refers_to": bare("warc-refers-to"),
            "uri": head.get("warc-target-uri"), "payload_bytes": int(length[1]) if revisit and length else len(payload),
            "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or digest(payload),
            "payload": None if revisit else payload}, stop + 4


def _member(data: memoryview, at: int) -> tuple[bytes, int, bool]:
    """What can be unpacked of the gzip member at ``at``, where that ends, and
    whether the member is whole."""
    machine, out = zlib.decompressobj(31), []
    for start in range(at, len(data), CHUNK):
        before = machine.copy()
        try:
            out.append(machine.decompress(data[start:start + CHUNK]))
        except zlib.error:
            # an error drops all that its call unpacked: go up to it byte by byte
            for stop in range(start, min(start + CHUNK, len(data))):
                try:
                    out.append(before.decompress(data[stop:stop + 1]))
                except zlib.error:
                    return b"".join(out), stop, False
        if machine.eof:
            return b"".join(out), min(start + CHUNK, len(data)) - len(machine.unused_data), True
    return b"".join(out), len(data), False


def _unpacked_records(data: bytes) -> list[dict | None]:
    """The records in a member's content, with None for each gap."""
    found, at = [], 0
    while at < len(data):
        if record := parse_record(data, at):
            found.append(record[0])
            at = record[1]
        else:
            if not found or found[-1] is not None:
                found.append(None)
            version = VERSION.search(data, at + 1)
            at = version.start() if version else len(data)
    return found


def read_records(data: bytes) -> Iterator[tuple[int, int, dict | None]]:
    """(start, end, record) of all that can be read; the record of a gap is None."""
    view, at, lost = memoryview(data), 0, None
    while at < len(data):
        found, end, whole = [], at, True
        if data.startswith(MEMBER, at):
            inner, stop, whole = _member(view, at)
            found = _unpacked_records(inner)
            if not whole:
                found = found[:-1]  # the last one reaches to the damage
            if whole or any(found):
                end = stop
        elif record := parse_record(data, at):
            found, end = [record[0]], record[1]
        if end > at:
            if lost is not None:
                yield lost, at, None
            for record in found:
                yield at, end, record
            lost = None if whole else at
            at = end
        else:
            lost = at if lost is None else lost
            version = VERSION.search(data, at + 1)
            ahead = [x for x in (data.find(MEMBER, at + 1), version.start() if version else -1) if x >= 0]
            at = min(ahead, default=len(data))
    if lost is not None:
        yield lost, len(data), None


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z", least_bytes: int = 0,
                   file_bytes: int = 64 << 20) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` as archives of about
    ``file_bytes`` under ``folder`` and returns their paths (``file``).

    Of pages with equal payloads of ``least_bytes`` or more, that with the
    smallest id is stored and the others refer to it. Null pages are empty.
    Files of tasks that were run again are not in the result.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html"))
    key = F.when(F.length("html") >= least_bytes, F.sha2("html", 256))
    pages = pages.withColumn("key", key)
    firsts = pages.groupBy("key").agg(F.min("page_id").alias("first")).where("key is not null")
    where = re.sub(r"^file:/+", "/", folder)

    def write(batches):
        store, path = fs.FileSystem.from_uri(where)
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        out, name, made, size = None, "", 0, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{made}.warc.gz"
                    out, made, size = store.open_output_stream(f"{path}/{name}", compression=None), made + 1, 0
                first = page["first"] if page["first"] != page["page_id"] else None
                machine = zlib.compressobj(wbits=31)
                record = make_record(page["page_id"], page["url"], page["html"], first, date)
                data = machine.compress(record) + machine.flush()
                out.write(data)
                size += len(data)
                if size >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"file": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    return stored(pages.join(firsts, "key", "left").drop("key").mapInArrow(write, "file string"), "archives")


def read_archives(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """One row per record in the archives under ``folder`` (or only in
    ``files``), and one of type ``gap`` for each stretch that could not be read.
    Files are read whole, one at a time."""
    data = spark.read.format("binaryFile").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    if files is not None:
        data = data.join(files, "file", "left_semi")

    def read(batches):
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for start, end, record in read_records(content.as_py()):
                    rows.append({"file": name.as_py(), "offset": start, "length": end - start,
                                 **(record or {"record_type": "gap"})})
                    size += len(rows[-1].get("payload") or b"")
                    if size > 4 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return data.mapInArrow(read, RECORD)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds[k]) for n, k in fields],
                                      names=[n for n, _ in fields])
