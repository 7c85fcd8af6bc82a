"""WARC archives of web pages, read back through an index of byte ranges.

The archives are ``.warc.gz`` files with one gzip member per record, as other
tools expect. Writing gives an index first: file, offset, length, URL and
digest of every record. Reading takes any selection of the index, sorts it by
place, and fetches neighbouring records with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import save

INDEX = "page_id long, url string, payload_digest string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GAP, MOST = 64 * 1024, 8 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The store of a path and the path in it; also for ``file:/folder``, as Hadoop writes it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, with the payload's length, but not the payload."""
    name = lambda x: f"<urn:page:{'' if x is None else x}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of ``RECORDS`` from one record; a response's digest is that of the payload found."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    if not version.startswith("WARC/") or not revisit and (told != digest(payload) or size != len(payload)):
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    number = lambda x: int(x) if (x := (x or "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")), "payload_bytes": size, "payload_digest": told, "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, date: str, revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; return their index.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the smallest page_id is a response and the others revisit it. A null html
    is an empty payload; a null url leaves the record without a target. Rows
    that repeat the smallest id are responses each.

    Each task writes one file. A task that is repeated after a failure writes
    another; the index names only those that count.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    marked = rows.join(first.where("n > 1").drop("n"), "sha1", "left")
    marked = marked.select("page_id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            index = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(record(page_id, url, payload, refers_to, date), 6, mtime=0)
                out.write(data)
                index.append((page_id, url, digest(payload), f"{folder}/{name}", at, len(data)))
                at += len(data)
            names = [f.split()[0] for f in INDEX.split(", ")]
            kinds = [pa.string() if n in ("url", "payload_digest", "file") else pa.int64() for n in names]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*index) if index else [()] * len(names), kinds)], names=names)
        if out:
            out.close()

    return save(marked.mapInArrow(write, INDEX), "warc-index")


def joined_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group sorted (file, offset, length) into reads: small gaps are read over, and no read grows too large."""
    file, group = None, []
    for name, offset, length in places:
        if group and (name != file or offset > sum(group[-1]) + GAP or offset + length > group[0][0] + MOST):
            yield file, group
            group = []
        file = name
        group.append((offset, length))
    if group:
        yield file, group


def read_records(index: DataFrame) -> DataFrame:
    """The ``RECORDS`` that the rows of ``index`` (or of a selection from it) name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        name, source = None, None
        for file, ranges in joined_ranges(rows):
            if file != name:
                store, path = file_system(file)
                name, source = file, store.open_input_file(path)
            start, end = ranges[0][0], sum(ranges[-1])
            data = source.read_at(end - start, start)
            found = [parse(gzip.decompress(data[offset - start : offset - start + length])) for offset, length in ranges]
            yield pa.RecordBatch.from_pylist(found, schema=arrow_schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow_schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in RECORDS.split(", ")])
    # the index is tiny beside the archives, so the bytes to read decide on the number of tasks
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    places = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORDS)
