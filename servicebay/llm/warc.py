"""WARC archives as a Spark data source, and a job that archives pages without storing a payload twice.

Each record is a gzip member of its own, as usual, and notes its compressed length in the member's
header. A reader can therefore decompress a record's first bytes, look at its type and headers, and
pass over a payload that nobody asked for. Archives of other writers lack the note and are read through.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from servicebay.llm.storage import stored

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
    "payload_bytes long, payload binary"
)
#: Columns that are headers of the record, by header name.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_BYTES = 1 << 13
_PARTITION_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI; tasks and Spark's driver must both reach it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def member(record: bytes) -> bytes:
    """``record`` as one gzip member whose header tells both its lengths."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return struct.pack("<4BI2BH2sHII", 31, 139, 8, 4, 0, 0, 255, 12, b"sl", 8, 24 + len(body), len(record) & 0xFFFFFFFF) + body


def record_bytes(row: dict, date: str) -> bytes:
    """A response record with its payload, or a revisit record with the headers alone."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (payload if row["record_type"] == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    lines += [f"{name}: {' '.join(row[c].split())}" for c, name in HEADERS.items() if row[c] is not None]
    lines += [f"WARC-Profile: {SAME_PAYLOAD}"] * (row["record_type"] == "revisit")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(f: BinaryIO, wanted: dict[str, set], payload: bool) -> Iterator[dict]:
    """Records whose headers have the ``wanted`` values; payloads are decompressed only if asked for."""
    at = 0
    while start := f.read(_HEAD_BYTES):
        known = start[3:4] == b"\x04" and start[12:14] == b"sl"
        inflate = zlib.decompressobj(31)
        data = inflate.decompress(start, _HEAD_BYTES)
        while (end := data.find(b"\r\n\r\n")) < 0 and not inflate.eof and (more := inflate.unconsumed_tail or f.read(_HEAD_BYTES)):
            data += inflate.decompress(more, _HEAD_BYTES)
        named = dict(line.split(": ", 1) for line in data[:end].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
        row = {c: named.get(name) for c, name in HEADERS.items()}
        keep = all(row[c] in values for c, values in wanted.items())
        if not known or keep and (payload or data.find(b"\r\n\r\n", end + 4) < 0):
            parts = [data]
            while not inflate.eof and (more := inflate.unconsumed_tail or f.read(_BATCH_BYTES)):
                parts.append(inflate.decompress(more))
            data = b"".join(parts)
        at = at + struct.unpack("<I", start[16:20])[0] if known else f.tell() - len(inflate.unused_data)
        f.seek(at)
        if keep:
            block = data[end + 4 : end + 4 + int(named.get("Content-Length", 0))]
            http, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            length = [int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            yield row | {"payload_bytes": length[0] if length else len(body), "payload": body if payload else None}


@dataclass
class Written(WriterCommitMessage):
    """The file a task has written, or none if it had no records."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes a file for each task; a list of the files of finished tasks makes them visible together."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, folder = _open(self.path)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in (row for k in range(0, len(batch), 256) for row in batch.slice(k, 256).to_pylist()):
                if out is None:
                    fs.create_dir(folder, recursive=True)
                    out = fs.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(member(record_bytes(row, self.date)))
        if out is None:
            return Written(None)
        out.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        fs, folder = _open(self.path)
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/_files-{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m and m.name).encode())


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        fs, folder = _open(self.path)
        found = {f.base_name: f for f in fs.get_file_info(pafs.FileSelector(folder, recursive=False)) if f.is_file}
        lists = [f for name, f in found.items() if name.startswith("_files-")]
        names = [n for f in lists for n in fs.open_input_stream(f.path).read().decode().split()] if lists else [n for n in found if n.endswith(".warc.gz")]
        groups, size = [], _PARTITION_BYTES
        for f in (found[n] for n in sorted(names)):
            if size + f.size > _PARTITION_BYTES:
                groups.append(Files([]))
                size = 0
            groups[-1].paths.append(f.path)
            size += f.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        fs, _ = _open(self.path)
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.columns])
        rows, size = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as f:
                for row in records(f, self.wanted, "payload" in self.columns):
                    rows.append({c: row[c] for c in self.columns})
                    size += 200 + len(row["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` over a folder of .warc.gz files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only added to; write to a new folder or append")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Records of the archives in ``path`` with the given columns (all of ``SCHEMA`` by default).

    Without ``payload`` among them, payloads are passed over. Equality filters on headers reach the reader.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    kinds = dict(c.split() for c in SCHEMA.split(", "))
    return spark.read.format("warc").schema(", ".join(f"{c} {kinds[c]}" for c in columns or kinds)).load(path)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to the folder ``path``.

    Of equal payloads of at least ``least_bytes``, the page of largest id is stored as response, and the
    others revisit it. Smaller ones are all stored. A null html is an empty payload and a null url gives
    no target. Rows that repeat the largest id are all stored. Other columns are ignored.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = pages.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    first = stored(first.filter("n > 1").select("digest", "original"), "stored-payloads")
    revisit = F.col("original") != F.col("page_id")
    pages.join(first, "digest", "left").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisit, F.concat(F.lit("urn:page:"), "original")).alias("refers_to"),
        "payload_bytes",
        F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of ``archive_pages``: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Stored payloads are measured and hashed anew; revisits are read from their headers alone.
    """
    page = F.substring_index("record_id", ":", -1).cast("long").alias("page_id")
    stored_pages = read_warc(spark, path, "record_id", "record_type", "payload").filter("record_type = 'response'")
    revisits = read_warc(spark, path, "record_id", "record_type", "payload_bytes", "payload_digest", "refers_to")
    return stored_pages.select(
        page, F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"),
    ).union(
        revisits.filter("record_type = 'revisit'").select(
            page, "payload_bytes", F.substring_index("payload_digest", ":", -1), "record_type",
            F.substring_index("refers_to", ":", -1).cast("long"),
        )
    )
