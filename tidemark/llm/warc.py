"""Web archives (WARC) as a Spark data source, and archiving pages without repeating payloads.

Every task writes archives of its own, which get their final names when the
whole write succeeds. Reading plans one partition for each large archive or for
several small ones. Of a record the header is parsed first; conditions on its
fields decide whether anything else is looked at. A payload is read only if the
schema asks for it::

    (spark.read.format("warc").schema("target_uri string, payload binary")
     .option("record_type", "response").option("target_uri", "https://example.org/*").load(folder))

The conditions are options because Spark 4.1 shares the filters it pushes down to a
Python source between all uses of one loaded DataFrame, which loses rows.
Archives are written with every record compressed by itself (``.warc.gz``) and read
with or without that. Paths are opened with pyarrow's file systems, on the executors too.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.common import join_groups, stage

#: Column of each header field. An option of the same name keeps records with that value, or with that beginning if it ends with *.
FIELDS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
          "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "content_type": "content-type"}
SCHEMA = ", ".join(f"{name} string" for name in FIELDS) + ", payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Compression of each written record, 1 to 9.
LEVEL = 4
#: Bytes after which a task begins another archive, and bytes of small archives that one task reads.
LARGEST_ARCHIVE, READ_TOGETHER = 256 << 20, 64 << 20
#: Bytes and records that a task holds before it passes them on.
BATCH_BYTES, BATCH_RECORDS = 8 << 20, 4096


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else re.sub("^file:", "", path))


def header_text(value: str) -> str:
    """A header value on one line: control characters become percent escapes."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda found: f"%{ord(found[0]):02X}", value)


def record(fields: dict, payload: bytes | None, payload_bytes: int) -> bytes:
    """One archive record with a captured response; without a payload, only its HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    length = len(http) + len(payload or b"")
    head = [f"{name}: {header_text(value)}" for name, value in fields.items() if value is not None]
    lines = ["WARC/1.1", *head, "Content-Type: application/http; msgtype=response", f"Content-Length: {length}", "", ""]
    return b"".join(["\r\n".join(lines).encode(), http, payload or b"", b"\r\n\r\n"])


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with record_type, record_id, target_uri, refers_to, payload_digest, payload_bytes and payload."""

    def __init__(self, path: str):
        self.path, self.date = path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = file_system(self.path)
        system.create_dir(folder)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > LARGEST_ARCHIVE:
                    if out:
                        out.close()
                    names.append(f"{uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{folder}/_{names[-1]}", compression=None), 0
                size += out.write(gzip.compress(record({
                    "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id'] or uuid4().urn}>",
                    "WARC-Date": self.date, "WARC-Target-URI": row["target_uri"],
                    "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
                    "WARC-Profile": SAME_PAYLOAD if row["record_type"] == "revisit" else None,
                    "WARC-Payload-Digest": row["payload_digest"]}, row["payload"], row["payload_bytes"]), LEVEL))
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for name in (name for message in messages if message for name in message.names):
            system.delete_file(f"{folder}/_{name}")


def read_header(archive: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """The fields up to the next empty line, by lower-case name, and the bytes read; 0 at the end of the archive."""
    fields: dict[str, str] = {}
    name, begun, size = "", False, 0
    while line := archive.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text and begun:
            break
        if text and not begun:  # the version comes first
            begun = True
        elif text[:1] in (" ", "\t"):  # a folded line goes on with the last field
            fields[name] = f"{fields.get(name, '')} {text.strip()}"
        elif text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, size if begun else 0


def skip(archive: io.BufferedIOBase, size: int) -> None:
    if archive.seekable() and not isinstance(archive, gzip.GzipFile):
        archive.seek(size, io.SEEK_CUR)
        return
    while size > 0 and (passed := len(archive.read(min(size, 1 << 20)))):
        size -= passed


def records(archive: io.BufferedIOBase, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """The records whose header fields are wanted, as columns."""
    while (read := read_header(archive))[1]:
        header = read[0]
        left = int(header.get("content-length", 0))
        row = {column: header.get(name) for column, name in FIELDS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>")
        if not wanted(row):
            skip(archive, left)
            continue
        size = None
        if left and (row["content_type"] or "").startswith("application/http"):
            http, head = read_header(archive)
            left -= head
            if row["record_type"] == "revisit" and http.get("content-length", "").isdigit():
                size = int(http["content-length"])
        row["payload_bytes"] = left if size is None else size
        if with_payload:
            row["payload"] = archive.read(left) if row["record_type"] != "revisit" else None
        else:
            skip(archive, left)
        yield row


@dataclass
class Archives(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, conditions: dict[str, str]):
        self.path, self.schema, self.conditions = path, schema, conditions

    def wanted(self, row: dict) -> bool:
        return all(row[name] is not None and (row[name].startswith(value[:-1]) if value.endswith("*") else row[name] == value)
                   for name, value in self.conditions.items())

    def partitions(self) -> list[Archives]:
        system, folder = file_system(self.path)
        found = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        planned, size = [Archives([])], 0
        for file in sorted(found, key=lambda file: file.path):
            if file.base_name.startswith("_") or not file.base_name.endswith((".warc", ".warc.gz")):
                continue
            if planned[-1].paths and size + file.size > READ_TOGETHER:
                planned.append(Archives([]))
                size = 0
            planned[-1].paths.append(file.path)
            size += file.size
        return planned

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        schema = to_arrow_schema(self.schema)
        held, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                archive = gzip.GzipFile(fileobj=file) if path.endswith(".gz") else io.BufferedReader(file, 1 << 16)
                for row in records(archive, self.wanted, "payload" in schema.names):
                    held.append(row)
                    size += len(row.get("payload") or b"")
                    if size > BATCH_BYTES or len(held) >= BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, {name: self.options[name] for name in FIELDS if name in self.options})

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options["path"])


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 100) -> None:
    """Write one record for each page to archives in the folder ``path``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest page_id is a response; the others are revisits that refer to it
    and hold no payload. Rows that repeat an id and a payload are recorded alike. A null
    html is an empty payload; a page without an id is a response under a new
    name, and one without a url has no target.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    large = stage(pages.where(F.col("page_id").isNotNull() & (F.col("payload_bytes") >= least_bytes))
                  .select("page_id", "digest").distinct(), "page-digests")
    groups = stage(large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"),
                   "equal-payloads")
    revisits = join_groups(large, groups, "digest", "n").where("page_id > first").select("page_id", "digest", "first")
    (pages.join(revisits, ["page_id", "digest"], "left").select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), "first").alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def page_of(name: str) -> F.Column:
    """The page_id in a record's name; null for names given by others."""
    return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA, **only: str) -> DataFrame:
    """The records of all archives in a folder, with those ``columns`` of SCHEMA.

    ``only`` holds conditions on header fields, such as ``record_type="response"``.
    """
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).options(**only).load(path)
