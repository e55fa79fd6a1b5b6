"""Write web pages to WARC archives, and read archives back.

Pages are sorted by key over all tasks, and each task writes its range to files that it rolls by their compressed
size. A payload that several pages share is stored once, as a response; the other pages revisit it. A file is
written under a temporary name and renamed when it is whole; the manifest then lists the files. The ranges are fixed before the
first file is written and records carry no clock time, so a task that runs again replaces its files by equal ones. Readers open only
what the manifest lists.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored with every page.
SHARED_FROM = 1000
#: Compressed bytes after which a task starts a new file, and payload bytes handed on at a time when reading.
FILE_BYTES, BATCH_BYTES = 1 << 28, 1 << 22
#: Parts that the pages with one payload are dealt into before they look up its response.
PARTS = 64
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, records long, bytes long, sha1 string"


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """File system and path of a folder, given as a path or as a file, hdfs, s3, s3a or gs address."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", folder)))


def _record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A compressed record: each is a gzip member of its own, so that readers can start at any."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _name(digest: bytes) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=digest[:16], version=5)}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(data).decode()


class _Files:
    """The files of one task: rolled by size, renamed when whole."""

    def __init__(self, folder: str, shard: int, attempt: int, limit: int, date: str) -> None:
        self.system, self.path = open_folder(folder)
        self.shard, self.attempt, self.limit, self.date = shard, attempt, limit, date
        self.number, self.out, self.done = 0, None, []
        self.system.create_dir(f"{self.path}/_temporary", recursive=True)

    def place(self) -> str:
        """A name for the next record that no other record has."""
        return _name(hashlib.sha1(f"{self.shard}/{self.number}/{self.records if self.out else 0}".encode()).digest())

    def add(self, record: bytes) -> None:
        if self.out and self.size + len(record) > self.limit:
            self.close()
        if not self.out:
            self.file = f"pages-{self.shard:06d}-{self.number:06d}.warc.gz"
            self.temporary = f"{self.path}/_temporary/{self.file}.{self.attempt}"
            self.out, self.size, self.records, self.digest = self.system.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha1()
            info = {"WARC-Type": "warcinfo", "WARC-Record-ID": self.place(), "WARC-Date": self.date, "WARC-Filename": self.file,
                    "Content-Type": "application/warc-fields"}
            self._write(_record(info, b"format: WARC File Format 1.1\r\n"))
        self._write(record)

    def _write(self, record: bytes) -> None:
        self.out.write(record)
        self.digest.update(record)
        self.size += len(record)
        self.records += 1

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.system.move(self.temporary, f"{self.path}/{self.file}")
            self.done.append((self.file, self.records, self.size, self.digest.hexdigest()))
            self.out = None
            self.number += 1


def _field(value: object) -> str | None:
    """A value on one line: white space and control characters as percent codes."""
    return None if value is None else re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", str(value))


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
               date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page to archives in the new folder ``folder``; returns the manifest (file, records, bytes, sha1).

    A null payload counts as empty, a null key or URL is left out of its record, and repeated rows each get a record. Of the
    pages with one payload of at least 1,000 bytes, that with the greatest key (and URL) holds it; the rest refer to it. ``date``
    is the time of capture, the same for all records.
    """
    whole = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), whole.alias("payload"), F.unhex(F.sha1(whole)).alias("digest"))
    # Which page holds a shared payload is settled without the payloads, in parts, so that no task gathers all copies of one.
    shared = (rows.where(F.octet_length("payload") >= SHARED_FROM)
              .select("key", "url", "digest", F.pmod(F.xxhash64("key", "url"), F.lit(PARTS)).alias("part")))
    parts = shared.groupBy("digest", "part").agg(F.max(F.struct("key", "url")).alias("best"), F.count("*").alias("copies"))
    own = Window.partitionBy("digest")
    holders = parts.select("digest", "part", F.max("best").over(own).alias("holder"), F.sum("copies").over(own).alias("copies")).where("copies > 1")
    marks = shared.select("key", "digest", "part").distinct().join(holders.drop("copies"), ["digest", "part"]).select("key", "digest", "holder")
    # A mark sorts before the pages that it is about.
    ordered = (rows.withColumn("is_page", F.lit(True)).unionByName(marks.withColumn("is_page", F.lit(False)), True)
               .repartitionByRange("key", "digest").sortWithinPartitions("key", "digest", "is_page", "url")
               .select("is_page", F.col("key").cast("string").alias("key"), "url", "payload", "digest",
                       F.col("holder.key").cast("string").alias("holder"), F.col("holder.url").alias("holder_url")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, mark, held = _Files(folder, task.partitionId(), task.taskAttemptId(), file_bytes, date), None, False
        for batch in batches:
            for is_page, name, target, body, digest, holder, holder_url in zip(*batch.columns):
                name, target, digest = name.as_py(), target.as_py(), digest.as_py()
                if not is_page.as_py():
                    mark, held = (name, digest, holder.as_py(), holder_url.as_py()), False
                    continue
                body = body.as_py()
                copied = mark is not None and mark[:2] == (name, digest)
                holds = not copied or not held and mark[2:] == (name, target)
                held |= copied and holds
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
                fields = {"WARC-Type": "response" if holds else "revisit",
                          "WARC-Record-ID": _name(digest) if holds and len(body) >= SHARED_FROM else files.place(),
                          "WARC-Date": date, "WARC-Target-URI": _field(target), "Page-ID": _field(name), "WARC-Payload-Digest": _sha1(digest),
                          "Content-Type": "application/http; msgtype=response"}
                if holds:
                    block += body
                else:
                    fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _name(digest), "WARC-Refers-To-Date": date,
                               "WARC-Refers-To-Target-URI": _field(mark[3]), "Refers-To-Page-ID": _field(mark[2])}
                files.add(_record(fields | {"WARC-Block-Digest": _sha1(hashlib.sha1(block).digest())}, block))
        files.close()
        if files.done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*files.done)], ["file", "records", "bytes", "sha1"])

    ordered.mapInArrow(run, _MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an open archive file; field names are in lower case."""
    with gzip.GzipFile(fileobj=source) as file:
        while version := file.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record where one should start: {version[:40]!r}")
            fields = {}
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            size = int(fields["content-length"])
            block = file.read(size)
            if len(block) < size or file.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
            yield fields, block


def _page(fields: dict[str, str], block: bytes) -> tuple:
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"payload of record {fields['warc-record-id']} does not match its digest")
    return (fields.get("page-id"), fields.get("warc-target-uri"), kind, fields["warc-record-id"], fields.get("warc-refers-to"),
            fields.get("refers-to-page-id"), size, digest.hex(), payload if kind == "response" else None)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record in the archives that the manifest of ``folder`` lists.

    Columns: page_id and url as text; record_type, response or revisit; record_id and refers_to, the record that a revisit refers
    to, with refers_to_page; payload_bytes and payload_digest (SHA-1 in hex) of the full payload; and payload, null for revisits.
    A payload that does not match its digest, or a file that is cut short, stops the job.
    """
    names = ["page_id", "url", "record_type", "record_id", "refers_to", "refers_to_page", "payload_bytes", "payload_digest", "payload"]
    types = [*[pa.string()] * 6, pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as source:
                for fields, block in read_records(source):
                    if fields["warc-type"] in ("response", "revisit"):
                        rows.append(_page(fields, block))
                        size += len(block)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    files = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")
    schema = ", ".join(f"{name} {'long' if kind == pa.int64() else kind}" for name, kind in zip(names, types))
    return files.repartition(max(1, files.count())).mapInArrow(run, schema)
