"""Web archive (WARC) files as a Spark data source, and pages archived in them.

``spark.read.format("warc").load(folder)`` lists the files and plans them into
partitions of about equal size. Filters on headers are pushed into the reader:
it parses the headers of a record first and passes over the payload of every
record that a filter rejects, or whose payload the schema does not ask for.

Files are written with one gzip member for each record, as other tools expect;
plain files are read too, and there an unwanted payload is not even fetched.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter,
                                    In, InputPartition, IsNotNull, IsNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasebill.llm.staging import staged

# Columns and the header that each comes from. ``payload_length`` is the length that the server declared.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
           "payload_length": "content-length"}
SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK, PACKED = 1 << 20, 1 << 16
BATCH_ROWS, BATCH_BYTES = 2000, 8 << 20
PARTITION_BYTES = 128 << 20


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or, with ``refers_to``, a revisit that names the response holding the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    if uri is not None:
        # A URI has no white space or control characters; a line break would end the header.
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f]", lambda c: f"%{ord(c[0]):02X}", uri))
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Plain:
    """The bytes of an uncompressed file, record after record."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.size = source, source.size()

    def next_record(self) -> bool:
        return self.source.tell() < self.size

    def line(self) -> bytes:
        out = bytearray()
        while not out.endswith(b"\n"):
            at = self.source.tell()
            part = self.source.read(512)
            if not part:
                break
            end = part.find(b"\n") + 1
            out += part[:end] if end else part
            if end:
                self.source.seek(at + end)
        return bytes(out)

    def read(self, n: int) -> bytes:
        return self.source.read(n)

    def skip(self, n: int) -> None:
        self.source.seek(min(self.size, self.source.tell() + n))


class _Gzipped:
    """The same for a file in which every record is a gzip member of its own."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.packed, self.text, self.member = source, b"", b"", None

    def next_record(self) -> bool:
        while self.member is not None and self._more():  # what is left of the record before
            self.text = b""
        self.packed = self.packed or self.source.read(PACKED)
        self.member = zlib.decompressobj(31) if self.packed else None
        self.text = b""
        return self.member is not None

    def _more(self) -> bool:
        """Unpacks some more of this record."""
        if self.member.eof:
            return False
        packed = self.packed or self.source.read(PACKED)
        if not packed:
            raise EOFError("the archive ends within a record")
        self.text += self.member.decompress(packed, CHUNK)
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def line(self) -> bytes:
        while b"\n" not in self.text and self._more():
            pass
        end = self.text.find(b"\n") + 1 or len(self.text)
        out, self.text = self.text[:end], self.text[end:]
        return out

    def read(self, n: int) -> bytes:
        while not self.text and self._more():
            pass
        out, self.text = self.text[:n], self.text[n:]
        return out

    def skip(self, n: int) -> None:
        """Nothing to do: the next record begins with a member of its own."""


def _header_lines(file: _Plain | _Gzipped) -> Iterator[tuple[str, str]]:
    while (line := file.line().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        yield name.lower(), value.strip()


def read_records(source: pa.NativeFile, gzipped: bool, wanted: Callable[[dict], bool], payload: bool,
                 verify: bool = False) -> Iterator[dict]:
    """The header values, by column, of all records that are ``wanted``, with payloads only if asked for."""
    file = (_Gzipped if gzipped else _Plain)(source)
    while file.next_record():
        if not (version := file.line().strip()):
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record does not begin with its version: {version[:40]!r}")
        headers = dict(_header_lines(file))
        left = int(headers.pop("content-length", 0))
        if headers.get("content-type", "").startswith("application/http") and left:
            while (line := file.line()):
                left -= len(line)
                if not line.strip():
                    break
                name, _, value = line.decode("latin-1").partition(":")
                if name.lower() == "content-length":
                    headers["content-length"] = value.strip()
        else:
            headers["content-length"] = str(left)
        row = {column: headers.get(header) for column, header in HEADERS.items()}
        row |= {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]}
        row["payload_digest"] = (row["payload_digest"] or "").rpartition(":")[2] or None
        row["payload_length"] = None if row["payload_length"] is None else int(row["payload_length"])
        if not wanted(row):
            file.skip(left + 4)
            continue
        if not (payload or verify):
            file.skip(left + 4)
        else:
            kept, seen = bytearray(), hashlib.sha1()
            while left and (part := file.read(min(left, CHUNK))):
                left -= len(part)
                seen.update(part)
                kept += part if payload else b""
            told = base64.b32encode(seen.digest()).decode()
            if left or verify and row["record_type"] == "response" and told != row["payload_digest"]:
                raise ValueError(f"the payload of record {row['record_id']} is damaged")
            file.skip(4)
            row["payload"] = bytes(kept) if payload and row["record_type"] != "revisit" else None
        yield row


def _accepts(f: Filter) -> Callable[[dict], bool] | None:
    """What a filter asks of a header, or None if it cannot be told from headers."""
    column = f.attribute[0] if getattr(f, "attribute", None) and len(f.attribute) == 1 else None
    if column not in HEADERS:
        return None
    if isinstance(f, (EqualTo, EqualNullSafe)):
        return lambda row: row[column] == f.value
    if isinstance(f, In):
        return lambda row: row[column] in f.value
    if isinstance(f, StringStartsWith):
        return lambda row: row[column] is not None and row[column].startswith(f.value)
    if isinstance(f, IsNotNull):
        return lambda row: row[column] is not None
    if isinstance(f, IsNull):
        return lambda row: row[column] is None
    return None


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        super().__init__(paths)


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, schema: StructType, options: dict):
        self.folder, self.schema = folder, schema
        self.verify = str(options.get("verify", "false")).lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]):
        for f in filters:
            if _accepts(f) is None:
                yield f
            else:
                self.filters.append(f)

    def partitions(self) -> list[Files]:
        """Files in groups of about ``partitionBytes``; a larger file is a group of its own."""
        filesystem, inner = fs.FileSystem.from_uri(self.folder)
        found = filesystem.get_file_info(fs.FileSelector(inner, allow_not_found=True, recursive=True))
        files = sorted((f.path, f.size) for f in found if re.search(r"\.warc(\.gz)?$", f.base_name) and f.base_name[0] not in "._")
        groups, room = [], 0
        for path, size in files:
            if size > room or not groups:
                groups.append([])
                room = self.partition_bytes
            groups[-1].append(path)
            room -= size
        return [Files(g) for g in groups] or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self.folder)
        accepts = [_accepts(f) for f in self.filters]
        arrow, names = to_arrow_schema(self.schema), self.schema.names
        rows, held = [], 0
        for path in partition.value:
            gzipped = path.endswith(".gz")
            with filesystem.open_input_stream(path, compression=None) if gzipped else filesystem.open_input_file(path) as source:
                for row in read_records(source, gzipped, lambda r: all(a(r) for a in accepts), "payload" in names, self.verify):
                    rows.append({name: row.get(name) for name in names})
                    held += len(row.get("payload") or b"")
                    if len(rows) >= BATCH_ROWS or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)


class Written(WriterCommitMessage):
    def __init__(self, path: str | None):
        self.path = path


class WarcWriter(DataSourceArrowWriter):
    """One file for each task. Files appear under their names when the whole job has succeeded, so a task that
    was lost or ran twice leaves nothing behind that is read."""

    def __init__(self, folder: str):
        self.folder = folder
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        filesystem, inner = fs.FileSystem.from_uri(self.folder)
        path, sink = f"{inner}/_{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(len(batch)):
                row = [batch[c][i].as_py() for c in ("record_id", "target_uri", "payload", "refers_to")]
                if sink is None:
                    filesystem.create_dir(inner, recursive=True)
                    sink = filesystem.open_output_stream(path, compression=None)
                packer = zlib.compressobj(wbits=31)
                sink.write(packer.compress(record(row[0], row[1], row[2] or b"", row[3], self.date)) + packer.flush())
        if sink is None:
            return Written(None)
        sink.close()
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        filesystem, inner = fs.FileSystem.from_uri(self.folder)
        for path in (m.path for m in messages if m and m.path):
            filesystem.move(path, f"{inner}/{path.rpartition('/')[2][1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self.folder)
        for path in (m.path for m in messages if m and m.path):
            filesystem.delete_file(path)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets Spark push filters into it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Writes a record for every row of ``pages`` (page_id, url, html) to ``folder``.

    Of the pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest id holds the payload and the others refer to it; shorter
    payloads are stored every time. Record ids are ``urn:page:<page_id>``.

    A null html is an empty payload; a page without url has no target. Null ids
    count as the lowest and are written as ``null``; of repeated rows with the
    largest id, each holds its payload. Other columns are left out. An empty
    table writes no file.
    """
    register(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    named = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("null")))
    # Only digests are grouped. Staged, so that a payload with very many copies can be split in the join.
    shared = (pages.select("page_id", payload.alias("payload")).where(F.length("payload") >= revisit_from)
              .groupBy(F.sha2("payload", 256).alias("same")).agg(F.max("page_id").alias("held_by"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and held_by is not null").drop("n"))
    shared = staged(shared, "shared-payloads")
    rows = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256)).join(shared, "same", "left")
    refers = F.when(F.col("held_by").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("held_by")), named("held_by"))
    (rows.select(named("page_id").alias("record_id"), "target_uri", "payload", refers.alias("refers_to"))
     .write.format("warc").mode("append").save(folder))


def read_archive(spark: SparkSession, folder: str, schema: str = SCHEMA, verify: bool = False) -> DataFrame:
    """The records under ``folder``, with the columns that ``schema`` names (of ``SCHEMA``); ``verify`` compares
    every payload that is read with its digest."""
    register(spark)
    return spark.read.format("warc").schema(schema).option("verify", str(verify).lower()).load(folder)
