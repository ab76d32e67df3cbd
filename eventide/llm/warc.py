"""A Spark data source for WARC archives, for reading and writing."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    WriterCommitMessage)

from eventide.llm.storage import saved
from eventide.operators.joins import broadcast_if_small
from eventide.session import fresh_dir

# ``payload_bytes`` and ``payload_digest`` (upper-case base32 SHA-1) are those of the payload that was read.
# Revisits have those that their headers state, and so have all records if payloads aren't read.
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")
_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}

# An archive is closed once it is that large. Each one is read by one task.
ARCHIVE_BYTES = 256 << 20
_DATE = "1970-01-01T00:00:00Z"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(record: bytes) -> bytes:
    """A gzip member that also tells its own length, in the extra field SL, so readers can skip it."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"SL", 8, size, len(record))
            + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    head = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": _DATE,
            "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
            "WARC-Profile": _SAME_PAYLOAD if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{k}: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', v) if k == 'WARC-Target-URI' else v}"
             for k, v in head.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace") + block + b"\r\n\r\n"


# Ending of the files that list the archives of one write.
_LIST = ".archives"


@dataclass
class _Written(WriterCommitMessage):
    names: list[str]


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and folder of a path that Spark can use, which may name S3 by its Hadoop schemes."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class WarcWriter(DataSourceArrowWriter):
    """Writes archives to a folder of their own; once all tasks are done, a list names those that count.

    What lost or repeated tasks have written isn't on the list, so it is never
    read.  No archive has to be moved or copied.
    """

    def __init__(self, path: str):
        self.path, self.part = path, f"part-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = _store(self.path)
        store.create_dir(f"{root}/{self.part}")
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{self.part}/{names[-1]}", compression=None)
                out.write(_member(_record(row)))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(names)

    def commit(self, messages: list) -> None:
        store, root = _store(self.path)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{self.part}{_LIST}") as out:
            out.write("".join(f"{self.part}/{n}\n" for m in messages if m for n in m.names).encode())

    def abort(self, messages: list) -> None:
        store, root = _store(self.path)
        if store.get_file_info(f"{root}/{self.part}").type == fs.FileType.Directory:
            store.delete_dir(f"{root}/{self.part}")


@dataclass
class _Archive(InputPartition):
    path: str


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if v}


class _Record:
    """One record, inflated only as far as it is asked for."""

    def __init__(self, stream: io.BufferedReader, zipped: bool):
        self.stream, self.zipped, self.held, self.rest, self.end = stream, zipped, b"", None, None
        start = stream.tell()
        if zipped:
            head = stream.read(24)
            if len(head) == 24 and head[3] == 4 and head[12:14] == b"SL":
                self.end = start + struct.unpack("<I", head[16:20])[0]
                self.unpack, self.rest = zlib.decompressobj(-15), b""
            else:
                stream.seek(start)
                self.unpack, self.rest = zlib.decompressobj(31), b""

    def _more(self, n: int) -> bytes:
        if not self.zipped:
            return self.stream.read(n)
        if self.unpack.eof:
            return b""
        out = b""
        while not out and not self.unpack.eof:
            self.rest = self.unpack.unconsumed_tail or self.stream.read(min(n, 1 << 16))
            if not self.rest:
                break
            out = self.unpack.decompress(self.rest, n)
        return out

    def until(self, mark: bytes, start: int = 0) -> int:
        """Place after the first ``mark``; the end of the record if there is none."""
        while (at := self.held.find(mark, start)) < 0:
            if not (more := self._more(4096)):
                return len(self.held)
            self.held += more
        return at + len(mark)

    def upto(self, size: int) -> None:
        parts, have = [self.held], len(self.held)
        while have < size and (more := self._more(min(size - have, 1 << 20))):
            parts.append(more)
            have += len(more)
        self.held = b"".join(parts)

    def skip(self, size: int) -> None:
        """Go to the next record; this one has ``size`` bytes."""
        if self.end is not None:
            self.stream.seek(self.end)
        elif self.zipped:
            while self._more(1 << 20):
                pass
            self.stream.seek(-len(self.unpack.unused_data), io.SEEK_CUR)
        else:
            self.stream.seek(size - len(self.held), io.SEEK_CUR)


class WarcReader(DataSourceReader):
    """Plans a partition per archive: those in the folder itself, and those that a finished write has listed.

    Headers are parsed first.  Records that the pushed filters exclude are
    skipped, and payloads are inflated unless the option ``payload`` is false.
    """

    def __init__(self, path: str, payload: str):
        self.path, self.payload, self.wanted = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name == "payload_digest" and self.payload != "false":
                yield f  # known only once the payload is read
            elif name in _FIELDS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (name in _FIELDS and isinstance(f, IsNotNull) and name == "record_type"):
                yield f

    def partitions(self) -> list[_Archive]:
        store, root = _store(self.path)
        info = store.get_file_info(root)
        files = [x.path for x in ([info] if info.type == fs.FileType.File else store.get_file_info(fs.FileSelector(root)))]
        names = [x for x in files if re.search(r"\.warc(\.gz)?$", x)]
        for listed in (x for x in files if x.endswith(_LIST)):
            with store.open_input_stream(listed) as lines:
                names += [f"{root}/{x}" for x in lines.read().decode().split()]
        return [_Archive(x) for x in sorted(names)] or [_Archive("")]

    def read(self, partition: _Archive) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = _store(self.path)
        with io.BufferedReader(store.open_input_file(partition.path), 1 << 20) as stream:
            while start := stream.peek(2)[:2]:
                record = _Record(stream, start == b"\x1f\x8b")
                body = record.until(b"\r\n\r\n")
                head = _headers(record.held[:body])
                size = body + int(head.get("content-length", 0))
                row = {k: head.get(v) for k, v in _FIELDS.items()}
                for k in ("record_id", "refers_to"):
                    row[k] = row[k] and row[k].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
                if all(row[k] in v for k, v in self.wanted.items()):
                    at, length = body, size - body
                    if head.get("content-type", "").startswith("application/http"):
                        at = record.until(b"\r\n\r\n", body)
                        length = int(_headers(record.held[body:at]).get("content-length", size - at))
                    payload = None
                    if self.payload != "false" and row["record_type"] != "revisit":
                        record.upto(size)
                        payload = record.held[at:size]
                        length, row["payload_digest"] = len(payload), _digest(payload)
                        if self.payload == "measured":
                            payload = None
                    yield (*(row[k] for k in ("record_id", "record_type", "target_uri", "refers_to")),
                           length, row["payload_digest"], payload)
                record.skip(size + 4)


class WarcSource(DataSource):
    """``format("warc")``: ``load`` and ``save`` take a folder that all executors share.

    Option ``payload`` (default true): false leaves payloads out, undecoded;
    measured reads them for their length and digest, but leaves them out too.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        payload = self.options.get("payload", "true").lower()
        if payload not in ("true", "false", "measured"):
            raise ValueError(f"payload is true, false or measured, not {payload}")
        return WarcReader(self.options["path"], payload)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; use mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark push filters down to Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_pages(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Archive ``pages(page_id, url, html)``, each payload once.

    Of records with equal payloads of ``revisit_from`` bytes or more, those with
    the smallest page_id are responses; others revisit it.  Smaller payloads are
    always responses.  A null html is an empty payload.  A null page_id is a
    record without a number, which revisits if a numbered one has its payload.
    Control characters and spaces in URLs are percent-encoded.  Other columns
    are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(F.length(payload) >= revisit_from, F.sha1(payload))
    copies = pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    copies = saved(copies.where("n > 1 and digest is not null and first is not null").drop("n"), "equal-payloads")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = pages.withColumn("digest", digest).join(broadcast_if_small(copies), "digest", "left").select(
        urn("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, urn("first")).alias("refers_to"),
        F.length(payload).cast("long").alias("payload_bytes"), F.lit(None).cast("string").alias("payload_digest"),
        payload.alias("payload"))
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records found in them."""
    register(spark)
    path = fresh_dir(spark, "warc")
    write_pages(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"), path)
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) as bigint)")
    return spark.read.format("warc").option("payload", "measured").load(path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
