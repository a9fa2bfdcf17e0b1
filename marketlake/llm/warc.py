"""WARC archives: written by Spark's text writer, read by a Python data source.

Payloads that occur more than once are stored once; the other records revisit
that one.  The reader plans one partition per group of files, takes record-type
and header predicates, parses a record's headers first and passes over payloads
that nobody asked for without decoding them.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow.fs as fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from .frames import column

_RECORD_END = "\r\n\r\n"
_ID = "urn:page:"
#: Bytes of archives that one read task takes.
PARTITION_BYTES = 64 << 20
RECORDS_PER_FILE = 20_000


def _base32(hex_digest):
    """Upper-case base32 of a 40-digit hex string: five hex digits make four base32 digits."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header_value(text):
    """Escape what would end a header line."""
    return F.replace(F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_warc(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row below `path`, as gzip-compressed WARC 1.1.

    The payload is the text in UTF-8; null counts as empty.  Among records with
    equal payloads of at least `min_revisit_bytes`, the one with the largest id is
    the response and the others revisit it; smaller payloads and rows without an
    id are always responses.  `path` must not exist yet.
    """
    rows = pages.select(
        column(pages, id_col).cast("long").alias("id"),
        F.coalesce(column(pages, url_col).cast("string"), F.lit("")).alias("url"),
        F.coalesce(column(pages, payload_col).cast("string"), F.lit("")).alias("payload"),
    ).withColumns({"digest": F.sha1(F.encode("payload", "UTF-8")), "bytes": F.octet_length("payload")})
    # Counts and maxima are summed before the shuffle; only payloads that repeat stay.
    firsts = (
        rows.where(F.col("id").isNotNull() & (F.col("bytes") >= min_revisit_bytes))
        .groupBy("digest")
        .agg(F.max("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first_id")
    )
    rows = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("id") < F.col("first_id"), F.lit(False))
    sha = _base32(F.col("digest"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda value: F.concat(F.lit(f"<{_ID}"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", uri(F.col("id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", _header_value(F.col("url"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha)),
        F.when(
            revisit,
            F.concat(
                header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                header("WARC-Refers-To", uri(F.col("first_id"))),
                header("X-Payload-Length", F.col("bytes").cast("string")),
            ),
        ).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.options(lineSep=_RECORD_END, compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


class _Stream:
    """Sequential reads from a plain or gzip archive; skipping keeps no data."""

    def __init__(self, raw: BinaryIO):
        self.raw, self.buffer, self.at = raw, b"", 0
        head = raw.read(1 << 20)
        self.gzip = zlib.decompressobj(31) if head[:2] == b"\x1f\x8b" else None
        self._take(head)

    def _take(self, data: bytes) -> None:
        if self.gzip:
            out = []
            while data:
                out.append(self.gzip.decompress(data))
                data = self.gzip.unused_data
                if self.gzip.eof:
                    # One member per record is common: go on with the next.
                    self.gzip = zlib.decompressobj(31)
            data = b"".join(out)
        self.buffer, self.at = self.buffer[self.at :] + data, 0

    def _fill(self) -> bool:
        data = self.raw.read(1 << 20)
        if data:
            self._take(data)
        return bool(data)

    def until(self, mark: bytes) -> bytes | None:
        """Bytes before the next `mark`, which is passed over; None at the end."""
        while (end := self.buffer.find(mark, self.at)) < 0:
            if not self._fill():
                return None
        found = self.buffer[self.at : end]
        self.at = end + len(mark)
        return found

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next `size` bytes, in parts."""
        while size:
            if self.at == len(self.buffer) and not self._fill():
                raise EOFError("the archive ends inside a record")
            part = self.buffer[self.at : self.at + size]
            self.at += len(part)
            size -= len(part)
            yield part


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    """Reads records that pass the pushed predicates; the payload is decoded only if asked for."""

    HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "url": "warc-target-uri", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}

    def __init__(self, schema: StructType, options: dict):
        self.names = schema.names
        self.path = options["path"]
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in self.HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(root, recursive=True)) if f.is_file and f.base_name[0] not in "._"]
        groups, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if size + f.size > PARTITION_BYTES and groups[-1]:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [_Files(g) for g in groups]

    def read(self, partition: _Files) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as raw:
                yield from self._records(_Stream(raw))

    def _records(self, stream: _Stream) -> Iterator[tuple]:
        while (head := stream.until(b"\r\n\r\n")) is not None:
            lines = head.decode("utf-8").split("\r\n")
            headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
            row = {name: _plain(name, headers.get(header)) for name, header in self.HEADERS.items()}
            size = int(headers["content-length"])
            body = stream.pieces(size)
            if all(row[name] in values for name, values in self.wanted):
                row["payload_bytes"] = int(headers.get("x-payload-length", size))
                if "payload" in self.names:
                    row["payload"] = b"".join(body).decode("utf-8") if row["record_type"] != "revisit" else None
                elif row["record_type"] == "response":
                    sha = hashlib.sha1()
                    for part in body:
                        sha.update(part)
                    if base64.b32encode(sha.digest()).decode() != row["payload_digest"]:
                        raise ValueError(f"the payload of {row['record_id']} does not match its digest")
                yield tuple(row[name] for name in self.names)
            for _ in body:
                pass
            stream.until(b"\r\n\r\n")


def _plain(name: str, value: str | None) -> str | None:
    """A header's value as it was before writing."""
    if value is None:
        return None
    if name == "payload_digest":
        return value.removeprefix("sha1:")
    if name == "url":
        return value.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return value.removeprefix(f"<{_ID}").removesuffix(">") if name in ("record_id", "refers_to") else value


class WarcSource(DataSource):
    """`spark.read.format("warc").load(path)`; leave `payload` out of the schema to skip decoding it."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload string"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below `path`.

    Revisits have no payload of their own.  Without `payload`, payloads are only
    hashed against their digest, and a mismatch fails the read.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    schema = WarcSource.schema(None)
    reader = spark.read.format("warc")
    return (reader if payload else reader.schema(schema.removesuffix(", payload string"))).load(path)
