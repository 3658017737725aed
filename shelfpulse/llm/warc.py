"""Web archives (WARC, ISO 28500): page serialization and record indexing."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.sources import files

_INDEX_SCHEMA = (
    "replica string, archive string, offset long, length long, digest binary,"
    " record_id string, target_uri string, readable boolean"
)
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(rb"^([\w-]+):[ \t]*([^\r]*)", re.MULTILINE)
_TRAILER = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 16 << 10


class WarcRecord(NamedTuple):
    """A byte range of an archive and the SHA-256 digest of its bytes as stored."""

    offset: int
    length: int
    digest: bytes
    record_id: str | None
    target_uri: str | None
    readable: bool


def build_resource_record(
    record_id: Column, uri: Column, html: Column, date: str
) -> Column:
    """Serialize a page as a WARC resource record. A null URI or page is written as empty."""
    payload = F.coalesce(html, F.lit(""))
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%s>\r\nWARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n",
        record_id,
        F.lit(date),
        F.regexp_replace(F.coalesce(uri, F.lit("")), r"[\r\n]", ""),
        F.octet_length(payload),
    )
    return F.concat(header, payload, F.lit(_TRAILER.decode())).cast("binary")


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read each replica's WARC files recursively as ``replica``, ``archive`` and ``content``.

    ``archive`` is the path relative to the replica's directory. A task loads one whole file, so
    executors need memory for a few times the largest file. Spark rejects files over 2 GB.
    """

    def read_replica(replica: str, directory: str) -> DataFrame:
        file_system, path = files.resolve_hadoop_path(spark, directory)
        root = file_system.makeQualified(path).toString()
        reader = spark.read.format("binaryFile")
        df = reader.load(
            directory, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        relative_path = F.substr("path", F.lit(len(root) + 2))
        return df.select(
            F.lit(replica).alias("replica"), relative_path.alias("archive"), "content"
        )

    return reduce(
        DataFrame.unionByName, (read_replica(*entry) for entry in replica_dirs.items())
    )


def build_record_index(archives: DataFrame) -> DataFrame:
    """Index each record in ``content`` by ``replica``, ``archive`` and :class:`WarcRecord` fields.

    Null or empty content yields no records.
    """
    schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns):
                archive_key = {"replica": replica.as_py(), "archive": archive.as_py()}
                data = memoryview(content.as_buffer() or b"").cast("B")
                rows = [
                    archive_key | record._asdict() for record in split_records(data)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("replica", "archive", "content").mapInArrow(
        index_batches, _INDEX_SCHEMA
    )


def split_records(data: bytes | memoryview) -> Iterator[WarcRecord]:
    """Split an archive into records, uncompressed or individually gzipped, covering every byte.

    Corrupt bytes up to the next valid record become one unreadable record, which isolates them.
    """
    offset = 0
    while offset < len(data):
        parsed = _parse_record(data, offset)
        end, fields = parsed or (_find_next_record(data, offset), {})
        record_id, uri = (
            (
                fields[name].decode(errors="replace").strip("<>")
                if name in fields
                else None
            )
            for name in (b"warc-record-id", b"warc-target-uri")
        )
        digest = hashlib.sha256(data[offset:end]).digest()
        yield WarcRecord(
            offset, end - offset, digest, record_id, uri, parsed is not None
        )
        offset = end


def _find_next_record(data: bytes | memoryview, offset: int) -> int:
    """Return the offset of the first valid record after ``offset``, or the end of the archive.

    An uncompressed header must end before the next start marker, so a region with many markers
    is scanned only once.
    """
    starts = (marker.start() for marker in _RECORD_START.finditer(data, offset + 1))
    for start, next_start in pairwise(chain(starts, [len(data)])):
        is_candidate = _is_gzip_member(data, start) or _HEADER.match(
            data, start, next_start
        )
        if is_candidate and _parse_record(data, start):
            return start
    return len(data)


def _is_gzip_member(data: bytes | memoryview, offset: int) -> bool:
    return data[offset : offset + len(_GZIP_MAGIC)] == _GZIP_MAGIC


def _parse_record(
    data: bytes | memoryview, offset: int
) -> tuple[int, dict[bytes, bytes]] | None:
    """Return the end offset and header fields of the record at ``offset``, or None if malformed."""
    if _is_gzip_member(data, offset):
        return _parse_gzip_member(data, offset)
    fields, payload_start = _parse_header(data, offset)
    length = fields.get(b"content-length", b"").strip()
    if not (length.isdigit() and len(length) < 20):
        return None
    end = payload_start + int(length) + len(_TRAILER)
    return (end, fields) if data[end - len(_TRAILER) : end] == _TRAILER else None


def _parse_gzip_member(
    data: bytes | memoryview, offset: int
) -> tuple[int, dict[bytes, bytes]] | None:
    """Parse a gzip member like :func:`_parse_record`. Its first chunk must start a WARC record."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    head = b""
    end = offset
    while not decompressor.eof and end < len(data):
        chunk = data[end : end + _CHUNK_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        head, end = head or decompressed, end + len(chunk)
        if not head.startswith(b"WARC/"):
            return None
    fields, _ = _parse_header(head, 0)
    return (
        (end - len(decompressor.unused_data), fields)
        if decompressor.eof and fields
        else None
    )


def _parse_header(
    data: bytes | memoryview, offset: int
) -> tuple[dict[bytes, bytes], int]:
    header = _HEADER.match(data, offset)
    if not header:
        return {}, offset
    return {
        name.lower(): value for name, value in _FIELD.findall(header[1])
    }, header.end()
