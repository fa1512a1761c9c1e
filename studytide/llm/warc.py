"""Writing and reading web archives in the WARC 1.1 format (ISO 28500)."""

import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, count
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.llm.batches import map_partition_rows
from studytide.llm.storage import open_buffered, publish
from studytide.sources.files import Folder

CATALOG_SCHEMA = "page_id long, file string, offset long, length long"
RECORDS_SCHEMA = """
    file string, offset long, length long, sha256 string, intact boolean,
    record_id string, record_type string, url string, block binary
"""

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31  # makes zlib read and write the gzip format
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_RECORD_TERMINATOR = b"\r\n\r\n"
_READ_BYTES, _MAX_HEADER_BYTES = 2**13, 2**16


class _Record(NamedTuple):
    length: int
    fields: dict[str, str]
    block: bytes


def _serialize_record(
    page_id: int | None, url: str | None, html: str | None, date: str
) -> bytes:
    block = (html or "").encode()
    target_uri = quote(url or "about:blank", safe=punctuation)
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_TERMINATOR


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    file_bytes: int = 10**9,
    gzip_level: int = 3,
) -> DataFrame:
    """Write each (page_id, url, html) row as one gzip member under the new directory ``path`` and return the catalog.

    The catalog has ``CATALOG_SCHEMA``. ``captured_at`` is the record timestamp in UTC. Null html becomes an empty
    block, a null or empty url becomes ``about:blank``, and characters that are invalid in a header are
    percent-encoded. Rows are not deduplicated. Pages are never split: the writer rolls over to a new file after the
    record that reaches ``file_bytes``. Other columns are ignored. No shuffle is performed.
    """
    spark = pages.sparkSession
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for file_index, first_row in zip(count(), rows):
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
            )
            offset = 0
            with publish(f"{path}/{file_name}") as stream:
                for page in chain([first_row], rows):
                    length = stream.write(
                        zlib.compress(
                            _serialize_record(**page, date=date),
                            gzip_level,
                            _GZIP_WBITS,
                        )
                    )
                    yield page["page_id"], file_name, offset, length
                    offset += length
                    if offset >= file_bytes:
                        break

    map_partition_rows(
        pages.select("page_id", "url", "html"), write_partition, CATALOG_SCHEMA
    ).write.parquet(f"{path}/_catalog")
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{path}/_catalog")


def list_warc(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` names of a directory's archives, partitioned by file size, without reading their content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select(F.substring_index("path", "/", -1).alias("file"))


def read_warc(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """Read a directory's uncompressed or per-record gzipped archives into a DataFrame with ``RECORDS_SCHEMA``.

    Corrupt data never aborts the scan. An unparseable byte range becomes one row with a null ``record_id``, and
    reading resumes at the next record, so a file's rows cover each of its bytes exactly once. ``sha256`` is computed
    over the stored bytes. A record is ``intact`` unless its gzip checksum or block digest fails verification.
    Files are streamed, so a task holds one record at a time.
    """

    def read_partition(files: Iterator[dict]) -> Iterator[tuple]:
        for file_name in (row["file"] for row in files):
            with open_buffered(f"{path}/{file_name}") as stream:
                offset, size = 0, stream.seek(0, io.SEEK_END)
                while offset < size:
                    record = _read_record_at(stream, offset, size)
                    length, fields, block = record or (
                        _find_next_record_offset(stream, offset + 1, size) - offset,
                        {},
                        None,
                    )
                    header_values = (
                        fields.get(field)
                        for field in ("warc-record-id", "warc-type", "warc-target-uri")
                    )
                    integrity = _sha256(
                        stream, offset, length
                    ), record is not None and _digest_matches(record)
                    yield file_name, offset, length, *integrity, *header_values, (
                        block if blocks else None
                    )
                    offset += length

    return map_partition_rows(list_warc(spark, path), read_partition, RECORDS_SCHEMA)


def _read_record_at(
    stream: io.BufferedReader, offset: int, size: int
) -> _Record | None:
    stream.seek(offset)
    if stream.read(len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_plain_record_at(stream, offset, size)
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    decompressed = io.BytesIO()
    try:
        while not decompressor.eof and (chunk := stream.read(_READ_BYTES)):
            decompressed.write(decompressor.decompress(chunk))
    except zlib.error:
        return None
    decompressed_size = decompressed.tell()
    record = (
        _read_plain_record_at(decompressed, 0, decompressed_size)
        if decompressor.eof
        else None
    )
    if record is None or record.length != decompressed_size:
        return None
    return record._replace(
        length=stream.tell() - len(decompressor.unused_data) - offset
    )


def _read_plain_record_at(
    stream: io.BufferedIOBase, offset: int, size: int
) -> _Record | None:
    stream.seek(offset)
    header = _HEADER.match(stream.read(_MAX_HEADER_BYTES))
    if header is None:
        return None
    lines = (
        line.partition(":") for line in header[1].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    content_length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or offset + header.end() + int(content_length) > size
    ):
        return None
    stream.seek(offset + header.end())
    block = stream.read(int(content_length))
    return (
        _Record(stream.tell() - offset, fields, block)
        if stream.read(len(_RECORD_TERMINATOR)) == _RECORD_TERMINATOR
        else None
    )


def _find_next_record_offset(stream: io.BufferedReader, offset: int, size: int) -> int:
    """Return the offset of the first parseable record at or after ``offset``, or the file size if there is none."""
    for chunk_offset in range(offset, size, _MAX_HEADER_BYTES):
        stream.seek(chunk_offset)
        for match in _RECORD_START.finditer(
            stream.read(_MAX_HEADER_BYTES + len("WARC/1.1\r\n"))
        ):
            if _read_record_at(stream, chunk_offset + match.start(), size):
                return chunk_offset + match.start()
    return size


def _sha256(stream: io.BufferedReader, offset: int, length: int) -> str:
    stream.seek(offset)
    digest = hashlib.sha256()
    for bytes_read in range(0, length, _MAX_HEADER_BYTES):
        digest.update(stream.read(min(_MAX_HEADER_BYTES, length - bytes_read)))
    return digest.hexdigest()


def _digest_matches(record: _Record) -> bool:
    """Verify the block against its declared hex or base32 digest. A missing or unsupported digest passes."""
    algorithm, _, expected = (
        record.fields.get("warc-block-digest", "")
        .lower()
        .replace("sha-", "sha")
        .partition(":")
    )
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, record.block).digest()
    return expected == digest.hex() or expected.rstrip("=") == b32encode(
        digest
    ).decode().lower().rstrip("=")
