"""Read and write the response and revisit records of WARC archives (ISO 28500).

All I/O goes through Spark's built-in reader and writer, so it works on any file system that Spark
supports, and task retries do not produce duplicate records.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from sparkmart.llm.workers import BATCH_BYTES, prepare_workers
from sparkmart.sources.files import Location

Record = dict[str, Any]

# Maps column names to WARC header fields. Page-ID is an extension field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_FIELDS, pa.string())
    | {"page_id": pa.int64(), "payload_bytes": pa.int64()}
    | {"http_head": pa.binary(), "payload": pa.binary()}
)

BLOCK_BYTES = 2**20
_GZIP_WBITS = 31
# Prefix of every record. It can also occur in a payload, so only Content-Length marks the end.
_RECORD_START = "WARC/"
_HEADER_END_RE = re.compile(rb"\r?\n\r?\n|\Z")


def write_archives(
    records: DataFrame, folder: str, archive_bytes: int = 32 * 2**20
) -> None:
    """Write records to a new folder as .warc.gz files of up to roughly `archive_bytes` each.

    Each record is a separate gzip member, so it can be indexed for random access.
    """
    spark = records.sparkSession
    prepare_workers(spark)
    block_bytes = min(BLOCK_BYTES, archive_bytes)
    blocks = records.select(RECORD_SCHEMA.names).mapInArrow(
        partial(_blocks, block_bytes), "block binary"
    )
    # The text writer passes bytes through and appends a separator to each row. Using NUL as the
    # separator restores the trailing zero byte that `_blocks` strips from every block.
    writer = blocks.select(col("block").cast("string")).write
    writer.option("maxRecordsPerFile", archive_bytes // block_bytes).text(
        folder, "none", "\0"
    )
    for name in Location(spark, folder).children():
        if name.endswith(".txt"):
            archive_path = f"{folder}/{name.removesuffix('.txt')}.warc.gz"
            Location(spark, f"{folder}/{name}").rename(archive_path)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from the .warc and .warc.gz files in a folder.

    A .warc.gz file of any size is streamed a few records at a time. An uncompressed .warc file is
    loaded whole, as Spark might otherwise split it inside a payload. If `payloads` is False, the
    `payload` column is null. A corrupt file raises an error rather than giving a partial result.
    """
    prepare_workers(spark)

    def read_chunks(pattern: str, **options: str | bool) -> DataFrame:
        reader = spark.read.options(
            pathGlobFilter=pattern, ignoreCorruptFiles=False, **options
        )
        scan = reader.format("text").load(folder)
        return scan.select("_metadata.file_path", col("value").cast("binary"))

    chunks = read_chunks("*.warc.gz", lineSep=_RECORD_START).union(
        read_chunks("*.warc", wholetext=True)
    )
    return chunks.mapInArrow(
        partial(_parse_archive_batches, payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def serialize(record: Record) -> bytes:
    """Serialize a record in WARC format."""
    block = record["http_head"] + (record["payload"] or b"")
    fields = {field: record[name] for name, field in HEADER_FIELDS.items()}
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{field}: {value}\r\n" for field, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse(archive: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records from an uncompressed WARC stream."""
    while version := archive.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:40]!r}")
        fields = _read_fields(archive)
        block = archive.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(
                f"The archive ends inside record {fields.get('warc-record-id')}"
            )
        record = {
            name: fields.get(field.lower()) for name, field in HEADER_FIELDS.items()
        }
        if record["record_type"] in ("response", "revisit"):
            body_offset = (
                _HEADER_END_RE.search(block).end() if block.startswith(b"HTTP/") else 0
            )
            yield record | {
                "page_id": int(record["page_id"]) if record["page_id"] else None,
                "payload_bytes": length - body_offset,
                "http_head": block[:body_offset],
                "payload": block[body_offset:],
            }


def _read_fields(archive: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := archive.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = (fields[name] + " " + line.lstrip(" \t")).strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    members = (zlib.compress(serialize(record), 1, _GZIP_WBITS) for record in records)
    for group in _batch_by_weight(
        ((member, len(member)) for member in members), block_bytes
    ):
        # A gzip member ends with the high byte of its uncompressed size, which is zero below
        # 16 MiB. If it is nonzero, pad with an empty member so the block still ends in zero.
        padding = zlib.compress(b"", 1, _GZIP_WBITS) if group[-1][-1] else b""
        yield pa.record_batch({"block": [b"".join([*group, padding])[:-1]]})


def _parse_archive_batches(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for _, file_chunks in groupby(chunks, itemgetter("file_path")):
        records = parse(
            io.BufferedReader(_ReassembledStream(map(itemgetter("value"), file_chunks)))
        )
        sized_records = (
            (
                record if payloads else record | {"payload": None},
                record["payload_bytes"] + 512,
            )
            for record in records
        )
        for group in _batch_by_weight(sized_records, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(group, RECORD_SCHEMA)


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file from the chunks produced by Spark's text reader."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._current.readinto(buffer)
        if not bytes_read and (chunk := next(self._pieces, None)) is not None:
            self._current = io.BytesIO(_RECORD_START.encode() + chunk)
            bytes_read = self._current.readinto(buffer)
        return bytes_read


def _batch_by_weight[Item](
    weighted_items: Iterable[tuple[Item, int]], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch as soon as its total weight reaches `limit`."""
    batch, total = [], 0
    for item, weight in weighted_items:
        batch.append(item)
        if (total := total + weight) >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch
