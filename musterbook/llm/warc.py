"""Read and write WARC (ISO 28500) records and files.

A record is a row with two binary columns. ``headers`` holds the raw WARC header block and, for HTTP messages, the raw
HTTP header block, each including its trailing blank line. ``payload`` holds the remaining content.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.folders import Folder, resolve_task_filesystem
from musterbook.sources.named_files import write_named_files

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4_000_000
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_HTTP_MESSAGE = re.compile(
    rb"^content-type:[ \t]*application/http\b", re.IGNORECASE | re.MULTILINE
)


def header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block string, omitting null fields and replacing CR, LF and NUL in values with spaces."""
    values = {
        name: F.translate(F.lit(value).cast("string"), "\r\n\0", "   ")
        for name, value in fields.items()
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in values.items())
    return F.concat(F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit("\r\n\r\n"))


def warc_field(name: str) -> Column:
    """Extract a field from a record's WARC header block, or null if it is missing or empty."""
    block = F.substring_index(F.col("headers").cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.trim(F.regexp_extract(block, rf"\r\n(?i:{re.escape(name)}):([^\r]*)", 1)),
        F.lit(""),
    )


def write_warc_files(
    df: DataFrame, folder: str, level: int = 1, file_bytes: int = 128 * 1024 * 1024
) -> None:
    """Write ``.warc.gz`` files of about ``file_bytes`` each to a new folder, with one gzip member per record.

    Records are never split across files, and a file becomes visible only when complete. Records are sorted within
    each partition, so a retried task overwrites its files with identical content.
    """
    if Folder(df.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_written = 0
        for batch in batches:
            paths, members = [], []
            for partition_id, record in zip(
                batch["task"].to_pylist(), batch["content"]
            ):
                paths.append(
                    f"part-{partition_id:05d}-{bytes_written // file_bytes:05d}.warc.gz"
                )
                members.append(
                    gzip.compress(record.as_py() + _RECORD_END, level, mtime=0)
                )
                bytes_written += len(members[-1])
            yield pa.record_batch({"path": paths, "content": members})

    content_df = df.select(
        F.spark_partition_id().alias("task"),
        F.concat("headers", "payload").alias("content"),
    )
    sorted_df = content_df.sortWithinPartitions(F.xxhash64("content"))
    write_named_files(
        sorted_df.mapInArrow(compress_batches, "path string, content binary"), folder
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in a folder, adding ``file`` and ``record_no``.

    Files are streamed, so they can be any size. A raw file is loaded into memory only when its filesystem is
    accessible solely from the JVM. A corrupt or truncated file raises an error that includes its path.
    """
    root = Folder(spark, folder)
    files_df = root.visible_files("*.{warc,warc.gz}").select(
        "path", *([] if root.opens_in_tasks() else ["content"])
    )
    parse = partial(_parse_warc_batches, root=root.uri)
    return files_df.mapInArrow(
        parse, "file string, record_no bigint, headers binary, payload binary"
    )


def split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(headers, payload)`` for each record in an uncompressed WARC stream."""
    while line := stream.readline():
        lines = [line]
        while line not in (b"\r\n", b""):
            lines.append(line := stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        if not warc_header.startswith(b"WARC/") or not length_match:
            raise ValueError("a record does not start with a WARC header")
        content = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError("a record does not end where its header says")
        http_header_end = (
            content.find(_RECORD_END) if _HTTP_MESSAGE.search(warc_header) else -1
        )
        payload_start = (
            http_header_end + len(_RECORD_END) if http_header_end >= 0 else 0
        )
        yield warc_header + content[:payload_start], content[payload_start:]


def _open_streams(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[tuple[str, io.BufferedReader]]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        if "content" in file:
            raw_stream = io.BytesIO(file["content"])
        else:
            filesystem, base_path = resolve_task_filesystem(root)
            raw_stream = filesystem.open_input_stream(
                base_path + file["path"].removeprefix(root), compression=None
            )
        with io.BufferedReader(raw_stream, _BATCH_BYTES) as stream:
            yield file["path"], stream


def _parse_warc_batches(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, stream in _open_streams(batches, root):
        try:
            decompressed = (
                gzip.GzipFile(fileobj=stream)
                if stream.peek().startswith(_GZIP_MAGIC)
                else stream
            )
            for record_no, (headers, payload) in enumerate(split_records(decompressed)):
                rows.append(
                    {
                        "file": path,
                        "record_no": record_no,
                        "headers": headers,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(headers) + len(payload)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
