"""Decode uploaded workbooks and CSV files from bytes into rows of text cells.

Spark has no reader for workbooks or for CSV files stored in a column, so tasks decode each file into rows and all
further processing uses DataFrames. Besides the raw file, a task keeps one batch of rows and a bounded cache of a
workbook's shared strings in memory. Rows are streamed out as they are read and discarded later if the file turns out
to be corrupt. Shared strings that exceed the cache are emitted as separate rows and resolved with a join.
"""

import csv
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from musterbook.errors import UnreadableFileError
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import skew_anti_join, salted_join
from musterbook.operators.partitions import setting_at_most
from musterbook.sources.csv_tables import NULL_VALUE
from musterbook.sources.named_files import FILE_BATCH_LIMIT
from musterbook.sources.workbooks import SharedString, workbook_rows
from musterbook.workspace import stage, stage_with_metrics, attach_staged_tables

# The row_no of each file's summary row.
FILE_ROW = 0

# Approximate per-task memory limit for caching one workbook's shared strings.
MAX_CACHED_STRING_BYTES = 32 * 1024 * 1024

ROWS_PER_BATCH = 10_000
CHARACTERS_PER_BATCH = 4_000_000

_BARE_CR_PATTERN = r"\r(?!\n)"

# Sentinels for a bare carriage return and for end of file. Both are surrogates, which never occur in decoded UTF-8.
_RETURN, _END = "\udc0d", "\udc00"


class _DecodedRow(NamedTuple):
    """A sheet row, a file summary, or a shared string whose ``string_no`` other rows list in ``references``."""

    row_no: int | None
    gap: int = 0
    cells: list[str | None] | None = None
    references: list[int | None] | None = None
    string_no: int | None = None
    cell_count: int | None = None
    problem: str | None = None
    voids_rows: bool = False


_INT64 = pa.int64()
_DECODED_TYPES = _DecodedRow(
    _INT64,
    _INT64,
    pa.list_(pa.string()),
    pa.list_(_INT64),
    _INT64,
    _INT64,
    pa.string(),
    pa.bool_(),
)
_DECODED_SCHEMA = pa.schema(_DECODED_TYPES._asdict())


def decode_uploads(
    uploads: DataFrame,
    is_workbook: Column,
    row_filter: Column | bool = True,
    held_string_bytes: int = MAX_CACHED_STRING_BYTES,
) -> DataFrame:
    """Decode ``file_bytes`` into one row per non-empty sheet row or CSV record, with ``cells`` and a 1-based ``row_no``.

    ``gap`` counts the empty sheet rows immediately above. Sheet rows matching ``row_filter`` are staged, and the rest
    are dropped.

    Each ``file_id`` also gets a summary row whose ``row_no`` is ``FILE_ROW``, with the number of non-empty cells in
    ``cell_count``. If a file cannot be read in full, only its summary row is returned, with the error in ``problem``.
    """
    schema = StructType(
        uploads.drop("file_bytes").schema.fields
        + from_arrow_schema(_DECODED_SCHEMA).fields
    )
    decode = partial(_decode_batches, held_string_bytes=held_string_bytes)
    is_sheet_row = F.zeroifnull("row_no") != FILE_ROW
    with setting_at_most(uploads.sparkSession, *FILE_BATCH_LIMIT):
        decoded, metrics = stage_with_metrics(
            uploads.withColumn("is_workbook", is_workbook)
            .mapInArrow(decode, schema)
            .where(~is_sheet_row | row_filter),
            "sheet-rows",
            voiding=F.count_if("voids_rows"),
            referring=F.count("references"),
        )
    rows = decoded.where("row_no IS NOT NULL")
    staged = [decoded]
    if metrics["voiding"]:
        valid_rows = skew_anti_join(
            rows.where(is_sheet_row), decoded.where("voids_rows"), ["file_id"]
        )
        rows = union_by_name(rows.where(F.col("row_no") == FILE_ROW), valid_rows)
    if metrics["referring"]:
        staged.append(
            stage(
                _resolve_shared_strings(rows.where("references IS NOT NULL"), decoded),
                "resolved-rows",
            )
        )
        rows = union_by_name(rows.where("references IS NULL"), staged[-1])
    return attach_staged_tables(
        rows.drop("references", "string_no", "voids_rows"), *staged
    )


def csv_rows(content: bytes) -> Iterator[list[str | None]]:
    """Decode a UTF-8 CSV file incrementally and yield its records, which may differ in length. ``NA`` becomes None.

    ``csv.reader`` treats a bare carriage return as a record terminator and accepts unclosed quotes. Bare carriage
    returns are therefore masked, and an unclosed quote is detected when its field includes the end-of-file sentinel.
    """
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="\n")
    if has_bare_cr := re.search(_BARE_CR_PATTERN.encode(), content):
        lines = map(partial(re.sub, _BARE_CR_PATTERN, _RETURN), lines)
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 2))
    try:
        for record in filter(None, csv.reader(chain(lines, ["\n", _END]))):
            if record == [_END]:
                return
            if record[-1].endswith(_END):
                break
            if has_bare_cr or NULL_VALUE in record:
                record = [
                    None if cell == NULL_VALUE else cell.replace(_RETURN, "\r")
                    for cell in record
                ]
            yield record
    except UnicodeDecodeError as error:
        raise UnreadableFileError(f"not UTF-8: {error.reason}") from error
    raise UnreadableFileError("a quote is never closed")


def _resolve_shared_strings(rows: DataFrame, decoded: DataFrame) -> DataFrame:
    """Resolve cells that reference shared strings. One string may appear in every row, so salt the join to avoid skew."""
    shared_strings = decoded.where("string_no IS NOT NULL").selectExpr(
        "file_id", "string_no", "get(cells, 0) AS text"
    )
    references = rows.selectExpr(
        "file_id", "row_no", "posexplode(references) AS (place, string_no)"
    ).dropna()
    grouped = salted_join(
        references, shared_strings, ["file_id", "string_no"], F.col("row_no"), "inner"
    ).groupBy("file_id", "row_no")
    texts_by_position = grouped.agg(
        F.map_from_entries(F.collect_list(F.struct("place", "text"))).alias("texts")
    )
    resolved_cells = F.transform(
        "cells",
        lambda cell, position: F.coalesce(cell, F.try_element_at("texts", position)),
    )
    return (
        rows.join(texts_by_position, ["file_id", "row_no"])
        .withColumn("cells", resolved_cells)
        .drop("texts")
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], held_string_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decode files into Arrow batches of rows, combining small files into one batch.

    Most corrupt files are detected before any of their rows are emitted, leaving nothing to discard downstream.
    """
    for batch in batches:
        files = batch.drop_columns(["file_bytes", "is_workbook"])
        file_indices = []
        buffer = []
        char_count = 0
        for index, (content, is_workbook) in enumerate(
            zip(batch["file_bytes"], batch["is_workbook"])
        ):
            read_rows = (
                partial(workbook_rows, held_string_bytes=held_string_bytes)
                if is_workbook.as_py()
                else csv_rows
            )
            file_start, has_flushed = len(buffer), False
            for row, size in _decode_file(read_rows(content.as_py())):
                if row.problem:
                    del file_indices[file_start:], buffer[file_start:]
                    row = row._replace(voids_rows=has_flushed)
                file_indices.append(index)
                buffer.append(row)
                char_count += size
                if (
                    len(buffer) - file_start >= ROWS_PER_BATCH
                    or char_count >= CHARACTERS_PER_BATCH
                ):
                    yield _build_record_batch(files.take(file_indices), buffer)
                    file_indices = []
                    buffer = []
                    char_count = 0
                    file_start = 0
                    has_flushed = True
            if buffer and (
                len(buffer) >= ROWS_PER_BATCH or index == batch.num_rows - 1
            ):
                yield _build_record_batch(files.take(file_indices), buffer)
                file_indices, buffer, char_count = [], [], 0


def _decode_file(
    reader: Iterator[list | SharedString],
) -> Iterator[tuple[_DecodedRow, int]]:
    """Yield each decoded row with its size (cells plus characters), followed by the file's summary row."""
    row_no = last_nonempty_row = cell_count = 0
    may_have_references, references = False, None
    try:
        for cells in reader:
            if isinstance(cells, SharedString):
                may_have_references = True
                yield _DecodedRow(
                    None, cells=[cells.text], string_no=cells.number
                ), len(cells.text)
                continue
            row_no += 1
            if not cells:
                continue
            if may_have_references:
                references = [cell if isinstance(cell, int) else None for cell in cells]
                cells = [None if isinstance(cell, int) else cell for cell in cells]
                reference_count = len(references) - references.count(None)
                references, cell_count = (
                    references if reference_count else None
                ), cell_count + reference_count
            texts = list(filter(None, cells))
            yield _DecodedRow(
                row_no, row_no - last_nonempty_row - 1, cells, references
            ), len(cells) + sum(map(len, texts))
            last_nonempty_row, cell_count = row_no, cell_count + len(texts)
        if not last_nonempty_row:
            raise UnreadableFileError("the file is empty")
    except UnreadableFileError as error:
        yield _DecodedRow(FILE_ROW, problem=str(error)), 0
    else:
        yield _DecodedRow(FILE_ROW, cell_count=cell_count), 0


def _build_record_batch(
    files: pa.RecordBatch, rows: list[_DecodedRow]
) -> pa.RecordBatch:
    decoded_columns = [
        pa.array(values, data_type)
        for values, data_type in zip(zip(*rows), _DECODED_SCHEMA.types)
    ]
    return pa.record_batch(
        files.columns + decoded_columns,
        names=files.schema.names + _DECODED_SCHEMA.names,
    )
