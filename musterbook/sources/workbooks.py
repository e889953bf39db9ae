"""Parse the first sheet of an .xlsx workbook into rows of strings. Runs on executors, one file at a time."""

import io
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from musterbook.errors import UnreadableFileError
from musterbook.sources.csv_tables import NULL_VALUE

# Maximum sheet dimensions in the XLSX format.
LAST_ROW, LAST_COLUMN = 1_048_576, 16_384

# Exceptions raised by the ZIP and XML readers on corrupt, encrypted or truncated files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)

# XLSX escape sequences for control characters and for an underscore that would otherwise start an escape.
_ESCAPED_CHARACTER = re.compile("_x(00[01][0-9A-F]|005F)_")

_XML_CHUNK_BYTES = 64 * 1024
_STRING_OVERHEAD_BYTES = 64

Cell = str | int | None


class SharedString(NamedTuple):
    """An entry in a workbook's shared string table, which cells reference by index."""

    number: int
    text: str


class _SharedStringCache:
    """Caches shared strings up to a memory limit. Beyond it, only a one-byte flag (non-null or not) is kept."""

    def __init__(self, max_bytes: float):
        self._room = max_bytes
        self._held = []
        self._is_value = bytearray()

    def take_in(self, strings: Iterator[str]) -> Iterator[SharedString]:
        """Populate the cache, yielding the non-null strings that do not fit."""
        for number, text in enumerate(strings):
            self._room -= len(text) + _STRING_OVERHEAD_BYTES
            self._is_value.append(text not in ("", NULL_VALUE))
            if self._room >= 0:
                self._held.append(text)
            elif self._is_value[-1]:
                yield SharedString(number, text)

    def __getitem__(self, number: int) -> Cell:
        if not 0 <= number < len(self._is_value):
            raise ValueError(f"there is no shared string {number}")
        if number < len(self._held):
            return self._held[number]
        return number if self._is_value[number] else None


def workbook_rows(
    content: bytes, held_string_bytes: float = math.inf
) -> Iterator[list[Cell] | SharedString]:
    """Yield the first sheet's rows from row 1 to the last non-empty row. Empty, error and ``NA`` cells are None.

    Numbers are returned as stored, so dates are serial numbers; formulas return their cached result. Shared strings
    beyond the ``held_string_bytes`` limit are yielded before the rows, and cells hold their index instead of the text.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _locate_parts(archive)
            strings = _SharedStringCache(held_string_bytes)
            if strings_part:
                yield from strings.take_in(
                    map(
                        _parse_rich_text,
                        _iter_elements(archive, strings_part, "*", "si"),
                    )
                )
            yield from _rows(
                _iter_elements(archive, sheet_part, "*/{*}sheetData", "row"), strings
            )
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError(f"not a complete workbook: {error}") from error


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the part paths of the first sheet and the shared string table. Part names do not reflect sheet order."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    first_sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {_strip_namespace(name): value for name, value in first_sheet.items()}
    return relationships[attributes["id"]], relationships.get("sharedStrings")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, parent_path: str, tag: str
) -> Iterator[Element]:
    """Stream the ``tag`` children of the element at ``parent_path``, removing fully parsed elements from the tree."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)

    def drain_children(parsed_slice: slice) -> Iterator[Element]:
        for element in document.findall(parent_path):
            yield from (
                child
                for child in element[parsed_slice]
                if _strip_namespace(child.tag) == tag
            )
            del element[parsed_slice]

    with archive.open(part) as xml_file:
        while chunk := xml_file.read(_XML_CHUNK_BYTES):
            parser.feed(chunk)
            yield from drain_children(slice(-1))
    parser.close()
    yield from drain_children(slice(None))


def _rows(rows: Iterator[Element], strings: _SharedStringCache) -> Iterator[list[Cell]]:
    prev_row_no = 0
    for row_no, cells in groupby(
        _iter_nonempty_cells(rows, strings), key=itemgetter(0)
    ):
        if not prev_row_no < row_no <= LAST_ROW:
            raise ValueError(f"row {row_no} follows row {prev_row_no}")
        yield from ([] for _ in range(prev_row_no + 1, row_no))
        values = {column_no: value for _, column_no, value in cells}
        yield [values.get(column_no) for column_no in range(1, max(values) + 1)]
        prev_row_no = row_no


def _iter_nonempty_cells(
    rows: Iterator[Element], strings: _SharedStringCache
) -> Iterator[tuple[int, int, Cell]]:
    """Yield ``(row_no, column_no, value)`` for each non-empty cell.

    The position comes from the cell's A1 reference if present, and is otherwise inferred from the previous cell or row.
    """
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row:
            if reference := cell.get("r"):
                letters = reference.rstrip("0123456789")
                row_no = int(reference[len(letters) :] or row_no)
                column_no = _column_number(letters)
            else:
                column_no += 1
            value = _parse_cell(cell, strings)
            if value not in (None, "", NULL_VALUE):
                yield row_no, column_no, value


def _parse_cell(cell: Element, strings: _SharedStringCache) -> Cell:
    cell_type = cell.get("t")
    for child in cell:
        tag = _strip_namespace(child.tag)
        if tag == "is":
            return _parse_rich_text(child)
        if tag == "v" and child.text and cell_type != "e":
            if cell_type == "s":
                return strings[int(child.text)]
            if cell_type == "b":
                return "TRUE" if child.text in ("1", "true") else "FALSE"
            return child.text
    return None


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string item's plain and rich text runs, ignoring phonetic runs."""
    if len(item) == 1 and _strip_namespace(item[0].tag) == "t":
        text = item[0].text or ""
    else:
        runs = [item, *(child for child in item if _strip_namespace(child.tag) == "r")]
        text = "".join(
            node.text or ""
            for run in runs
            for node in run
            if _strip_namespace(node.tag) == "t"
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


@lru_cache
def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]


@lru_cache(LAST_COLUMN)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= LAST_COLUMN:
        raise ValueError(f"there is no column {letters!r}")
    return number
