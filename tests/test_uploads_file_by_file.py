"""Tests for the upload jobs, checked against an independent file-by-file reference implementation."""

import csv
import io
import re
import zipfile
from collections import Counter
from types import SimpleNamespace
from xml.sax.saxutils import unescape

import pytest

from musterbook.plans.uploads import cells
from musterbook.sources.schemas import PREAMBLE_ROWS, UPLOADED_REPORTS
from musterbook.streaming.backfill import stream_raw_exports
from tests.support import to_multiset, query


def csv_cells(content):
    try:
        records = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
                ),
            )
        )
    except (UnicodeDecodeError, csv.Error):
        return
    for row_no, record in enumerate(records, 1):
        for col_no, cell in enumerate(record, 1):
            yield (row_no, col_no), None if cell == "NA" else cell


def workbook_cells(content):
    """Yield the cells of the first worksheet, extracted from the raw XML with regular expressions."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    read_part = zipfile.ZipFile(io.BytesIO(content)).read
    sheet_rel_id = re.search(
        r'<sheet [^>]*r:id="(\w+)"', read_part("xl/workbook.xml").decode()
    )[1]
    sheet_path = re.search(
        rf'Id="{sheet_rel_id}"[^>]*Target="([^"]+)"',
        read_part("xl/_rels/workbook.xml.rels").decode(),
    )[1]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", read_part("xl/sharedStrings.xml").decode()
    )
    cell_pattern = r'(?s)<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(?:<f>.*?</f>)?(.*?)</c>'
    for col_letter, row_no, cell_type, xml in re.findall(
        cell_pattern, read_part(f"xl/{sheet_path}").decode()
    ):
        text = re.sub("<.*?>", "", xml)
        text = (
            re.sub("<.*?>", "", shared_strings[int(text)]) if cell_type == "s" else text
        )
        text = (
            ("FALSE", "TRUE")[int(text)]
            if cell_type == "b"
            else unescape(text, {"&quot;": '"'})
        )
        if cell_type != "e" and text not in ("", "NA"):
            yield (int(row_no), ord(col_letter) - ord("A") + 1), text


def get_column_names(file):
    num_cols = max(
        (
            col
            for (row, col), cell in file.cells.items()
            if row == file.header_row and cell
        ),
        default=0,
    )
    name_counts = Counter()
    for col_no in range(1, num_cols + 1):
        header = re.sub(
            "([a-z])([A-Z])", r"\1_\2", file.cells.get((file.header_row, col_no)) or ""
        )
        name = "_".join(re.findall("[a-z0-9]+", header.lower())) or (
            "x" if col_no == 1 else "na"
        )
        name = "x" + name if name[0].isdigit() else name
        name_counts[name] += 1
        yield name if name_counts[name] == 1 else f"{name}_{name_counts[name]}"


@pytest.fixture(scope="module")
def files(medium_data):
    sql = "SELECT original, corrected FROM manual_rules WHERE kind = 'file_name' AND corrected IS NOT NULL"
    target_names = dict(query(medium_data, f"{sql} ORDER BY rule_id DESC"))
    parsed_files, seen_targets = [], set()
    for file_id, folder, name, _, content in query(
        medium_data, "FROM raw_exports ORDER BY 4 DESC, 1 DESC"
    ):
        stem, _, extension = name.rpartition(".")
        parser = {"csv": csv_cells, "xlsx": workbook_cells}.get(extension)
        file = SimpleNamespace(
            id=file_id,
            folder=folder,
            ending=extension,
            cells=dict(parser(content) if parser else ()),
        )
        file.target = parser and target_names.get(name, f"{stem}.csv")
        if not file.cells:
            file.outcome = "unreadable" if parser else "skipped"
        else:
            file.outcome = (
                "superseded" if (folder, file.target) in seen_targets else "converted"
            )
            seen_targets.add((folder, file.target))
        file.report = next(
            (report for report in UPLOADED_REPORTS if file.target == f"{report}.csv"),
            None,
        )
        file.header_row = PREAMBLE_ROWS.get(file.report, 0) + 1
        file.names = list(get_column_names(file))
        parsed_files.append(file)
    return parsed_files


def drop_empty_cells(cells_by_position):
    return {position: cell for position, cell in cells_by_position.items() if cell}


@pytest.mark.parametrize(
    ("ending", "job"),
    [("csv", cells.read_csv_cells), ("xlsx", cells.read_workbook_cells)],
)
def test_parsed_cells_match_reference(spark, medium_data, files, tmp_path, ending, job):
    matching_files = [file for file in files if file.ending == ending]
    expected = [
        (file.id, *position, cell)
        for file in matching_files
        for position, cell in file.cells.items()
    ]
    assert to_multiset(job(spark, medium_data, str(tmp_path))) == to_multiset(expected)
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files").select("file_id")
    assert to_multiset(unreadable_df) == to_multiset(
        [file.id] for file in matching_files if not file.cells
    )


def test_streaming_backfill_is_idempotent_and_matches_reference(
    spark, medium_data, files, tmp_path
):
    version_counts = Counter((file.folder, file.target) for file in files if file.cells)
    stream_raw_exports(spark, medium_data, str(tmp_path))
    assert to_multiset(
        stream_raw_exports(spark, medium_data, str(tmp_path)).drop("modified_at")
    ) == to_multiset(
        (
            file.folder,
            file.target,
            file.id,
            len(drop_empty_cells(file.cells)),
            version_counts[file.folder, file.target],
        )
        for file in files
        if file.outcome == "converted"
    )
