"""Test uploads with too many rows and shared strings to hold in memory. The corrupt files are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.sources import named_files, uploads
from musterbook.sources.reports import read_table
from musterbook.sources.uploads import FILE_ROW, ROWS_PER_BATCH, decode_uploads
from tests.support import to_multiset, make_workbook

IS_WORKBOOK = "endswith(file_name, '.xlsx')"


def make_guest_list(num_rows, trailing_xml=""):
    """Build a workbook in which each row references one unique shared string and one common to all rows."""
    rows_xml = "".join(
        f'<row><c t="s"><v>{row}</v></c><c t="s"><v>{num_rows}</v></c></row>'
        for row in range(num_rows)
    )
    strings_xml = (
        "".join(f"<si><t>Guest {row:0200}</t></si>" for row in range(num_rows))
        + "<si><t>Supper</t></si>"
    )
    return make_workbook(rows_xml + trailing_xml, strings_xml)


def decode_files(spark, files, **options):
    rows = [(file_id, *file) for file_id, file in enumerate(files.items())]
    files_df = spark.createDataFrame(
        rows, "file_id long, file_name string, file_bytes binary"
    ).coalesce(1)
    return decode_uploads(files_df, F.expr(IS_WORKBOOK), **options)


@pytest.mark.parametrize("is_workbook", [True, False])
def test_task_memory_does_not_grow_with_row_count(is_workbook, monkeypatch):
    monkeypatch.setattr(uploads, "ROWS_PER_BATCH", 500)

    def measure_peak_overhead(num_rows):
        content = (
            make_guest_list(num_rows)
            if is_workbook
            else b"".join(b"Guest %0200d,Supper\n" % row for row in range(num_rows))
        )
        batch = pa.record_batch(
            {"file_id": [1], "file_bytes": [content], "is_workbook": [is_workbook]}
        )
        tracemalloc.start()
        batch_sizes = [
            len(output_batch)
            for output_batch in uploads._decode_batches(
                [batch], held_string_bytes=100_000
            )
        ]
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert max(batch_sizes) == 500 and sum(batch_sizes) > num_rows
        return peak - len(content)

    assert measure_peak_overhead(30_000) < 1.2 * measure_peak_overhead(5_000)


def test_partially_decoded_corrupt_file_yields_no_data_rows(spark):
    num_rows = 2 * ROWS_PER_BATCH + 5
    files = {
        "before.csv": b"Ana\n",
        "open.csv": b"Bo\n" * num_rows + b'"Cy',
        "garbled.csv": b"Bo\n" * num_rows + b"caf\xe9",
        "short.csv": b'Bo\n"',
        "unknown string.xlsx": make_guest_list(
            num_rows, f'<row><c t="s"><v>{num_rows + 1}</v></c></row>'
        ),
        "sound.xlsx": make_guest_list(num_rows),
        "after.csv": b"Dee\n",
    }
    decoded_df = decode_files(spark, files, held_string_bytes=100_000)
    counts_df = decoded_df.groupBy("file_name").agg(
        F.count("*"), F.count("problem"), F.max("cell_count")
    )
    valid_file_counts = {
        "before.csv": (2, 0, 1),
        "after.csv": (2, 0, 1),
        "sound.xlsx": (num_rows + 1, 0, 2 * num_rows),
    }
    assert to_multiset(counts_df) == to_multiset(
        (name, *valid_file_counts.get(name, (1, 1, None))) for name in files
    )
    data_rows = (
        decoded_df.filter("file_name = 'sound.xlsx' AND row_no > 0")
        .sort("row_no")
        .collect()
    )
    assert [row.cells for row in data_rows] == [
        [f"Guest {row:0200}", "Supper"] for row in range(num_rows)
    ]


def test_joined_shared_strings_treat_empty_and_na_as_blank_cells(spark):
    strings_xml = "<si><t>first</t></si><si><t/></si><si><t>NA</t></si>"
    rows_xml = '<row><c t="s"><v>1</v></c></row><row><c t="s"><v>2</v></c><c t="s"><v>0</v></c><c><v>0</v></c></row>'
    decoded_df = decode_files(
        spark, {"a.xlsx": make_workbook(rows_xml, strings_xml)}, held_string_bytes=0
    )
    expected = [(FILE_ROW, 0, None, 2), (2, 1, [None, "first", "0"], None)]
    assert (
        decoded_df.select("row_no", "gap", "cells", "cell_count")
        .sort("row_no")
        .collect()
        == expected
    )


def test_in_memory_and_joined_shared_strings_produce_same_rows(spark, medium_data):
    files_df = read_table(spark, medium_data, "raw_exports")
    in_memory_df, joined_df = (
        decode_uploads(files_df, F.expr(IS_WORKBOOK), held_string_bytes=size)
        for size in (10**9, 500)
    )
    assert len(joined_df.inputFiles()) > len(in_memory_df.inputFiles())
    assert to_multiset(in_memory_df.selectExpr("to_json(struct(*))")) == to_multiset(
        joined_df.selectExpr("to_json(struct(*))")
    )


def test_arrow_batch_size_is_bounded_for_python_workers(spark, tmp_path, monkeypatch):
    def check_batch_sizes(batches, **_):
        assert max(batch.nbytes for batch in batches) < 2_000_000
        return iter(())

    monkeypatch.setattr(named_files, "_write_files", check_batch_sizes)
    monkeypatch.setattr(uploads, "_decode_batches", check_batch_sizes)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    files_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS file_id", "binary(repeat('x', 50000) || id) AS file_bytes"
    )
    named_files.write_named_files(
        files_df.selectExpr("string(file_id) AS path", "file_bytes AS content"),
        str(tmp_path),
    )
    decode_uploads(files_df, F.lit(False))
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )
