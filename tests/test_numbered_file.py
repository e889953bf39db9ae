"""Test writing a DataFrame to a single named CSV file with row numbers."""

import csv
from datetime import date

import pytest
from musterbook.sources.csv_tables import write_numbered_file


def records(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_text_is_quoted_and_duplicate_rows_get_unique_numbers(spark, tmp_path):
    duplicate_row = ('Zoë "Z"\nLee', date(2025, 3, 4), ["a", "b"])
    df = spark.createDataFrame(
        [duplicate_row, ("NA", None, None), duplicate_row],
        "`full.name` string, day date, tags array<string>",
    )
    write_numbered_file(df, f"{tmp_path}/new/list [1].csv")
    duplicate_csv = '"Zoë ""Z""\nLee",2025-03-04,"[a, b]"'
    expected = f'"","full.name","day","tags"\n"1","NA",NA,NA\n"2",{duplicate_csv}\n"3",{duplicate_csv}\n'
    assert {
        file.name: file.read_text("utf-8") for file in (tmp_path / "new").iterdir()
    } == {"list [1].csv": expected}


def test_row_numbers_follow_sort_order_across_partitions(unaided, tmp_path):
    write_numbered_file(
        unaided.range(9000).selectExpr("id * 7 % 3000 AS value"), f"{tmp_path}/long.csv"
    )
    assert records(tmp_path / "long.csv")[1:] == [
        [str(i + 1), str(i // 3)] for i in range(9000)
    ]


def test_empty_dataframe_writes_header_and_existing_file_is_not_overwritten(
    spark, tmp_path
):
    write_numbered_file(spark.range(0), f"{tmp_path}/list.csv")
    with pytest.raises(FileExistsError):
        write_numbered_file(spark.range(1), f"{tmp_path}/list.csv")
    assert records(tmp_path / "list.csv") == [["", "id"]]
