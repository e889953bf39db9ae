"""Tests for shuffles, staging and validation when reading CSV report directories. Malformed files are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.errors import SchemaError, UnreadableFileError
from musterbook.sources.csv_reports import read_csv_records, read_csv_report
from tests.support import to_multiset, count_shuffled_rows

PRESS_HEADER = (
    'Press Log\n"As of\nMay"\nMember(s),Placement Date,Placement Format,Status,\n'
)


def list_staged_tables(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("staged-*"))


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    (tmp_path / "1.csv").write_text(('"a","b"\n' * 999 + '"two\nlines",c\n') * 3)
    records_df = read_csv_records(spark, str(tmp_path))
    assert count_shuffled_rows(records_df) == [3]
    assert to_multiset(
        records_df.filter("cells[1] = 'c'").select("record_no")
    ) == to_multiset([(1000,), (2000,), (3000,)])


def test_detects_unclosed_quote_in_line_spanning_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "50"})
    (tmp_path / "1.csv").write_text("a\n" * 40 + '"' + "b" * 200)
    with pytest.raises(
        UnreadableFileError, match="record 41 of 1.csv has a quote that is never closed"
    ):
        read_csv_records(spark, str(tmp_path))


def test_record_length_is_unbounded_unless_limit_is_set(spark, tmp_path):
    (tmp_path / "1.csv").write_text('a\n"' + ("x" * 999_999 + "\n") * 70 + '",end\nb\n')
    lengths_df = read_csv_records(spark, str(tmp_path)).select(
        "record_no", F.transform("cells", F.length)
    )
    assert sorted(map(tuple, lengths_df.collect())) == [
        (1, [1]),
        (2, [70_000_000, 3]),
        (3, [1]),
    ]
    with pytest.raises(
        UnreadableFileError, match="record 2 of 1.csv is over 1000000 bytes long"
    ):
        read_csv_records(spark, str(tmp_path), longest_record=1_000_000)


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("2.csv", "a\nb\nWho,When\n" + "Bo,May\n" * 999),
        ("2.csv", "Press Log\n"),
        ("copy.csv", PRESS_HEADER),
    ],
    ids=["other header", "ends early", "no number"],
)
def test_invalid_file_is_rejected_before_staging(
    spark, tmp_path, configure, name, content
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "1.csv").write_text(
        PRESS_HEADER + "Ana,May 1,article,Confirmed,\n" * 200
    )
    (tmp_path / name).write_text(content)
    staged_before = list_staged_tables(spark)
    with pytest.raises(
        SchemaError, match=rf"1 file\(s\) of press_placements, such as {name}"
    ):
        read_csv_report(spark, str(tmp_path), "press_placements")
    assert list_staged_tables(spark) == staged_before


def test_validates_header_beyond_first_split_and_keeps_only_final_staged_table(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "40"})
    (tmp_path / "1.csv").write_text(
        "\n" * 50 + PRESS_HEADER + "Ana,May 1,article,Confirmed,\n"
    )
    (tmp_path / "3.csv").write_text("\n\r\n")
    staged_before = list_staged_tables(spark)
    report_df = read_csv_report(spark, str(tmp_path), "press_placements")
    assert to_multiset(report_df.select("row_no", "member_s")) == {(1, "Ana"): 1}
    assert len(list_staged_tables(spark) - staged_before) == 1
    (tmp_path / "2.csv").write_text("\n" * 50 + "a\nb\nWho,When\n")
    with pytest.raises(SchemaError, match="such as 2.csv"):
        read_csv_report(spark, str(tmp_path), "press_placements")


def test_small_files_share_partitions_regardless_of_session_open_cost(
    spark, tmp_path, configure
):
    file_conf = {
        "maxPartitionBytes": "16m",
        "openCostInBytes": "4m",
        "minPartitionNum": "1",
    }
    configure({f"spark.sql.files.{key}": value for key, value in file_conf.items()})
    for file_id in range(60):
        (tmp_path / f"{file_id}.csv").write_text(
            '"a,b",NA,"",,"c""d"\n"a,b",NA,"",,c\n'
        )
    records_df = read_csv_records(spark, str(tmp_path))
    assert sum("staged-lines" in file for file in records_df.inputFiles()) <= 2
    actual = to_multiset(row.cells for row in records_df.collect())
    assert actual == {("a,b", None, "", "", 'c"d'): 60, ("a,b", None, "", "", "c"): 60}
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"
