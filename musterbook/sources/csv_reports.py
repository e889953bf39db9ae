"""Read report tables from folders of clean CSV files in which row order is significant.

Files are stored at ``<root>/<report>/<file_id>.csv`` and contain the report's preamble, header and body. Spark's
CSV reader cannot split files with multiline fields, so all files are read as text lines, which are splittable.
Single-line records are parsed in place; only the lines of multiline records are shuffled and reassembled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.errors import SchemaError, UnreadableFileError
from musterbook.functions.text import computed_once, remove, snake_case
from musterbook.operators.columns import union_by_name
from musterbook.operators.partitions import setting_at_most
from musterbook.session import run_concurrently
from musterbook.sources.csv_lines import csv_files, opening_lines, placed_lines
from musterbook.sources.csv_tables import NULL_VALUE
from musterbook.sources.schemas import FILE_COLUMNS, PREAMBLE_ROWS, REPORT_COLUMNS
from musterbook.workspace import release, stage

_RECORD_KEY = ("file_name", "exported_at", "record_no")

_OPEN_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+'

# Fast path: in most records quotes only enclose whole fields, so one match extracts a value without unescaping.
_PLAIN_RECORD_PATTERN = r'^(?:(?:"[^"]*+"|[^",]*+),)*+\z'
_PLAIN_FIELD_PATTERN = '"?+((?<=")[^"]*+|[^,]*+)"?+,'

# Opening a file costs about as much as parsing this many bytes. Spark's 4 MB default packs too few files per task.
_OPEN_COST_CONF = ("spark.sql.files.openCostInBytes", 32 * 1024)


def read_csv_reports(
    spark: SparkSession, root: str, *reports: str, longest_record: int = 0
) -> dict[str, DataFrame]:
    """Read the given reports concurrently, each from its own folder under ``root``."""
    steps = [
        partial(read_csv_report, spark, f"{root}/{report}", report, longest_record)
        for report in reports
    ]
    with setting_at_most(spark, *_OPEN_COST_CONF):
        return dict(zip(reports, run_concurrently(spark, *steps)))


def read_csv_report(
    spark: SparkSession, folder: str, report: str, longest_record: int = 0
) -> DataFrame:
    """Read and stage one report. ``row_no`` is the record's position after the header in its source file.

    Raises ``SchemaError`` if a file name is not numeric or a header does not match the report. The first lines of
    each file are validated before anything is written, unless a preamble extends past its file's first split.
    """
    files = csv_files(spark, folder)
    with setting_at_most(spark, *_OPEN_COST_CONF):
        all_headers_checked = _check_headers(
            opening_lines(files, _get_header_record_no(report)), report
        )
        lines_df = placed_lines(files)
    if not all_headers_checked:
        _check_headers(lines_df.withColumn("file_goes_on", F.lit(False)), report)
    records_df = _parse_records(
        lines_df.filter(F.col("record_no") > _get_header_record_no(report)),
        longest_record,
    )
    row_no = F.col("record_no") - _get_header_record_no(report)
    report_df = stage(
        records_df.select(
            _file_id(),
            row_no.alias("row_no"),
            "exported_at",
            *_get_report_columns(report),
        ),
        report,
    )
    release(lines_df)
    return report_df


def read_csv_records(
    spark: SparkSession, folder: str, longest_record: int = 0
) -> DataFrame:
    """Parse each file into ``cells`` per 1-based ``record_no``. Empty lines are skipped and ``NA`` is read as null.

    Raises ``UnreadableFileError`` if a file is not UTF-8 or has an unclosed quote. By default, record size is limited
    only by task memory. Two stray quotes merge everything between them into one record; to reject such records,
    set ``longest_record`` to the maximum size of a multiline record in bytes.
    """
    with setting_at_most(spark, *_OPEN_COST_CONF):
        lines_df = placed_lines(csv_files(spark, folder))
    return _parse_records(lines_df.filter("record_no IS NOT NULL"), longest_record)


def _parse_records(lines_df: DataFrame, longest_record: int) -> DataFrame:
    is_single_line = F.col("starts_record") & F.col("ends_record")
    multiline_groups = lines_df.filter(~is_single_line).groupBy(*_RECORD_KEY)
    if longest_record:
        sizes_df = multiline_groups.agg(
            (F.sum(F.octet_length("line") + 1) - 1).alias("size")
        )
        if oversized := sizes_df.filter(F.col("size") > longest_record).first():
            raise UnreadableFileError(
                f"record {oversized.record_no} of {oversized.file_name} is over {longest_record} bytes long"
            )
    raw_records_df = union_by_name(
        lines_df.filter(is_single_line).select(*_RECORD_KEY, "line"),
        multiline_groups.agg(_concat_lines().alias("line")),
    )
    return raw_records_df.select(
        *_RECORD_KEY, computed_once(_parse_cells(F.col("line"))).alias("cells")
    )


def _check_headers(lines_df: DataFrame, report: str) -> bool:
    """Raise ``SchemaError`` on an invalid file name or header; return whether the lines sufficed to check all files."""
    record_no = F.col("record_no")
    header_record_no = _get_header_record_no(report)
    expected_columns = REPORT_COLUMNS[report]
    files_df = (
        lines_df.filter(F.zeroifnull(record_no) <= header_record_no)
        .groupBy("file_name")
        .agg(
            F.bool_or("file_goes_on").alias("goes_on"),
            F.bool_and(record_no.isNull()).alias("is_empty"),
            F.bool_or(
                record_no.eqNullSafe(header_record_no) & F.col("ends_record")
            ).alias("has_header"),
            _parse_cells(_concat_lines(record_no == header_record_no)).alias("cells"),
        )
    )
    header = F.array_join(
        F.transform(F.array(*_get_report_columns(report)), snake_case), ","
    )
    is_valid = F.when(
        F.col("has_header"),
        (header == ",".join(expected_columns)) & _file_id().isNotNull(),
    )
    is_valid = is_valid.when(~F.col("goes_on"), F.col("is_empty"))
    invalid_file = F.when(~is_valid, F.col("file_name"))
    invalid_count, example_file, unchecked_count = files_df.agg(
        F.count(invalid_file), F.min(invalid_file), F.count_if(is_valid.isNull())
    ).first()
    if invalid_count:
        raise SchemaError(
            f"{invalid_count} file(s) of {report}, such as {example_file}, lack a numeric name or the header {', '.join(expected_columns)}"
        )
    return not unchecked_count


def _get_header_record_no(report: str) -> int:
    return PREAMBLE_ROWS.get(report, 0) + 1


def _file_id() -> Column:
    return F.substring_index("file_name", ".csv", 1).try_cast("bigint").alias("file_id")


def _get_report_columns(report: str) -> list[Column]:
    return [
        F.get("cells", FILE_COLUMNS[report].index(name)).alias(name)
        for name in REPORT_COLUMNS[report]
    ]


def _concat_lines(condition: Column | bool = True) -> Column:
    record_lines = F.collect_list(F.when(F.lit(condition), F.struct("order", "line")))
    return F.array_join(F.sort_array(record_lines).getField("line"), "\n")


def _parse_cells(record: Column) -> Column:
    text = F.concat(remove(record, r"\r\z", sign="\r"), F.lit(","))
    unquoted_cells = F.transform(
        F.regexp_extract_all(text, F.lit(f"({_FIELD_PATTERN}),")), _unquote
    )
    cells = F.when(
        text.rlike(_PLAIN_RECORD_PATTERN),
        F.regexp_extract_all(text, F.lit(_PLAIN_FIELD_PATTERN)),
    ).otherwise(unquoted_cells)
    return F.transform(cells, lambda cell: F.when(cell != NULL_VALUE, cell))


def _unquote(field: Column) -> Column:
    quoted_prefix = F.regexp_extract(field, f"^{_OPEN_FIELD_PATTERN}", 0)
    unquoted = F.replace(F.substr(quoted_prefix, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'),
        F.concat(unquoted, F.substr(field, F.length(quoted_prefix) + 2)),
    ).otherwise(field)
