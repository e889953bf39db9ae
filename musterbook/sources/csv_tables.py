"""Read and write tables as CSV files compatible with spreadsheets and statistics packages.

Every part file has a header, embedded quotes are doubled, dates are yyyy-MM-dd and null is ``NA``.
"""

import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.folders import Folder
from musterbook.operators.columns import quote_columns
from musterbook.operators.windows import row_number, slice_by_range, sliced_window
from musterbook.sources.named_files import write_named_files
from musterbook.workspace import output_writer, release

NULL_VALUE = "NA"

CSV_DIALECT = {
    "escape": '"',
    "nullValue": NULL_VALUE,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_ROW_IN_PARTITION_MASK = 2**33 - 1


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder, overwriting any previous output."""
    output_writer(df, path).options(**CSV_DIALECT).csv(path, header=True, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a folder written by ``write_csv`` or ``write_quoted_csv``. Without a schema, all columns are strings."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, header=True, multiLine=True, lineSep="\n"
    )


def write_quoted_csv(df: DataFrame, path: str, headers: Iterable[str]) -> None:
    """Write a CSV folder with the given headers, quoting all text values and nothing else.

    Spark's CSV writer quotes either everything, including nulls, or only where required. Records are therefore
    formatted with column expressions and written as text, with the header prepended to each partition's first row.
    """
    is_first_in_partition = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) == 0
    )
    lines = F.concat_ws(
        "\n",
        F.when(is_first_in_partition, format_csv_header(headers)),
        _format_csv_record(df),
    )
    output_writer(df.select(lines), path).option("maxRecordsPerFile", 0).text(path)
    Folder(df.sparkSession, path).change_endings(".txt", ".csv")


def write_numbered_file(df: DataFrame, path: str) -> None:
    """Write a single CSV file for manual use, sorted by all columns, with an unnamed 1-based index column first.

    Sorting and numbering are distributed, but a single task writes the result, so use this for lists and summaries
    rather than large tables. An existing file is never overwritten, since it may have been edited.
    """
    spark, (parent_dir, file_name) = df.sparkSession, posixpath.split(path)
    if Folder(spark, path).has("."):
        raise FileExistsError(f"{path} exists, so it is not replaced")
    records_df = slice_by_range(
        df.select(F.struct("*").alias("row"), _format_csv_record(df).alias("record")),
        [],
        ["row"],
    )
    numbered_df = sliced_window(records_df, [], ["row"], piece_no=row_number())
    lines_df = numbered_df.select(
        "piece_no", F.format_string('"%d",%s\n', "piece_no", "record").alias("content")
    )
    header_df = spark.range(1).select(
        "id", F.lit(format_csv_header(["", *df.columns]) + "\n")
    )
    write_named_files(
        lines_df.union(header_df).withColumn("path", F.lit(file_name)),
        parent_dir or ".",
    )
    release(records_df)


def format_csv_field(text: Column) -> Column:
    """Quote and escape text as a CSV field. Null becomes an unquoted ``NA``."""
    quote = F.lit('"')
    return F.coalesce(
        F.concat(quote, F.replace(text, quote, F.lit('""')), quote), F.lit(NULL_VALUE)
    )


def format_csv_header(column_names: Iterable[str]) -> str:
    """Format column names as a CSV header record."""
    return ",".join('"{}"'.format(name.replace('"', '""')) for name in column_names)


def _format_csv_record(df: DataFrame) -> Column:
    """Format a row as a CSV record. Arrays and structs are quoted like text, since they contain commas."""

    def format_column(name: str, dtype: str) -> Column:
        text = F.col(quote_columns(name)).cast("string")
        return (
            format_csv_field(text)
            if dtype.startswith(("string", "array", "struct"))
            else F.coalesce(text, F.lit(NULL_VALUE))
        )

    return F.concat_ws(",", *(format_column(name, dtype) for name, dtype in df.dtypes))
