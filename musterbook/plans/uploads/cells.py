"""Extract raw cells from uploaded files, before any report schema is applied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.sources.reports import read_table
from musterbook.sources.uploads import decode_uploads
from musterbook.workspace import resolve_output_folder, quarantine_rows

WORKBOOK_ENDING, CSV_ENDING = ".xlsx", ".csv"


def has_extension(extension: str) -> Column:
    """Check whether an upload's file name has the given extension (case-sensitive)."""
    return F.col("file_name").endswith(extension)


def explode_cells(
    sheet_rows_df: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Explode sheet rows into one row per cell, with a 1-based ``col_no``."""
    cells_df = sheet_rows_df.select(
        *passthrough_cols, F.posexplode("cells").alias("col_no", "cell")
    )
    return cells_df.withColumn("col_no", F.col("col_no") + 1)


def quarantine_unreadable_files(sheet_rows_df: DataFrame, path: str) -> None:
    """Write a quarantine record with the failure reason for each unreadable file."""
    unreadable_df = sheet_rows_df.filter(F.col("problem").isNotNull())
    quarantine_rows(
        unreadable_df.select("file_id", "folder", "file_name", "problem"),
        path,
        "file(s) are unreadable",
    )


def read_workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the non-null cells of each workbook's first sheet, and report corrupt workbooks."""
    cells_df = _read_upload_cells(
        spark,
        data_dir,
        WORKBOOK_ENDING,
        resolve_output_folder(spark, output_dir, "read_workbook_cells"),
    )
    return cells_df.filter(F.col("cell").isNotNull())


def read_csv_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the fields of each uploaded CSV file with their positions, and report corrupt files."""
    return _read_upload_cells(
        spark,
        data_dir,
        CSV_ENDING,
        resolve_output_folder(spark, output_dir, "read_csv_cells"),
    )


def _read_upload_cells(
    spark: SparkSession, data_dir: str, extension: str, output_folder: str
) -> DataFrame:
    uploads_df = (
        read_table(spark, data_dir, "raw_exports")
        .filter(has_extension(extension))
        .drop("modified_at")
    )
    sheet_rows_df = decode_uploads(uploads_df, has_extension(WORKBOOK_ENDING))
    quarantine_unreadable_files(sheet_rows_df, f"{output_folder}/unreadable_files")
    return explode_cells(sheet_rows_df, "file_id", "row_no")
