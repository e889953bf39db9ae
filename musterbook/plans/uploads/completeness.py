"""Completeness check for the reports each chapter is expected to upload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.plans.uploads.conversion import UPLOAD_ORDER, named_uploads
from musterbook.plans.uploads.headers import (
    checked_headers,
    listed_report,
    staged_headers,
)
from musterbook.sources.reports import Reports
from musterbook.sources.schemas import UPLOADED_REPORTS
from musterbook.sources.uploads import FILE_ROW


def chapter_upload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a usable upload exists for each chapter and report, ahead of the annual run.

    ``status`` is 'ready', 'invalid' (the latest readable upload lacks columns), 'unreadable' or 'missing'.
    ``is_outdated`` is true if an upload newer than ``file_id`` was received but could not be read.
    """
    uploads_df = named_uploads(Reports.open(spark, data_dir))
    sheet_rows_df = staged_headers(
        uploads_df.filter(listed_report().isin(*UPLOADED_REPORTS))
    )
    header_checks_df = checked_headers(sheet_rows_df).select("file_id", "is_valid")
    files_df = sheet_rows_df.filter(F.col("row_no") == FILE_ROW).join(
        header_checks_df, "file_id", "left"
    )
    upload = F.struct(*UPLOAD_ORDER, "is_valid")
    received_df = files_df.groupBy("folder", listed_report().alias("report")).agg(
        F.max(upload).alias("newest"),
        F.max(F.when(F.col("problem").isNull(), upload)).alias("current"),
    )
    expected_df = (
        uploads_df.select("folder")
        .distinct()
        .withColumn("report", F.explode(F.lit(list(UPLOADED_REPORTS))))
    )
    status = (
        F.when(F.col("newest").isNull(), "missing")
        .when(F.col("current").isNull(), "unreadable")
        .when(F.col("current.is_valid"), "ready")
        .otherwise("invalid")
    )
    is_outdated = F.coalesce(
        F.col("newest.file_id") != F.col("current.file_id"), F.lit(False)
    )
    return expected_df.join(received_df, ["folder", "report"], "left").select(
        "folder",
        "report",
        status.alias("status"),
        "current.file_id",
        is_outdated.alias("is_outdated"),
    )
