"""Streaming conversion of files uploaded to the drop folders."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from musterbook.plans.uploads.cells import quarantine_unreadable_files
from musterbook.plans.uploads.conversion import (
    TARGET,
    UPLOAD_ORDER,
    named_uploads,
    readable_files,
    staged_sheet_rows,
    write_clean_files,
)
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.streaming.job import StreamingJob
from musterbook.workspace import release


class CurrentExports(StreamingJob):
    """Maintain the latest clean copy of each report. Older or unreadable uploads never overwrite it."""

    streams = ("raw_exports",)

    @cached_property
    def _current(self) -> VersionedTable:
        return VersionedTable(self.reports.spark, f"{self.folder}/clean_files", TARGET)

    def writer(self, incoming: Reports) -> DataStreamWriter:
        return named_uploads(incoming).writeStream.foreachBatch(self._convert)

    def result(self) -> DataFrame:
        return self._current.read()

    def _convert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Convert one micro-batch. The state table determines the latest uploads, so replays are idempotent."""
        sheet_rows = staged_sheet_rows(batch_df)
        new_files = readable_files(sheet_rows).withColumn(
            "versions", F.lit(1).cast("bigint")
        )
        self._current.merge(new_files, _get_latest_versions, batch_id)
        run_concurrently(
            self.reports.spark,
            lambda: write_clean_files(
                sheet_rows, self._current.read(), f"{self.folder}/clean"
            ),
            lambda: quarantine_unreadable_files(
                sheet_rows, f"{self.folder}/unreadable_files/batch={batch_id}"
            ),
        )
        release(sheet_rows)


def _get_latest_versions(files: DataFrame) -> DataFrame:
    latest_per_target = files.groupBy(*TARGET).agg(
        F.max(F.struct(*UPLOAD_ORDER, "cell_count")).alias("latest"),
        F.sum("versions").alias("versions"),
    )
    return latest_per_target.select(
        *TARGET, "latest.file_id", "latest.modified_at", "latest.cell_count", "versions"
    )
