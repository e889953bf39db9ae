"""Streaming deduplication of petition exports, which can overlap and arrive out of order."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from musterbook.plans.engagements.petitions import (
    report_files_without_total,
    signatures,
)
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.streaming.job import StreamingJob

_SIGNATURE_KEY = ("signer", "campaign_name")


class PetitionSignatures(StreamingJob):
    """Maintain one record per signer and campaign, with first and last seen timestamps and occurrence counts.

    All rows of a file must arrive in the same micro-batch, because names are forward-filled within each file.
    This also makes file counts additive across batches.
    """

    streams = ("petitions",)

    @cached_property
    def _signatures(self) -> VersionedTable:
        return VersionedTable(
            self.reports.spark, f"{self.folder}/signatures", _SIGNATURE_KEY
        )

    def writer(self, incoming: Reports) -> DataStreamWriter:
        return incoming["petitions"].writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._signatures.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        per_file_df = (
            signatures(self.reports.replacing(petitions=batch_df))
            .groupBy(*_SIGNATURE_KEY, "file_id")
            .agg(
                F.min("exported_at").alias("first_seen"),
                F.max("exported_at").alias("last_seen"),
                F.count("*").alias("times_seen"),
                F.lit(1).cast("bigint").alias("file_count"),
            )
        )
        run_concurrently(
            self.reports.spark,
            lambda: self._signatures.merge(
                per_file_df.drop("file_id"), _merge_signature_records, batch_id
            ),
            lambda: report_files_without_total(
                batch_df, f"{self.folder}/files_without_total/batch={batch_id}"
            ),
        )


def _merge_signature_records(records: DataFrame) -> DataFrame:
    return records.groupBy(*_SIGNATURE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("times_seen").alias("times_seen"),
        F.sum("file_count").alias("file_count"),
    )
