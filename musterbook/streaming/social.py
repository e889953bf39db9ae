"""Streaming aggregation of social media exports, each of which is a snapshot of a subset of accounts."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from musterbook.operators.positions import EXPORT_ORDER
from musterbook.plans.cleaning.social import figure
from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.streaming.job import StreamingJob


class LatestSocialFigures(StreamingJob):
    """Maintain each account's latest metrics and its follower growth since the earliest snapshot.

    The query's state holds two snapshots and a count per account. Each micro-batch emits and upserts
    only the accounts that it updated.
    """

    streams = ("social_accounts",)

    @cached_property
    def _accounts(self) -> VersionedTable:
        return VersionedTable(
            self.reports.spark, f"{self.folder}/accounts", ["username"]
        )

    def writer(self, incoming: Reports) -> DataStreamWriter:
        return (
            get_latest_metrics(incoming)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def result(self) -> DataFrame:
        return self._accounts.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._accounts.has_version(batch_id):
            # A replayed batch is already stored, but Spark only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._accounts.upsert(batch_df, batch_id)


def get_latest_metrics(reports: Reports) -> DataFrame:
    """Return the latest metrics per username, ignoring rows without a follower count. Supports batch and streaming."""
    accounts_df = reports.rules.correct(
        reports["social_accounts"], "username", "username"
    )
    snapshots_df = accounts_df.select(
        "username", *EXPORT_ORDER, figure("followers"), figure("total_emv")
    )
    snapshot = F.struct(*EXPORT_ORDER, "followers", "total_emv")
    agg_df = (
        snapshots_df.filter((F.col("username") != "") & F.col("followers").isNotNull())
        .groupBy("username")
        .agg(
            F.min(snapshot).alias("earliest"),
            F.max(snapshot).alias("latest"),
            F.count("*").alias("snapshots"),
        )
    )
    growth = (F.col("latest.followers") - F.col("earliest.followers")).alias(
        "follower_change"
    )
    return agg_df.select(
        "username",
        "latest.exported_at",
        "latest.followers",
        "latest.total_emv",
        growth,
        "snapshots",
    )
