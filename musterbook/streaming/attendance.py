"""Streaming jobs that clean attendance and tracker rows and link them to a static roster."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import with_match_flag
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_clean_name
from musterbook.plans.engagements.gatherings import gathering_mentions
from musterbook.plans.engagements.linking import link
from musterbook.plans.engagements.newsletters import newsletter_mentions
from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.streaming.job import StreamingJob

_WEEKLY_COUNT_COLUMNS = ("row_count", "nameless_rows", "linked_rows")


class EngagementFeed(StreamingJob):
    """Append engagements from incoming attendance and tracker rows to a single table.

    The query is stateless, and the file sink's commit log provides exactly-once output.
    """

    streams = ("gatherings", "newsletters")

    def writer(self, incoming: Reports) -> DataStreamWriter:
        linked_df = link(
            union_by_name(gathering_mentions(incoming), newsletter_mentions(incoming)),
            self.roster,
        )
        feed_df = linked_df.select(
            *POSITION, *(name for name in linked_df.columns if name not in POSITION)
        )
        return feed_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/engagements"
        )

    def result(self) -> DataFrame:
        return self.reports.spark.read.parquet(f"{self.folder}/engagements")


class WeeklyMatchRate(StreamingJob):
    """Track the share of incoming attendance rows that match the roster, by export week."""

    streams = ("gatherings",)

    @cached_property
    def _weeks(self) -> VersionedTable:
        return VersionedTable(
            self.reports.spark, f"{self.folder}/weeks", ["week_start"]
        )

    def writer(self, incoming: Reports) -> DataStreamWriter:
        export_date = F.col("exported_at").cast("date")
        df = with_clean_name(incoming["gatherings"], "contact", incoming.rules)
        return df.select(
            F.trunc(export_date, "week").alias("week_start"), "full_name"
        ).writeStream.foreachBatch(self._add)

    def result(self) -> DataFrame:
        return self._weeks.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        has_name = F.coalesce(F.col("full_name") != "", F.lit(False))
        name_counts_df = batch_df.groupBy("week_start", "full_name").count()
        row_count = F.col("count")
        weekly_df = (
            with_match_flag(name_counts_df, self.roster, ["full_name"], "is_linked")
            .groupBy("week_start")
            .agg(
                F.sum(row_count).alias("row_count"),
                F.sum(F.when(has_name, 0).otherwise(row_count)).alias("nameless_rows"),
                F.sum(
                    F.when(has_name & F.col("is_linked"), row_count).otherwise(0)
                ).alias("linked_rows"),
            )
        )
        self._weeks.merge(weekly_df, _aggregate_weekly_counts, batch_id)


def _aggregate_weekly_counts(weeks: DataFrame) -> DataFrame:
    totals_df = weeks.groupBy("week_start").agg(
        *(F.sum(name).alias(name) for name in _WEEKLY_COUNT_COLUMNS)
    )
    return totals_df.withColumn(
        "match_rate",
        F.try_divide("linked_rows", F.col("row_count") - F.col("nameless_rows")),
    )
