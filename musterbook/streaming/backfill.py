"""Backfill the streaming jobs from stored exports, so that they start with year-to-date data.

To resume afterwards, call ``watch`` on the same output folder with ``<output>/inbox`` as the inbox.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from musterbook.folders import Folder
from musterbook.operators.positions import split_by_file
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports, table_path
from musterbook.streaming.attendance import EngagementFeed, WeeklyMatchRate
from musterbook.streaming.job import StreamingJob
from musterbook.streaming.petitions import PetitionSignatures
from musterbook.streaming.social import LatestSocialFigures
from musterbook.streaming.uploads import CurrentExports
from musterbook.workspace import resolve_output_folder, output_writer

NUM_BATCHES = 3


def backfill(job: StreamingJob) -> DataFrame:
    """Replay the job's stored source tables through its inbox, one batch at a time, and return its result.

    The query restarts from its checkpoint for each batch, and a marker is created once a batch is fully written,
    so an interrupted backfill is safe to rerun.
    """
    spark = job.reports.spark
    inbox = f"{job.folder}/inbox"
    query = job.query_on_inbox(inbox)
    markers = Folder(spark, inbox)
    batches_by_table = {
        table: split_by_file(job.reports[table], NUM_BATCHES) for table in job.streams
    }

    def write_batch(table: str, batch_no: int) -> None:
        path = f"{table_path(inbox, table)}/backfill-{batch_no}"
        output_writer(batches_by_table[table][batch_no], path).parquet(path)

    pending_batches = [
        batch_no
        for batch_no in range(NUM_BATCHES)
        if not markers.has(f"_backfill-{batch_no}")
    ]
    for batch_no in pending_batches:
        run_concurrently(
            spark, *(partial(write_batch, table, batch_no) for table in job.streams)
        )
        markers.mark(f"_backfill-{batch_no}")
        query.start().awaitTermination()
    if not pending_batches:
        query.start().awaitTermination()
    return job.result()


def stream_raw_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored uploads and list the current cleaned file for each report."""
    folder = resolve_output_folder(spark, output_dir, "stream_raw_exports")
    return backfill(CurrentExports(Reports.open(spark, data_dir), folder))


def stream_engagement_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored attendance and tracker rows into one table of linked engagements."""
    folder = resolve_output_folder(spark, output_dir, "stream_engagement_feed")
    return backfill(EngagementFeed(Reports.open(spark, data_dir), folder))


def stream_weekly_match_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored attendance rows and return their roster match rate by export week."""
    folder = resolve_output_folder(spark, output_dir, "stream_weekly_match_rate")
    return backfill(WeeklyMatchRate(Reports.open(spark, data_dir), folder))


def stream_petition_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored petition exports into one record per signer and campaign."""
    folder = resolve_output_folder(spark, output_dir, "stream_petition_signatures")
    return backfill(PetitionSignatures(Reports.open(spark, data_dir), folder))


def stream_social_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored social exports and return each account's latest metrics and follower growth."""
    folder = resolve_output_folder(spark, output_dir, "stream_social_latest")
    return backfill(LatestSocialFigures(Reports.open(spark, data_dir), folder))
