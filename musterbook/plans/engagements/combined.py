"""Union the six activity sources into one table and export it as a numbered sheet for manual review."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.columns import union_by_name
from musterbook.operators.lookups import KeyFilter
from musterbook.operators.positions import number_rows
from musterbook.plans.engagements.campaigns import campaign_mentions
from musterbook.plans.engagements.gatherings import gathering_mentions
from musterbook.plans.engagements.grants import grant_mentions
from musterbook.plans.engagements.labels import ENGAGEMENT_TYPES_BY_SOURCE
from musterbook.plans.engagements.linking import Plan, link_source_mentions, with_roster
from musterbook.plans.engagements.newsletters import newsletter_mentions
from musterbook.plans.engagements.petitions import (
    petition_mentions,
    report_files_without_total,
)
from musterbook.plans.engagements.press import press_mentions
from musterbook.plans.roster.build import member_names
from musterbook.session import run_concurrently
from musterbook.sources.csv_tables import read_csv, write_quoted_csv
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, release, stage, write_table

_MENTION_BUILDERS = {
    "gathering": gathering_mentions,
    "grant": grant_mentions,
    "newsletter": newsletter_mentions,
    "petition": petition_mentions,
    "campaign": campaign_mentions,
    "press": press_mentions,
}


def all_mentions(reports: Reports, *sources: str) -> DataFrame:
    """Union the mentions from the given sources (all six by default) so they can be linked in a single join."""
    tasks = [
        partial(_MENTION_BUILDERS[source], reports)
        for source in sources or _MENTION_BUILDERS
    ]
    return union_by_name(*run_concurrently(reports.spark, *tasks))


def stage_mentions_and_roster(
    reports: Reports, *sources: str, roster_of: Plan = member_names
) -> list[DataFrame]:
    """Stage and return ``all_mentions`` and the roster."""
    return with_roster(
        reports, lambda reports: all_mentions(reports, *sources), roster_of
    )


def stage_candidate_mentions_and_roster(
    reports: Reports, roster_of: Plan = member_names
) -> list[DataFrame]:
    """Stage mentions and the roster like ``stage_mentions_and_roster``, pre-filtered for member-only jobs.

    Most mentions are of non-members, so a Bloom filter drops them right after name cleaning. All member mentions
    are retained, along with a few false positives.
    """
    mentions, roster = run_concurrently(
        reports.spark,
        lambda: all_mentions(reports),
        lambda: stage(roster_of(reports), "roster"),
    )
    bloom_filter = KeyFilter.of(roster.select("full_name"))
    candidates = stage(bloom_filter.sift(mentions, "full_name"), "mentions")
    release(bloom_filter.table)
    return [candidates, roster]


def is_from_source(source: str) -> Column:
    """Return a predicate matching mentions and engagements from the given source."""
    return F.col("engagement_type").isin(*ENGAGEMENT_TYPES_BY_SOURCE[source])


def counts_by_source(mentions: DataFrame) -> DataFrame:
    """Count mentions per ``full_name``, with the total in ``engagements`` and one count column per source."""
    source_counts = (
        F.count_if(is_from_source(source)).alias(source)
        for source in ENGAGEMENT_TYPES_BY_SOURCE
    )
    return mentions.groupBy("full_name").agg(
        F.count("*").alias("engagements"), *source_counts
    )


def combine(reports: Reports, folder: str) -> DataFrame:
    """Link all six sources to one roster. Petition files without a total row are listed in ``folder``."""
    combined, _ = run_concurrently(
        reports.spark,
        lambda: link_source_mentions(reports, all_mentions),
        lambda: report_files_without_total(
            reports["petitions"], f"{folder}/files_without_total"
        ),
    )
    return combined


def write_combined(reports: Reports, folder: str) -> DataFrame:
    """Write the result of ``combine`` to the ``combined`` table."""
    return write_table(combine(reports, folder), f"{folder}/combined")


def write_review_sheet(combined: DataFrame, path: str) -> DataFrame:
    """Write engagements to CSV with an unnamed leading index column ordered by source, and read them back."""
    source_index = F.coalesce(
        *(
            F.when(is_from_source(source), index)
            for index, source in enumerate(ENGAGEMENT_TYPES_BY_SOURCE)
        )
    )
    numbered_df = number_rows(combined, "x", section=source_index)
    write_quoted_csv(numbered_df, path, headers=["", *combined.columns])
    return read_csv(combined.sparkSession, path, numbered_df.schema)


def combined_engagements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the engagements from all six activity sources to one table, including non-members."""
    folder = resolve_output_folder(spark, output_dir, "combined_engagements")
    return write_combined(Reports.open(spark, data_dir), folder)


def export_review_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the combined table as a numbered CSV for manual editing, and return the exported rows."""
    folder = resolve_output_folder(spark, output_dir, "export_review_sheet")
    return write_review_sheet(
        combine(Reports.open(spark, data_dir), folder), f"{folder}/review_sheet_csv"
    )
