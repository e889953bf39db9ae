"""Apply name corrections to stored attendance, updating only the affected rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.positions import POSITION
from musterbook.plans.engagements.gatherings import gathering_mentions
from musterbook.plans.engagements.linking import is_member, link, with_roster
from musterbook.sources.reports import Reports
from musterbook.sources.rules import Rules
from musterbook.sources.stored_table import VersionedTable
from musterbook.workspace import resolve_output_folder


def uncorrected_mentions(reports: Reports) -> DataFrame:
    """Return attendance without corrections. ``standard_name`` is kept so that rules can be applied later."""
    mentions = gathering_mentions(reports.without_rules())
    return mentions.withColumns(
        {"standard_name": F.col("full_name"), "was_linked": F.lit(None).cast("boolean")}
    )


def relink_changed_names(
    stored: DataFrame, rules: Rules, roster: DataFrame
) -> DataFrame:
    """Return replacement rows for guests whose corrected name under ``rules`` differs from the stored name.

    ``was_linked`` indicates whether the replaced rows were linked to a member.
    """
    corrected = rules.correct(
        stored.withColumn("clean_name", F.col("standard_name")),
        "full_name",
        "clean_name",
    )
    affected = corrected.filter(F.col("clean_name") != F.col("full_name"))
    guests = affected.groupBy(
        *POSITION,
        F.col("clean_name").alias("full_name"),
        "engagement_type",
        "engagement_desc",
        "standard_name",
    ).agg(F.bool_or(is_member()).alias("was_linked"))
    return link(guests, roster)


def relink_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply name corrections to the stored attendance, and return the updated rows."""
    reports = Reports.open(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "relink_after_corrections")
    attendance = VersionedTable(spark, f"{folder}/attendance", POSITION)
    mentions, roster = with_roster(reports, uncorrected_mentions)
    attendance.start_with(link(mentions, roster))
    changes = attendance.apply(
        lambda stored: relink_changed_names(stored, reports.rules, roster)
    )
    return changes.select(
        *POSITION,
        "member_id",
        F.col("standard_name").alias("old_name"),
        "full_name",
        "was_linked",
    )
