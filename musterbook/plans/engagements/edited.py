"""Process the manually edited engagement list. Its member IDs are stale, so rows are relinked by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import left_anti_join, fill_nulls_from
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import NAME_COLUMNS, with_clean_name
from musterbook.plans.engagements.linking import (
    PERSON_COLUMNS,
    link_members,
    with_roster,
)
from musterbook.plans.engagements.social import (
    get_athlete_accounts,
    build_social_engagements,
)
from musterbook.plans.roster.build import member_roster
from musterbook.sources.reports import Reports

ENGAGEMENT_DETAIL_COLUMNS = (
    "engagement_type",
    "engagement_desc",
    "engagement_date",
    "status",
    "department",
    "quarter_label",
)


def edited_mentions(reports: Reports, *also: str) -> DataFrame:
    """Return the edited rows with cleaned names. Detail columns keep the raw text entered by the editors."""
    cleaned_df = with_clean_name(
        reports["edited_engagements"], "full_name", reports.rules
    )
    return cleaned_df.select(*POSITION, "full_name", *ENGAGEMENT_DETAIL_COLUMNS, *also)


def inactive_members(
    mentions: DataFrame, reports: Reports, roster: DataFrame
) -> DataFrame:
    """Return the roster rows with no matching mention or social account.

    The anti joins use only distinct names and handles, so the engagement rows are never shuffled.
    """
    handles = (
        get_athlete_accounts(reports)
        .select(F.col("username").alias("handle"))
        .filter(F.col("handle") != "")
    )
    unmatched_df = left_anti_join(roster, mentions, ["full_name"])
    return left_anti_join(unmatched_df, handles, ["handle"]).withColumn(
        "is_engagement", F.lit(False)
    )


def edited_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relink the edited list to current members, drop unmatched rows, and append social engagements."""
    reports = Reports.open(spark, data_dir)
    mentions, roster = with_roster(reports, edited_mentions, member_roster)
    relinked_df = link_members(mentions, roster, "first_name", "last_name")
    return union_by_name(
        relinked_df.select(*PERSON_COLUMNS, *ENGAGEMENT_DETAIL_COLUMNS),
        build_social_engagements(reports, roster),
    )


def members_without_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members who appear in neither the edited list nor the social export."""
    reports = Reports.open(spark, data_dir)
    return inactive_members(edited_mentions(reports), reports, member_roster(reports))


def patch_member_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null names and attributes in the edited list from the roster by member ID, preserving existing values."""
    reports = Reports.open(spark, data_dir)
    null_count = sum(F.col(col_name).isNull().cast("int") for col_name in NAME_COLUMNS)
    edited_df = reports["edited_engagements"].select(
        *POSITION, *PERSON_COLUMNS, null_count.alias("gaps_before")
    )
    filled_df = fill_nulls_from(
        edited_df, member_roster(reports).drop("handle"), ["member_id"]
    )
    return filled_df.withColumn("filled_count", F.col("gaps_before") - null_count).drop(
        "gaps_before"
    )
