"""Reconciliation of the manually edited engagement list with the current roster and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import join_on
from musterbook.plans.cleaning.repairs import dates_as_text, repair_engagements
from musterbook.plans.engagements.combined import stage_mentions_and_roster
from musterbook.plans.engagements.edited import edited_mentions
from musterbook.plans.engagements.linking import NON_MEMBER, is_member, link
from musterbook.plans.roster.build import member_names
from musterbook.sources.reports import Reports

_ENGAGEMENT_KEY = ("full_name", "engagement_type", "engagement_desc", "engagement_date")


def build_id_crosswalk(reports: Reports, roster: DataFrame) -> DataFrame:
    """Map each stale id to the current ids its rows link to. ``is_best`` flags the member id with the most rows."""
    edited = edited_mentions(reports, "member_id").withColumnRenamed(
        "member_id", "stale_id"
    )
    name_counts = (
        edited.filter(~F.col("stale_id").isin("", NON_MEMBER))
        .groupBy("stale_id", "full_name")
        .count()
    )
    id_pairs = (
        link(name_counts, roster)
        .groupBy("stale_id", "member_id")
        .agg(F.sum("count").alias("row_count"))
    )
    sort_key = F.when(is_member(), F.struct(-F.col("row_count"), "member_id"))
    best_matches = id_pairs.groupBy("stale_id").agg(
        F.min_by("member_id", sort_key).alias("best_id")
    )
    match_status = (
        F.when(~is_member(), "lost")
        .when(F.col("member_id") == F.col("stale_id"), "same")
        .otherwise("changed")
    )
    return join_on(id_pairs, best_matches, ["stale_id"], "left").select(
        *id_pairs.columns,
        match_status.alias("verdict"),
        F.col("member_id").eqNullSafe(F.col("best_id")).alias("is_best"),
    )


def diff_edited_engagements(
    mentions: DataFrame, reports: Reports, roster: DataFrame
) -> DataFrame:
    """Return engagements whose row counts differ between the edited list and the combined table.

    The combined table repeats a mention for each member with that name. Multiplying by the member count after
    aggregation accounts for this fan-out without linking individual mentions.
    """
    all_mentions = union_by_name(
        dates_as_text(mentions).select(
            *_ENGAGEMENT_KEY, F.lit(False).alias("is_edited")
        ),
        edited_mentions(reports).select(
            *_ENGAGEMENT_KEY, F.lit(True).alias("is_edited")
        ),
    )
    row_counts = (
        repair_engagements(all_mentions, reports)
        .groupBy(*_ENGAGEMENT_KEY)
        .agg(
            F.count_if(~F.col("is_edited")).alias("mentions"),
            F.count_if("is_edited").alias("rows_after"),
        )
    )
    members_per_name = roster.groupBy("full_name").agg(F.count("*").alias("members"))
    rows_before = F.col("mentions") * F.coalesce("members", F.lit(1))
    rows_after = F.col("rows_after")
    change_kind = (
        F.when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .otherwise("recounted")
    )
    mismatches = join_on(row_counts, members_per_name, ["full_name"], "left").filter(
        rows_before != rows_after
    )
    return mismatches.select(
        *_ENGAGEMENT_KEY,
        rows_before.alias("rows_before"),
        rows_after,
        change_kind.alias("change_kind"),
        F.col("members").isNotNull().alias("is_member"),
    )


def stale_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stale ids in the manually edited list to current member ids."""
    reports = Reports.open(spark, data_dir)
    return build_id_crosswalk(reports, member_names(reports))


def edit_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagements that were added, were removed or have a different row count in the manually edited list."""
    reports = Reports.open(spark, data_dir)
    mentions, roster = stage_mentions_and_roster(reports)
    return diff_edited_engagements(mentions, reports, roster)
