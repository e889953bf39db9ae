"""Maintain the persistent member table. Members who leave the roster are soft-deleted (marked as retired)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import is_blank
from musterbook.operators.dedupe import keep_first
from musterbook.operators.positions import POSITION
from musterbook.plans.roster.build import member_roster
from musterbook.plans.roster.exports import get_prior_members
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.workspace import resolve_output_folder, stage


def build_initial_members(prior_members: DataFrame) -> DataFrame:
    """Build the initial member table from last year's roster, keeping the first row for each id."""
    with_ids = prior_members.filter(~is_blank("member_id")).select(
        "member_id", "full_name", "member_group", *POSITION
    )
    deduplicated = keep_first(with_ids, ["member_id"], POSITION).drop(*POSITION)
    return deduplicated.withColumns(
        {"previous_group": F.col("member_group"), "change_kind": F.lit("unchanged")}
    )


def compute_member_changes(members: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the inserts, updates and soft deletes needed to sync the member table with the roster.

    ``change_kind`` and ``previous_group`` describe a row's most recent change, so a no-op merge
    preserves them.
    """
    source = roster.select(
        "member_id", F.struct("full_name", "member_group").alias("listed")
    )
    target = members.select(
        "member_id",
        F.struct("full_name", "member_group").alias("stored"),
        "change_kind",
    )
    is_retired = F.col("change_kind") == "retired"
    change_kind = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("listed").isNull(), F.when(~is_retired, "retired"))
        .when(is_retired | (F.col("listed") != F.col("stored")), "updated")
    )
    latest_values = F.coalesce("listed", "stored")
    changes = target.join(source, "member_id", "full").select(
        "member_id",
        latest_values.getField("full_name").alias("full_name"),
        latest_values.getField("member_group").alias("member_group"),
        F.col("stored.member_group").alias("previous_group"),
        change_kind.alias("change_kind"),
    )
    return changes.dropna(subset="change_kind")


def roster_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge this year's roster into last year's member table, and return the updated table."""
    reports = Reports.open(spark, data_dir)
    members = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'roster_upsert')}/members",
        ["member_id"],
    )
    roster, _ = run_concurrently(
        spark,
        lambda: stage(
            member_roster(reports).select("member_id", "full_name", "member_group"),
            "roster",
        ),
        lambda: members.start_with(build_initial_members(get_prior_members(reports))),
    )
    members.apply(lambda stored: compute_member_changes(stored, roster))
    return members.read()
