"""Year-over-year roster changes: departures, new members and retention."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import skew_anti_join
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_name_parts
from musterbook.plans.roster.build import NEW_ID_PREFIX, member_names, member_roster
from musterbook.plans.roster.exports import get_prior_members
from musterbook.session import run_concurrently
from musterbook.sources.csv_tables import write_csv
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, stage

_NAME_COLUMNS = ("first_name", "last_name")


def departed(prior: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one row per prior-year record whose name is not in the roster. Ids are ignored.

    The name columns of both inputs are staged because the anti join reads them several times.
    """
    staging_tasks = (
        partial(stage, df.select(*_NAME_COLUMNS), "names") for df in (prior, roster)
    )
    departed_members = skew_anti_join(
        *run_concurrently(prior.sparkSession, *staging_tasks), _NAME_COLUMNS
    )
    return departed_members.select(
        F.concat_ws(" ", *_NAME_COLUMNS).alias("athlete_name")
    )


def newcomers(roster: DataFrame) -> DataFrame:
    """Return members whose id was generated because they had none in the prior-year roster."""
    return roster.filter(F.col("member_id").startswith(NEW_ID_PREFIX))


def count_group_transitions(prior: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the people who stayed, moved, left or joined, by prior and current group.

    People are keyed by full name, so namesakes count once.
    """
    prior_groups = prior.groupBy("full_name").agg(
        F.min_by("member_group", F.struct(*POSITION)).alias("prior_group"),
        F.lit(True).alias("was_member"),
    )
    current_groups = roster.groupBy("full_name").agg(
        F.min_by("member_group", "member_id").alias("current_group"),
        F.lit(True).alias("is_member"),
    )
    transition = (
        F.when(F.col("was_member").isNull(), "joined")
        .when(F.col("is_member").isNull(), "left")
        .when(F.col("prior_group").eqNullSafe(F.col("current_group")), "stayed")
        .otherwise("moved")
    )
    memberships = prior_groups.join(current_groups, "full_name", "full")
    return memberships.groupBy(
        transition.alias("movement"), "prior_group", "current_group"
    ).agg(F.count("*").alias("people"))


def roster_departed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List prior-year members who are missing from the roster, and write the list as CSV."""
    reports = Reports.open(spark, data_dir)
    departed_members = stage(
        departed(get_prior_members(reports), with_name_parts(member_names(reports))),
        "departed",
    )
    write_csv(
        departed_members,
        f"{resolve_output_folder(spark, output_dir, 'roster_departed')}/departed_csv",
    )
    return departed_members


def roster_newcomers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List members who have no prior-year id, and write the list as CSV."""
    new_members = stage(
        newcomers(member_roster(Reports.open(spark, data_dir))), "newcomers"
    )
    write_csv(
        new_members,
        f"{resolve_output_folder(spark, output_dir, 'roster_newcomers')}/newcomers_csv",
    )
    return new_members


def roster_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the people who stayed, changed group, left or joined."""
    reports = Reports.open(spark, data_dir)
    return count_group_transitions(get_prior_members(reports), member_roster(reports))
