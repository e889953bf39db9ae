"""The roster that all reports link to: one row per member id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.errors import DataCheckError
from musterbook.functions.text import is_blank
from musterbook.operators.columns import union_by_name
from musterbook.operators.dedupe import keep_first
from musterbook.operators.joins import skew_left_join
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import NAME_COLUMNS, with_name_parts
from musterbook.plans.cleaning.social import with_handle
from musterbook.plans.roster.exports import (
    MEMBER_ATTRIBUTES,
    get_current_members,
    get_prior_members,
)
from musterbook.sources.csv_tables import write_csv
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, write_table

# Prefix that distinguishes generated ids from contact system ids.
NEW_ID_PREFIX = "x_"


def build_roster(reports: Reports) -> DataFrame:
    """Build the roster from current members, with their prior-year ids and handles, and manual additions."""
    members = with_handle(
        _assign_member_ids(reports, MEMBER_ATTRIBUTES, ["instagram"]), reports
    )
    members = members.withColumn(
        "override", F.when(F.col("rule_id").isNull(), F.col("full_name"))
    )
    members = reports.rules.correct(
        members, "handle_override", "override", otherwise=F.col("handle")
    )
    return with_name_parts(members).selectExpr(
        "member_id", *NAME_COLUMNS, *MEMBER_ATTRIBUTES, "override AS handle"
    )


def member_roster(reports: Reports) -> DataFrame:
    """Read the stored roster if one is configured; otherwise build it from the reports."""
    roster_path = reports.settings.roster_table
    return (
        reports.spark.read.parquet(roster_path)
        if roster_path
        else build_roster(reports)
    )


def member_names(reports: Reports) -> DataFrame:
    """Return only ``member_id`` and ``full_name``, which is cheaper than the full roster and enough for linking."""
    members = (
        member_roster(reports)
        if reports.settings.roster_table
        else _assign_member_ids(reports)
    )
    return members.select("member_id", "full_name")


def generate_member_id(full_name: Column) -> Column:
    """Hash the name into a deterministic id that is stable across reruns and repeated exports."""
    return F.concat(F.lit(NEW_ID_PREFIX), F.substring(F.sha2(full_name, 256), 1, 16))


def check_member_ids(roster: DataFrame) -> None:
    """Raise ``DataCheckError`` if any member id is blank or duplicated."""
    id_counts = roster.groupBy("member_id").count()
    invalid_rows = id_counts.filter(is_blank("member_id") | (F.col("count") > 1)).take(
        5
    )
    if invalid_rows:
        raise DataCheckError(
            f"member ids are blank or repeated, such as {[row.member_id for row in invalid_rows]}"
        )


def roster_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate the roster, and write it as a table for downstream jobs and as CSV."""
    folder = resolve_output_folder(spark, output_dir, "roster_build")
    roster = write_table(
        build_roster(Reports.open(spark, data_dir)), f"{folder}/roster"
    )
    check_member_ids(roster)
    write_csv(roster, f"{folder}/roster_csv")
    return roster


def roster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members. Namesakes with different ids count separately."""
    return member_names(Reports.open(spark, data_dir)).agg(
        F.count("*").alias("member_count")
    )


def _assign_member_ids(
    reports: Reports,
    current_columns: Sequence[str] = (),
    prior_columns: Sequence[str] = (),
) -> DataFrame:
    """Assign ids to current members, keeping the requested columns from each year.

    A name with several prior-year ids keeps them all, as separate members. Duplicate ids resolve to the first
    exported row; manual additions, the only rows with a ``rule_id``, sort last. Both years are deduplicated
    before the join to avoid fan-out when a name is repeated in both.
    """
    member_id = F.col("member_id")
    resolved_id = F.when(
        is_blank(member_id), generate_member_id(F.col("full_name"))
    ).otherwise(member_id)
    current = get_current_members(reports).select(
        "full_name", *POSITION, *current_columns
    )
    prior = get_prior_members(reports).select(
        "full_name", resolved_id.alias("member_id"), *POSITION, *prior_columns
    )
    current_deduped = keep_first(current, ["full_name"], POSITION)
    prior_ids = keep_first(prior, ["full_name", "member_id"], POSITION).drop(*POSITION)
    manual_additions = reports.rules.of_kind("extra_member").selectExpr(
        "rule_id", "original AS full_name", "member_traits.*"
    )
    candidates = union_by_name(
        skew_left_join(current_deduped, prior_ids, ["full_name"]), manual_additions
    ).select(
        resolved_id.alias("member_id"),
        "full_name",
        "rule_id",
        *POSITION,
        *current_columns,
        *prior_columns,
    )
    return keep_first(candidates, ["member_id"], ["rule_id", *POSITION])
