"""Link mentions to roster members by cleaned name."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import salted_join, row_as_value
from musterbook.operators.lookups import KeyFilter
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import (
    NAME_COLUMNS,
    union_distinct_values,
    with_clean_name,
    with_name_parts,
)
from musterbook.plans.roster.build import member_names
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports
from musterbook.workspace import is_staged, stage

# Sentinel member ID for people who are not on the roster.
NON_MEMBER = "non-athlete"

PERSON_COLUMNS = ("member_id", *NAME_COLUMNS)

Plan = Callable[[Reports], DataFrame]


def is_member() -> Column:
    """Return a predicate matching rows whose ``member_id`` identifies a member."""
    return F.col("member_id") != NON_MEMBER


def link(mentions: DataFrame, roster: DataFrame) -> DataFrame:
    """Left join mentions to the roster and prepend the member ID and name columns.

    Matching is exact on the cleaned name. Members who share a name get one row each, and unmatched
    mentions are retained as non-members. Mentions that cannot match bypass the join.
    """
    candidates, non_candidates = _split_by_bloom_filter(mentions, roster)
    joined_df = salted_join(
        candidates,
        roster.select("full_name", "member_id"),
        ["full_name"],
        row_as_value(candidates),
    )
    combined_df = union_by_name(joined_df, non_candidates)
    detail_columns = [
        col_name for col_name in mentions.columns if col_name != "full_name"
    ]
    member_id = F.coalesce("member_id", F.lit(NON_MEMBER)).alias("member_id")
    return with_name_parts(combined_df).select(
        member_id, *NAME_COLUMNS, *detail_columns
    )


def link_members(mentions: DataFrame, roster: DataFrame, *attributes: str) -> DataFrame:
    """Inner join mentions to members, adding ``member_id`` and the given roster columns."""
    members = roster.filter(is_member()).select("full_name", "member_id", *attributes)
    candidates, _ = _split_by_bloom_filter(mentions, members)
    return salted_join(
        candidates, members, ["full_name"], row_as_value(mentions), "inner"
    )


def stage_mentions(mentions: DataFrame) -> DataFrame:
    """Stage mentions with zstd compression, since they are a job's largest staging table and mostly names."""
    return stage(mentions, "mentions", compression="zstd")


def with_roster(
    reports: Reports, mentions_of: Plan, roster_of: Plan = member_names
) -> list[DataFrame]:
    """Stage mentions and the roster concurrently from the same reports. Linking reads both several times."""
    return run_concurrently(
        reports.spark,
        lambda: stage_mentions(mentions_of(reports)),
        lambda: stage(roster_of(reports), "roster"),
    )


def link_source_mentions(reports: Reports, mentions_of: Plan) -> DataFrame:
    """Build engagements by linking mentions from one source, or a union of sources, to the roster."""
    return link(*with_roster(reports, mentions_of)).drop(*POSITION)


def link_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw spelling of a name to its matching member or members."""
    return link_source_mentions(
        Reports.open(spark, data_dir), _build_name_mapping
    ).select("raw_name", *PERSON_COLUMNS)


def _split_by_bloom_filter(
    mentions: DataFrame, roster: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split mentions into join candidates and definite non-matches.

    Most mentions are of non-members. Staged mentions are cheap to re-read, so they are split with a Bloom filter
    built from the roster names. Otherwise no Spark job is triggered, and only null names are excluded.
    """
    if is_staged(mentions):
        return KeyFilter.of(roster.select("full_name")).split(mentions, "full_name")
    return mentions.filter("full_name IS NOT NULL"), mentions.filter(
        "full_name IS NULL"
    )


def _build_name_mapping(reports: Reports) -> DataFrame:
    raw_names = union_distinct_values(
        "raw_name",
        reports["gatherings"].select("contact"),
        reports["edited_engagements"].select("full_name"),
    )
    return with_clean_name(raw_names, "raw_name", reports.rules)
