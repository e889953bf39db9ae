"""Cleaning of the prior- and current-year roster exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import parse_month_day_year
from musterbook.functions.text import strip
from musterbook.operators.joins import with_match_flag
from musterbook.operators.positions import POSITION, drop_last_rows, last_rows
from musterbook.plans.cleaning.names import (
    NAME_COLUMNS,
    with_clean_name,
    with_name_parts,
)
from musterbook.sources.reports import Reports
from musterbook.sources.rules import Rules

MEMBER_ATTRIBUTES = (
    "investment_level",
    "member_group",
    "member_status",
    "member_since",
    "mailing_zip",
    "mailing_state",
)

# Mapping from contact system ratings to investment levels, and the default for unrated members.
INVESTMENT_LEVELS = {"Higher": "low", "Further": "med", "Deeper": "high"}
DEFAULT_INVESTMENT_LEVEL = "low"

# Membership branches for non-athletes.
NON_ATHLETE_BRANCHES = ("Creative", "Science")

# Sentinel values for a missing group, and the first name that marks a placeholder row.
MISSING_GROUP_VALUES = ("NA", "<NA>", "")
PLACEHOLDER_FIRST_NAME = "Tk"


def get_prior_members(reports: Reports) -> DataFrame:
    """Return prior-year rows with cleaned, non-empty names. Duplicates are kept."""
    detail_columns = ("member_type", "member_group", "facebook", "instagram", "twitter")
    members = _get_named_rows(reports["roster_prior"], reports.rules)
    return members.select(*POSITION, "member_id", *NAME_COLUMNS, *detail_columns)


def get_current_members(reports: Reports) -> DataFrame:
    """Return current-year rows for named athletes, with typed attributes. Duplicates are kept.

    ``stated_level`` is the investment level from the export, with no default applied.
    """
    data_rows = drop_last_rows(
        reports["roster_current"], reports.settings.roster_trailer_rows
    )
    group = _trimmed_group()
    athletes = _get_named_rows(
        data_rows.filter(~group.isin(*MISSING_GROUP_VALUES, *NON_ATHLETE_BRANCHES)),
        reports.rules,
    )
    rating = F.col("investment_level")
    stated_level = _map_investment_level(rating)
    return athletes.filter(F.col("first_name") != PLACEHOLDER_FIRST_NAME).select(
        *POSITION,
        "exported_at",
        *NAME_COLUMNS,
        F.when(rating.isNull(), DEFAULT_INVESTMENT_LEVEL)
        .otherwise(stated_level)
        .alias("investment_level"),
        group.alias("member_group"),
        "member_status",
        parse_month_day_year("member_since", short_years=False).alias("member_since"),
        "mailing_zip",
        "mailing_state",
        stated_level.alias("stated_level"),
    )


def get_excluded_rows(reports: Reports) -> DataFrame:
    """Return the rows that ``get_current_members`` filters out, each with the first ``reason`` that applies."""
    raw_roster = reports["roster_current"]
    trailers = last_rows(
        raw_roster.select(*POSITION), reports.settings.roster_trailer_rows
    )
    flagged = with_name_parts(
        _with_full_name(
            with_match_flag(raw_roster, trailers, POSITION, "is_trailer"), reports.rules
        )
    )
    group = _trimmed_group()
    reason = (
        F.when(F.col("is_trailer"), "trailer")
        .when(F.col("full_name") == "", "no_name")
        .when(F.col("first_name") == PLACEHOLDER_FIRST_NAME, "placeholder")
        .when(group.isNull() | group.isin(*MISSING_GROUP_VALUES), "no_group")
        .when(group.isin(*NON_ATHLETE_BRANCHES), "not_an_athlete")
    )
    return flagged.select(*POSITION, "full_name", reason.alias("reason")).dropna(
        subset="reason"
    )


def roster_prior_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the prior-year roster, the source of member ids and social profiles."""
    return get_prior_members(Reports.open(spark, data_dir))


def roster_current_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the current-year roster exports, removing trailers, placeholders and non-athletes."""
    return get_current_members(Reports.open(spark, data_dir)).drop("stated_level")


def roster_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why rows were dropped from the current-year roster exports, so chapters can trace missing members."""
    return get_excluded_rows(Reports.open(spark, data_dir))


def _with_full_name(df: DataFrame, rules: Rules) -> DataFrame:
    with_raw_name = df.selectExpr(
        "*", "concat_ws(' ', first_name, last_name) AS full_name"
    )
    return with_clean_name(with_raw_name, "full_name", rules)


def _get_named_rows(df: DataFrame, rules: Rules) -> DataFrame:
    return with_name_parts(_with_full_name(df, rules).filter(F.col("full_name") != ""))


def _trimmed_group() -> Column:
    return strip("member_group", " \t\r\n")


def _map_investment_level(rating: Column) -> Column:
    return F.coalesce(
        *(F.when(rating == label, level) for label, level in INVESTMENT_LEVELS.items())
    )
