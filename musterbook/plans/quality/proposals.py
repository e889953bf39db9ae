"""Suggested additions to the manually maintained rules, so that gaps need not be found by hand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import parse_year_month_day
from musterbook.functions.text import empty_to_null
from musterbook.operators.joins import join_on, left_anti_join
from musterbook.plans.cleaning.repairs import repair_engagements
from musterbook.plans.cleaning.social import figure
from musterbook.plans.engagements.social import (
    get_members_with_handles,
    get_athlete_accounts,
)
from musterbook.plans.roster.build import member_roster
from musterbook.sources.reports import Reports
from musterbook.workspace import stage


def find_unmatched_accounts(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return usernames that match no member's handle, with candidates matched on the letters of their name.

    ``member_name`` is set only if all candidates have the same full name, because rules are keyed on it.
    """
    account_stats = (
        accounts.filter(F.col("username") != "")
        .groupBy("username")
        .agg(
            F.count("*").alias("snapshots"),
            F.max(figure("followers")).alias("most_followers"),
        )
    )
    unmatched = left_anti_join(
        account_stats, get_members_with_handles(roster), ["username"]
    )
    candidates = roster.groupBy(
        _normalize_to_letters("full_name").alias("letters")
    ).agg(
        F.count("*").alias("candidates"),
        F.when(F.min("full_name") == F.max("full_name"), F.min("full_name")).alias(
            "member_name"
        ),
    )
    normalized = unmatched.withColumn("letters", _normalize_to_letters("username"))
    suggestions = join_on(
        normalized, candidates.dropna(subset="letters"), ["letters"], "left"
    )
    return suggestions.fillna({"candidates": 0}).drop("letters")


def suggest_date_corrections(reports: Reports) -> DataFrame:
    """Suggest corrections for edited dates that are still unparseable or outside the reporting year after repair.

    Legacy tools parsed ``7/16`` without a year (``0-07-16``) and ``6/12/25`` as year/month/day
    (``2006-12-25``). Both errors are reversible; other values get no suggestion.
    """
    year = reports.settings.year
    edited = reports["edited_engagements"].withColumn(
        "date_text", empty_to_null("engagement_date")
    )
    invalid_rows = repair_engagements(edited, reports).filter(
        ~F.year("engagement_date").eqNullSafe(year)
    )
    date_counts = (
        invalid_rows.dropna(subset="date_text")
        .groupBy("date_text")
        .agg(F.count("*").alias("row_count"))
    )
    date_text = F.col("date_text")
    corrections = (
        F.when(
            date_text.rlike(pattern), F.regexp_replace(date_text, pattern, f"{year}-$1")
        )
        for pattern in (r"^0+-(\d\d-\d\d)\z", rf"^20(\d\d-\d\d)-{year % 100:02d}\z")
    )
    return date_counts.withColumn(
        "proposed_date", parse_year_month_day(F.coalesce(*corrections))
    )


def unmatched_social_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List athletes' social accounts that match no member, suggesting a member based on the username."""
    reports = Reports.open(spark, data_dir)
    return find_unmatched_accounts(
        get_athlete_accounts(reports), stage(member_roster(reports), "roster")
    )


def date_repair_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid dates in the manually edited list that no rule repairs yet, with suggested corrections."""
    return suggest_date_corrections(Reports.open(spark, data_dir))


def _normalize_to_letters(column: str) -> Column:
    return empty_to_null(F.lower(F.regexp_replace(column, r"\P{L}+", "")))
