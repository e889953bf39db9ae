"""Build engagements from social account metrics, the only source joined on handle instead of name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import unquote
from musterbook.operators.columns import rename_columns
from musterbook.operators.joins import salted_join
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_clean_name, with_name_parts
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.linking import PERSON_COLUMNS
from musterbook.plans.roster.build import member_roster
from musterbook.settings import Settings
from musterbook.sources.reports import Reports
from musterbook.sources.schemas import SOCIAL_METRICS
from musterbook.workspace import stage


def get_social_column_name(col_name: str, settings: Settings) -> str:
    """Return the prefixed name used for a social export column when it is combined with other sources."""
    return "insta_" + col_name.replace("you", settings.organisation)


def get_athlete_accounts(reports: Reports) -> DataFrame:
    """Return the accounts whose only tag is ``Athlete``, with username corrections applied."""
    athletes = reports["social_accounts"].filter(
        unquote("relationship_tags") == "Athlete"
    )
    return reports.rules.correct(athletes, "username", "username")


def get_members_with_handles(roster: DataFrame, *columns: str) -> DataFrame:
    """Return the members with a non-empty handle, aliased as ``username``."""
    return roster.filter(F.col("handle") != "").select(
        F.col("handle").alias("username"), *columns
    )


def build_social_engagements(reports: Reports, roster: DataFrame) -> DataFrame:
    """Return one row per account row and member with that handle. Unmatched accounts have null person columns."""
    return _to_engagements(_join_account_holders(reports, roster, "left"), reports)


def build_member_social_engagements(
    reports: Reports, roster: DataFrame, *attributes: str
) -> DataFrame:
    """Return only the member rows of ``build_social_engagements``, with the given roster columns added."""
    return _to_engagements(
        _join_account_holders(reports, roster, "inner", *attributes),
        reports,
        *attributes
    )


def social_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link athletes' social account metrics to the members who own the accounts."""
    reports = Reports.open(spark, data_dir)
    return build_social_engagements(
        reports,
        stage(
            member_roster(reports).select("member_id", "full_name", "handle"), "roster"
        ),
    )


def _join_account_holders(
    reports: Reports, roster: DataFrame, how: str, *attributes: str
) -> DataFrame:
    """Join accounts to members on handle. Names come from the roster but are cleaned as for any other source."""
    holders = get_members_with_handles(roster, "member_id", "full_name", *attributes)
    cleaned_df = with_name_parts(with_clean_name(holders, "full_name", reports.rules))
    return salted_join(
        get_athlete_accounts(reports),
        cleaned_df,
        ["username"],
        F.struct(*POSITION),
        how,
    )


def _to_engagements(
    accounts: DataFrame, reports: Reports, *attributes: str
) -> DataFrame:
    column_mapping = {
        name: get_social_column_name(name, reports.settings)
        for name in ("username", *SOCIAL_METRICS)
    }
    return rename_columns(accounts, column_mapping, "the social export").select(
        *PERSON_COLUMNS,
        *column_mapping.values(),
        F.lit(labels.SOCIAL).alias("engagement_type"),
        *attributes
    )
