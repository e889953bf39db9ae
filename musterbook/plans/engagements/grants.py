"""Build engagements from grant applications, the rapid-response list appended to them, and direct grants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import parse_free_date
from musterbook.functions.text import drop_notes, each_piece, is_none_of
from musterbook.operators.columns import union_by_name
from musterbook.operators.dedupe import keep_last
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_clean_name
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.linking import link_source_mentions
from musterbook.plans.roster.exports import NON_ATHLETE_BRANCHES
from musterbook.sources.reports import Reports


def grant_mentions(reports: Reports) -> DataFrame:
    """Return one mention per grantee for all three grant types. Only applications have a date."""
    responses = reports["form_responses"]
    applications = responses.filter(F.col("form_name") == "grant")
    direct_grants = responses.filter(F.col("form_name") == "direct_grant")
    grants = union_by_name(
        _application_grants(applications, reports.settings.year),
        _rapid_response_grants(applications),
        _to_grant_mentions(
            direct_grants, labels.DIRECT_GRANT, F.col("person_name"), F.col("detail")
        ),
        same_columns=True,
    )
    return with_clean_name(grants, "grantee", reports.rules).drop("grantee")


def grant_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the recipients of all three grant types to members."""
    return link_source_mentions(Reports.open(spark, data_dir), grant_mentions)


def _application_grants(applications: DataFrame, year: int) -> DataFrame:
    applicant = F.col("person_name")
    athletes = applications.filter(
        applicant.isNotNull() & is_none_of("member_type", *NON_ATHLETE_BRANCHES)
    )
    grant_date = parse_free_date("activity_date", year)
    return _to_grant_mentions(
        athletes, labels.EMPOWERMENT_GRANT, applicant, F.col("detail"), grant_date
    )


def _rapid_response_grants(applications: DataFrame) -> DataFrame:
    """Extract rapid-response grantees, which staff list in the timestamp cell of each form's last row."""
    last_rows = keep_last(
        applications.select(*POSITION, "submitted"), ["file_id"], ["row_no"]
    )
    entries = last_rows.select(*POSITION, each_piece("submitted", ",").alias("entry"))
    return _to_grant_mentions(entries, labels.RAPID_RESPONSE_GRANT, drop_notes("entry"))


def _to_grant_mentions(
    df: DataFrame,
    label: str,
    grantee: Column,
    purpose: Column | None = None,
    grant_date: Column | None = None,
) -> DataFrame:
    return df.select(
        *POSITION,
        grantee.alias("grantee"),
        F.lit(label).alias("engagement_type"),
        F.lit(purpose).cast("string").alias("engagement_desc"),
        F.lit(grant_date).cast("date").alias("engagement_date"),
    )
