"""Member activity aggregated by month and by state of residence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.text import empty_to_null
from musterbook.operators.joins import join_on
from musterbook.plans.engagements.combined import (
    is_from_source,
    stage_mentions_and_roster,
)
from musterbook.plans.engagements.linking import link_members
from musterbook.plans.roster.build import member_roster
from musterbook.sources.reports import Reports

DATED_SOURCES = ("grant", "newsletter", "petition", "press")
UNKNOWN_STATE = "unknown"


def compute_monthly_trend(
    mentions_df: DataFrame, roster_df: DataFrame, year: int
) -> DataFrame:
    """Count engagements, active members and first-time members per type and month, zero-filling empty months."""
    in_year_df = mentions_df.filter(F.year("engagement_date") == year).withColumn(
        "month", F.month("engagement_date")
    )
    person_counts_df = in_year_df.groupBy("engagement_type", "full_name").agg(
        F.array(*(F.count_if(F.col("month") == month) for month in range(1, 13))).alias(
            "by_month"
        ),
        F.min("month").alias("first_month"),
    )
    member_months_df = link_members(person_counts_df, roster_df).select(
        "engagement_type",
        "first_month",
        F.posexplode("by_month").alias("index", "rows"),
    )
    month = F.col("index") + 1
    monthly_df = member_months_df.groupBy("engagement_type", "index").agg(
        F.make_date(F.lit(year), month, F.lit(1)).alias("month_start"),
        F.sum("rows").alias("engagements"),
        F.count_if(F.col("rows") > 0).alias("active_members"),
        F.count_if(F.col("first_month") == month).alias("new_members"),
    )
    running_total = F.sum("engagements").over(
        Window.partitionBy("engagement_type").orderBy("index")
    )
    return monthly_df.withColumn("running_total", running_total).drop("index")


def compute_reach_by_state(mentions_df: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Count contacted members and signers per campaign and state, with their share of the state's members."""
    state_code = F.coalesce(
        empty_to_null(F.upper(F.trim("mailing_state"))), F.lit(UNKNOWN_STATE)
    )
    member_states_df = roster_df.withColumn("state_code", state_code)
    campaign_mentions_df = mentions_df.dropna(subset="engagement_desc")
    participants_df = campaign_mentions_df.groupBy(
        F.col("engagement_desc").alias("campaign"), "full_name"
    ).agg(
        F.bool_or(is_from_source("campaign")).alias("contacted"),
        F.bool_or(is_from_source("petition")).alias("signed"),
    )
    reach_df = (
        link_members(participants_df, member_states_df, "state_code")
        .groupBy("campaign", "state_code")
        .agg(
            F.count_if("contacted").alias("contacted"),
            F.count_if("signed").alias("signed"),
            F.count("*").alias("participants"),
        )
    )
    with_state_totals_df = join_on(
        reach_df, member_states_df.groupBy("state_code").count(), ["state_code"], "left"
    )
    return with_state_totals_df.withColumn(
        "reach", F.col("participants") / F.col("count")
    ).drop("count")


def monthly_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate member engagements in the reporting year by month and type."""
    reports = Reports.open(spark, data_dir)
    return compute_monthly_trend(
        *stage_mentions_and_roster(reports, *DATED_SOURCES), reports.settings.year
    )


def campaign_reach_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each state's members that each campaign reached through outreach or petitions."""
    reports = Reports.open(spark, data_dir)
    return compute_reach_by_state(
        *stage_mentions_and_roster(
            reports, "campaign", "petition", roster_of=member_roster
        )
    )
