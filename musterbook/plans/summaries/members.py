"""Member-level aggregations of the final table. They also accept a final table read from storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.operators.joins import join_on
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.final import activity_and_roster
from musterbook.sources.reports import Reports
from musterbook.workspace import stage

# LIKE patterns matching the legacy and current type labels of each engagement kind.
ENGAGEMENT_KIND_PATTERNS = {
    "gathering": labels.GATHERING,
    "grant": "grant_%",
    "newsletter": "newsletters%",
    "petition": "petition%",
    "campaign": labels.CAMPAIGN,
    "press": labels.PRESS,
    "social": labels.SOCIAL,
}


def build_member_profiles(final_df: DataFrame) -> DataFrame:
    """Count each member's engagements by kind. Members with no engagements get zero counts."""
    engagement_type = F.col("engagement_type")
    engagement_count = F.count_if("is_engagement")
    counts_by_kind = {
        kind: F.count_if(engagement_type.like(pattern.replace("_", r"\_")))
        for kind, pattern in ENGAGEMENT_KIND_PATTERNS.items()
    }
    return final_df.groupBy("member_id", "member_group", "investment_level").agg(
        engagement_count.alias("engagements"),
        *(count.alias(f"n_{kind}") for kind, count in counts_by_kind.items()),
        (engagement_count - sum(counts_by_kind.values())).alias("n_other"),
        F.count_distinct(engagement_type).alias("type_count"),
        F.min("engagement_date").alias("first_date"),
        F.max("engagement_date").alias("last_date"),
    )


def get_most_engaged_members(
    profiles_df: DataFrame, roster_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most engaged members per group, with their share of the group's engagements.

    The rank limit is also applied before the shuffle, so no task receives an entire group.
    """
    active_df = profiles_df.filter(F.col("engagements") > 0)
    rank_window = Window.partitionBy("member_group").orderBy(
        F.desc("engagements"), F.desc("type_count"), "member_id"
    )
    top_members_df = active_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    group_totals_df = active_df.groupBy("member_group").agg(
        F.sum("engagements").alias("group_total")
    )
    enriched_df = join_on(top_members_df, group_totals_df, ["member_group"]).join(
        roster_df.select("member_id", "full_name"), "member_id"
    )
    share = F.col("engagements") / F.col("group_total")
    return enriched_df.select(
        "member_group",
        "place",
        "member_id",
        "full_name",
        "engagements",
        share.alias("group_share"),
    )


def compute_activity_gaps(
    final_df: DataFrame, year: int, max_gap_days: int = 30
) -> DataFrame:
    """Summarise each member's active days in the year. A gap over ``max_gap_days`` starts a new activity period.

    The set of days collected per member has at most 366 entries, regardless of their row count.
    """
    engagement_date = F.col("engagement_date")
    days_to_year_end = F.when(
        F.year(engagement_date) == year,
        F.datediff(F.lit(date(year, 12, 31)), engagement_date),
    )
    member_days_df = final_df.groupBy("member_id").agg(
        F.sort_array(F.collect_set(days_to_year_end)).alias("days_left")
    )
    active_day_count = F.size("days_left")
    gaps = F.transform(
        "days_left", lambda days, index: days - F.get("days_left", index - 1)
    )
    return member_days_df.withColumn("gaps", gaps).select(
        "member_id",
        active_day_count.cast("bigint").alias("active_days"),
        F.array_max("gaps").alias("longest_gap"),
        F.size(F.filter("gaps", lambda gap: gap.isNull() | (gap > max_gap_days)))
        .cast("bigint")
        .alias("spells"),
        F.get("days_left", 0).alias("days_quiet"),
    )


def member_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's engagements by kind."""
    activity_df, _ = activity_and_roster(Reports.open(spark, data_dir))
    return build_member_profiles(activity_df)


def top_members_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most engaged members of each group."""
    activity_df, roster_df = activity_and_roster(Reports.open(spark, data_dir))
    counts_df = build_member_profiles(activity_df).select(
        "member_id", "member_group", "engagements", "type_count"
    )
    return get_most_engaged_members(stage(counts_df, "profiles"), roster_df)


def member_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps between each member's dated engagements to identify inactive members."""
    reports = Reports.open(spark, data_dir)
    activity_df, _ = activity_and_roster(reports)
    return compute_activity_gaps(activity_df, reports.settings.year)
