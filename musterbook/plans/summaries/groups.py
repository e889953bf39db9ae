"""Comparisons between member groups and investment levels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.operators.combinations import report_grid
from musterbook.operators.dedupe import keep_last
from musterbook.operators.joins import join_on
from musterbook.operators.positions import EXPORT_ORDER
from musterbook.plans.cleaning.social import figure
from musterbook.plans.engagements.final import activity_and_roster
from musterbook.plans.engagements.social import (
    get_members_with_handles,
    get_athlete_accounts,
)
from musterbook.plans.roster.build import member_roster
from musterbook.plans.summaries.members import build_member_profiles
from musterbook.sources.reports import Reports
from musterbook.workspace import stage

_ROLLUP_KEY = ("breakdown", "member_group", "investment_level")


def build_participation_rollup(profiles: DataFrame) -> DataFrame:
    """Aggregate participation and engagements per member by group and level, with all subtotals.

    Exact medians are computed from a histogram of engagement counts. With n engagements there are at most
    sqrt(2n) distinct counts, so even the histogram over all members is small.
    """
    group = "member_group"
    level = "investment_level"
    count = "engagements"
    breakdown = F.get(
        F.lit(["group_level", "group", "level", "all"]),
        2 * F.grouping(group) + F.grouping(level),
    )
    histograms = profiles.groupingSets(
        [[group, level, count], [group, count], [level, count], [count]],
        group,
        level,
        count,
    ).agg(breakdown.alias("breakdown"), F.count("*").alias("people"))
    window = Window.partitionBy(*_ROLLUP_KEY)
    cumulative_counts = histograms.withColumns(
        {
            "up_to_here": F.sum("people").over(window.orderBy(count)),
            "half": F.sum("people").over(window) / 2,
        }
    )

    def min_count_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col(count)))

    lower_median = min_count_where(F.col("up_to_here") >= F.col("half"))
    upper_median = min_count_where(F.col("up_to_here") > F.col("half"))
    member_count = F.sum("people")
    total_engagements = F.sum(F.col("people") * F.col(count))
    active_count = F.sum(F.when(F.col(count) > 0, F.col("people")).otherwise(0))
    return cumulative_counts.groupBy(*_ROLLUP_KEY).agg(
        member_count.alias("members"),
        active_count.alias("active_members"),
        total_engagements.alias("engagements"),
        (active_count / member_count).alias("participation"),
        (total_engagements / member_count).alias("mean_engagements"),
        ((lower_median + upper_median) / 2).alias("median_engagements"),
    )


def compute_relative_rates(activity: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute engagements per member for each group and type, relative to the roster-wide rate."""
    group_keys = ["member_group", "engagement_type"]
    engagements = activity.filter(
        F.col("is_engagement") & F.col("engagement_type").isNotNull()
    )
    counts = stage(
        engagements.groupBy(*group_keys).agg(F.count("*").alias("engagements")),
        "counts",
    )
    roster_size = roster.agg(F.count("*")).scalar()
    grid = report_grid(
        roster.groupBy("member_group").agg(F.count("*").alias("members")),
        counts.groupBy("engagement_type").agg(F.sum("engagements").alias("overall")),
    )
    rate_per_member = F.col("engagements") / F.col("members")
    zero_filled = join_on(grid, counts, group_keys, "left").fillna({"engagements": 0})
    return zero_filled.select(
        *group_keys,
        "members",
        "engagements",
        rate_per_member.alias("per_member"),
        (rate_per_member / (F.col("overall") / roster_size) - 1).alias("relative_diff"),
    )


def compute_social_reach(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate social metrics by group, using the latest snapshot of each member's account."""
    metric_columns = (
        "followers",
        "number_of_posts_ft_you",
        "total_emv",
        "avg_eng_rate_of_all_posts",
    )
    latest_snapshots = keep_last(
        accounts.select("username", *EXPORT_ORDER, *metric_columns),
        ["username"],
        EXPORT_ORDER,
    )
    member_accounts = join_on(
        get_members_with_handles(roster, "member_group"),
        latest_snapshots.select("username", *map(figure, metric_columns)),
        ["username"],
    )
    rate = F.col("avg_eng_rate_of_all_posts")
    weight = F.when(rate.isNotNull() & (F.col("followers") > 0), F.col("followers"))
    return member_accounts.groupBy("member_group").agg(
        F.count("*").alias("members"),
        F.sum("followers").alias("followers"),
        F.sum("number_of_posts_ft_you").alias("posts"),
        F.sum("total_emv").alias("total_emv"),
        (F.sum(rate * weight) / F.sum(weight)).alias("weighted_eng_rate"),
    )


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report participation and engagements per member by group and investment level, with subtotals."""
    activity, _ = activity_and_roster(Reports.open(spark, data_dir))
    return build_participation_rollup(build_member_profiles(activity))


def relative_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's engagement rate with the roster-wide rate, by engagement type."""
    return compute_relative_rates(*activity_and_roster(Reports.open(spark, data_dir)))


def social_reach_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the followers, posts and media value of members' social accounts by group."""
    reports = Reports.open(spark, data_dir)
    return compute_social_reach(get_athlete_accounts(reports), member_roster(reports))
