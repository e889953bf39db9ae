"""Build and analyze the graph of members connected by shared activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.combinations import explode_tile_pairs, build_pair_tiles
from musterbook.operators.graphs import page_rank
from musterbook.operators.positions import POSITION
from musterbook.plans.engagements.linking import link_members, with_roster
from musterbook.plans.engagements.newsletters import newsletter_mentions
from musterbook.sources.reports import Reports
from musterbook.workspace import stage

_ACTIVITY_KEY = (*POSITION, "engagement_date")


def stage_member_attendance(reports: Reports) -> DataFrame:
    """Stage the distinct members in each row of the activity tracker."""
    linked = link_members(*with_roster(reports, newsletter_mentions))
    return stage(linked.select(*_ACTIVITY_KEY, "member_id").distinct(), "attendance")


def count_shared_activities(attendance: DataFrame) -> DataFrame:
    """Return each pair of members that share a tracker row, with their shared row count and latest date.

    To minimize intermediate pairs, activities with the same participants are aggregated before
    exploding. Large participant lists are split into tiles to distribute the work across tasks.
    """
    tiles = (
        build_pair_tiles(attendance, _ACTIVITY_KEY, "member_id")
        .groupBy("some", "others")
        .agg(
            F.count("*").alias("shared_rows"),
            F.max("engagement_date").alias("last_date"),
        )
    )
    return (
        explode_tile_pairs(tiles, "member_a", "member_b")
        .groupBy("member_a", "member_b")
        .agg(
            F.sum("shared_rows").alias("shared_rows"),
            F.max("last_date").alias("last_date"),
        )
    )


def co_engagement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of members who participate in the same tracked activities."""
    return count_shared_activities(
        stage_member_attendance(Reports.open(spark, data_dir))
    )


def member_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members by PageRank centrality in the shared activity graph."""
    attendance = stage_member_attendance(Reports.open(spark, data_dir))
    scores = page_rank(attendance.select(F.struct(*POSITION), "member_id")).toDF(
        "member_id", "score"
    )
    endpoints = count_shared_activities(attendance).select(
        F.explode(F.array("member_a", "member_b")).alias("member_id")
    )
    return (
        endpoints.groupBy("member_id")
        .agg(F.count("*").alias("partners"))
        .join(scores, "member_id")
    )
