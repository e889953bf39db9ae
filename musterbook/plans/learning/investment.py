"""Predict investment levels from activity, so unrated members do not have to default to low."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import join_on
from musterbook.operators.positions import POSITION
from musterbook.plans.engagements.combined import (
    counts_by_source,
    stage_mentions_and_roster,
)
from musterbook.plans.engagements.labels import ENGAGEMENT_TYPES_BY_SOURCE
from musterbook.plans.learning.cross_fitting import (
    predict_out_of_fold,
    report_evaluation,
)
from musterbook.plans.roster.build import member_roster
from musterbook.plans.roster.exports import INVESTMENT_LEVELS, get_current_members
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder

LEVELS = list(INVESTMENT_LEVELS.values())


def estimate_levels(
    mentions: DataFrame, roster: DataFrame, current_members: DataFrame, year: int
) -> DataFrame:
    """Predict each member's most likely level from their per-source engagement counts and membership tenure."""
    stated_levels = (
        current_members.dropna(subset="stated_level")
        .groupBy("full_name")
        .agg(F.min_by("stated_level", F.struct(*POSITION)).alias("stated_level"))
    )
    members = join_on(
        roster.select("member_id", "full_name", "member_since"),
        stated_levels,
        ["full_name"],
        "left",
    )
    members = join_on(
        members, counts_by_source(mentions), ["full_name"], "left"
    ).fillna(0)
    tenure_years = F.greatest(F.lit(year) - F.year("member_since"), F.lit(0))
    features = [
        *map(F.log1p, ("engagements", *ENGAGEMENT_TYPES_BY_SOURCE)),
        F.log1p(tenure_years),
        F.col("member_since").isNull(),
    ]
    label = F.array_position(F.lit(LEVELS), F.col("stated_level")) - 1
    confidence = F.array_max("chances")
    predicted_level = F.element_at(
        F.lit(LEVELS), F.array_position("chances", confidence).cast("int")
    )
    return predict_out_of_fold(
        members, "full_name", label, features, classes=len(LEVELS)
    ).select(
        "member_id",
        "stated_level",
        predicted_level.alias("predicted_level"),
        confidence.alias("confidence"),
    )


def compute_level_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy against the stated levels, along with the majority-class baseline."""
    level_counts = (
        predictions.dropna(subset="stated_level")
        .groupBy("stated_level")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("stated_level") == F.col("predicted_level")).alias(
                "right"
            ),
        )
    )
    return level_counts.agg(
        F.sum("members").alias("rated_members"),
        (F.sum("right") / F.sum("members")).alias("accuracy"),
        (F.max("members") / F.sum("members")).alias("commonest_level_accuracy"),
    )


def predict_investment_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each member's investment level from their activity, and report the held-out accuracy."""
    reports = Reports.open(spark, data_dir)
    mentions, roster = stage_mentions_and_roster(reports, roster_of=member_roster)
    predictions = estimate_levels(
        mentions, roster, get_current_members(reports), reports.settings.year
    )
    report_evaluation(
        compute_level_accuracy(predictions),
        resolve_output_folder(spark, output_dir, "predict_investment_level"),
    )
    return predictions
