"""Predict athlete churn from the prior year's roster."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.text import is_blank
from musterbook.operators.joins import with_match_flag, join_on
from musterbook.operators.positions import POSITION
from musterbook.operators.windows import running_sum, slice_by_range, sliced_window
from musterbook.plans.learning.cross_fitting import (
    predict_out_of_fold,
    assign_fold,
    report_evaluation,
)
from musterbook.plans.roster.build import member_names
from musterbook.plans.roster.exports import get_prior_members
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder

SOCIAL_PROFILE_COLUMNS = ("facebook", "instagram", "twitter")

# Pseudo-count used to smooth each group's churn rate towards the overall rate.
SMOOTHING_WEIGHT = 20


def predict_churn_risk(prior_members: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each prior-year athlete's churn label and the risk predicted from their group and social profiles.

    Odds from a logistic regression on profile features are multiplied by the group's odds ratio. The ratios are
    joined from a lookup table, which supports any number of distinct groups. Both are estimated out of fold.
    """
    athletes = (
        prior_members.filter(F.col("member_type") == "Athlete")
        .groupBy("full_name")
        .agg(
            F.min_by("member_group", F.struct(*POSITION)).alias("member_group"),
            *(
                F.bool_or(~is_blank(profile)).alias(profile)
                for profile in SOCIAL_PROFILE_COLUMNS
            ),
            (F.count_if(F.col("instagram").startswith("@")) > 0).alias("only_at_name"),
        )
    )
    labelled_df = with_match_flag(athletes, roster, ["full_name"], "stayed").withColumn(
        "departed", ~F.col("stayed")
    )
    scored_df = predict_out_of_fold(
        labelled_df,
        "full_name",
        F.col("departed"),
        [*map(F.col, (*SOCIAL_PROFILE_COLUMNS, "only_at_name"))],
    )
    scored_df = scored_df.withColumn("fold", assign_fold("full_name"))
    joined_df = join_on(
        scored_df, _compute_group_odds_ratios(scored_df), ["member_group", "fold"]
    )
    retention_score = F.col("chances")[0]
    churn_score = F.col("chances")[1] * F.col("odds_ratio")
    return joined_df.select(
        "full_name",
        "departed",
        (churn_score / (churn_score + retention_score)).alias("risk"),
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a churned athlete outscores a retained one, ties counting half."""
    histogram = predictions.groupBy("risk").agg(
        F.count_if("departed").cast("double").alias("left"),
        F.count_if(~F.col("departed")).alias("stayed"),
    )
    sliced = slice_by_range(histogram, [], ["risk"])
    histogram = sliced_window(sliced, [], ["risk"], so_far=running_sum(F.col("stayed")))
    negatives_below = F.col("so_far") - F.col("stayed") / 2
    athlete_count = F.col("left") + F.col("stayed")
    return histogram.withColumn("wins", F.col("left") * negatives_below).agg(
        F.try_divide(F.sum("wins"), F.sum("left") * F.sum("stayed")).alias(
            "area_under_curve"
        ),
        (F.sum(F.col("risk") * athlete_count) / F.sum(athlete_count)).alias(
            "mean_risk"
        ),
        (F.sum("left") / F.sum(athlete_count)).alias("share_departed"),
    )


def predict_member_departure(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each prior-year athlete's churn risk, and report the held-out ROC AUC."""
    reports = Reports.open(spark, data_dir)
    predictions = predict_churn_risk(get_prior_members(reports), member_names(reports))
    report_evaluation(
        compute_roc_auc(predictions),
        resolve_output_folder(spark, output_dir, "predict_member_departure"),
    )
    return predictions


def _compute_group_odds_ratios(athletes: DataFrame) -> DataFrame:
    """Compute the ratio of group churn odds to overall churn odds per group and fold, using only the other folds."""

    def count_out_of_fold(*group_cols: str) -> DataFrame:
        fold_counts = athletes.groupBy(*group_cols, "fold").agg(
            F.count_if("departed").alias("left"), F.count("*").alias("people")
        )
        count_exprs = {
            name: F.sum(name).over(Window.partitionBy(*group_cols)) - F.col(name)
            for name in ("left", "people")
        }
        return fold_counts.withColumns(count_exprs)

    base_rates_df = count_out_of_fold().select(
        "fold", ((F.col("left") + 1) / (F.col("people") + 2)).alias("usual")
    )
    base_rate = F.col("usual")
    smoothed_rate = (F.col("left") + SMOOTHING_WEIGHT * base_rate) / (
        F.col("people") + SMOOTHING_WEIGHT
    )
    odds_ratio = smoothed_rate / (1 - smoothed_rate) / (base_rate / (1 - base_rate))
    group_stats = count_out_of_fold("member_group").join(
        F.broadcast(base_rates_df), "fold"
    )
    return group_stats.select("member_group", "fold", odds_ratio.alias("odds_ratio"))
