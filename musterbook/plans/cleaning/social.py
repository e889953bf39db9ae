"""Normalize roster handles and parse the metrics in the social media export."""

from pyspark.sql import Column, DataFrame, SparkSession

from musterbook.functions.handles import plain_handle
from musterbook.functions.numbers import to_fraction, to_number
from musterbook.operators.positions import POSITION
from musterbook.sources.reports import Reports, read_table
from musterbook.sources.schemas import SOCIAL_METRICS

# Metrics that the export formats as percentages.
PERCENT_COLUMNS = (
    "avg_eng_rate_of_all_posts",
    "avg_eng_rate_ft_you",
    "avg_effectiveness",
    "avg_effectiveness_ft_you",
)


def figure(name: str) -> Column:
    """Parse a metric column as a number, converting percentages to fractions."""
    parse = to_fraction if name in PERCENT_COLUMNS else to_number
    return parse(name).alias(name)


def with_handle(members_df: DataFrame, reports: Reports) -> DataFrame:
    """Derive ``handle`` from the raw ``instagram`` profile and apply manual corrections."""
    normalized_df = members_df.withColumn(
        "handle", plain_handle("instagram", reports.settings.profile_host)
    )
    return reports.rules.correct(normalized_df, "handle", "handle")


def normalize_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized handle for each row of last year's roster."""
    reports = Reports.open(spark, data_dir)
    return with_handle(reports["roster_prior"], reports).select(*POSITION, "handle")


def social_metrics_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the social export's metrics as numbers. Invalid values become null without affecting other values."""
    accounts_df = read_table(spark, data_dir, "social_accounts")
    return accounts_df.select(*POSITION, "username", *map(figure, SOCIAL_METRICS))
