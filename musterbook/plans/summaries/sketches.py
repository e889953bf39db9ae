"""Approximate aggregations using fixed-size, mergeable sketches built per partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.text import unquote
from musterbook.operators.columns import union_by_name
from musterbook.operators.partitions import spread
from musterbook.plans.cleaning.social import figure
from musterbook.plans.engagements.petitions import get_named_signatures
from musterbook.sources.reports import Reports, read_table
from musterbook.workspace import resolve_output_folder, stage_with_metrics, write_table

# Log2 of the sketch sizes. The standard errors are 0.8% for counts and 0.006 for overlaps.
SIGNER_SKETCH_BITS = 14
AUDIENCE_SKETCH_BITS = 13

# A campaign is large if it has at least 1/N of all signatures, so there are at most N large campaigns.
MAX_LARGE_CAMPAIGNS = 200

QUANTILE_METRICS = ("followers", "avg_eng_rate_of_all_posts", "total_emv")
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def signer_sketches(signatures_df: DataFrame) -> DataFrame:
    """Count signatures and build a HyperLogLog sketch of the signers per campaign and export month."""
    month = F.trunc(F.col("exported_at").cast("date"), "month").alias("month_start")
    return signatures_df.groupBy("campaign_name", month).agg(
        F.count("*").alias("signatures"),
        F.hll_sketch_agg("signer", SIGNER_SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_signers(sketches_df: DataFrame) -> DataFrame:
    """Roll up sketches into signature counts and distinct signer estimates by campaign, month, both and overall."""
    aggregations = (
        F.zeroifnull(F.sum("signatures")).alias("signatures"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("signers"),
    )
    grouping_sets = [
        ["campaign_name", "month_start"],
        ["campaign_name"],
        ["month_start"],
    ]
    # Compute the grand total separately, because a cube would omit it for empty input.
    return union_by_name(
        sketches_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(*aggregations),
        sketches_df.agg(*aggregations),
    )


def estimate_audience_overlaps(signatures_df: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of signers for each pair of large campaigns, using one theta sketch each.

    Only large campaigns are numbered and paired, which bounds the self-join to ``MAX_LARGE_CAMPAIGNS`` sketches.
    """
    sketches_df = signatures_df.groupBy("campaign_name").agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("signer", AUDIENCE_SKETCH_BITS).alias("sketch"),
    )
    campaigns_df, totals = stage_with_metrics(
        sketches_df, "audiences", rows=F.sum("rows")
    )
    large_campaigns_df = campaigns_df.filter(
        F.col("rows") * MAX_LARGE_CAMPAIGNS >= totals["rows"]
    )
    numbered_df = large_campaigns_df.withColumn(
        "place", F.row_number().over(Window.orderBy("campaign_name"))
    )
    exploded_df = spread(numbered_df).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("place") - 1))
    )
    pairs_df = numbered_df.toDF("campaign_a", "rows_a", "sketch_a", "place").join(
        exploded_df.toDF("campaign_b", "rows_b", "sketch_b", "place"), "place"
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", AUDIENCE_SKETCH_BITS + 2)
    )
    jaccard = F.least(intersection_size / union_size, F.lit(1.0))
    return pairs_df.select(
        "campaign_a", "campaign_b", "rows_a", "rows_b", jaccard.alias("overlap")
    )


def estimate_social_quantiles(accounts_df: DataFrame) -> DataFrame:
    """Estimate percentiles of the main social metrics for each relationship tag."""
    tag = F.coalesce(unquote("relationship_tags"), F.lit("")).alias("tag")
    metrics_df = accounts_df.select(tag, *map(figure, QUANTILE_METRICS))
    unpivoted_df = metrics_df.unpivot("tag", list(QUANTILE_METRICS), "metric", "value")
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    summaries_df = unpivoted_df.groupBy("tag", "metric").agg(
        F.count("value").alias("value_count"),
        F.map_from_arrays(F.lit(list(PERCENTILES)), estimates).alias("by_pct"),
    )
    percentiles_df = summaries_df.select(
        "*", F.explode("by_pct").alias("pct", "estimate")
    )
    return percentiles_df.select("tag", "metric", "pct", "value_count", "estimate")


def approx_distinct_signers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a signer sketch per campaign and month, and estimate distinct signers at every aggregation level."""
    output_folder = resolve_output_folder(spark, output_dir, "approx_distinct_signers")
    sketches_df = signer_sketches(get_named_signatures(Reports.open(spark, data_dir)))
    return estimate_distinct_signers(
        write_table(sketches_df, f"{output_folder}/signer_sketches")
    )


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap between large campaigns."""
    return estimate_audience_overlaps(
        get_named_signatures(Reports.open(spark, data_dir))
    )


def approx_social_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of followers, engagement rate and media value for each kind of social account."""
    return estimate_social_quantiles(read_table(spark, data_dir, "social_accounts"))
