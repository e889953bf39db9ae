"""Recommend new petitions to signers.

Signers are clustered by the words in the titles they signed. Campaigns are ranked by popularity within
each cluster, and each signer is recommended the top campaigns they have not signed. The cost scales
with the number of signatures: there are no pairwise comparisons between signers or between campaigns.
"""

from datetime import date

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.operators.joins import left_semi_join, join_on
from musterbook.operators.partitions import spread
from musterbook.operators.windows import row_number, slice_by_range, sliced_window
from musterbook.plans.engagements.petitions import (
    get_named_signatures,
    parse_signature_date,
)
from musterbook.plans.learning.convergence import fit_kmeans
from musterbook.plans.learning.cross_fitting import report_evaluation
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, stage

NUM_CLUSTERS = 12

# An extra cluster containing all signers. It provides the overall popularity baseline.
GLOBAL_CLUSTER_ID = NUM_CLUSTERS

# Size of the random projection. Each word's vector is derived from the bits of its hash.
FEATURE_DIMENSIONS = 32

# A name such as "Anonymous" may have signed nearly everything, so ranks are bucketed across tasks to limit skew.
RANKS_PER_BUCKET = 1_000

_SIGNATURE_KEY = ("signer", "campaign_name")


def split_signatures(signatures: DataFrame, cutoff: date) -> DataFrame:
    """Deduplicate by signer and campaign, setting ``is_history`` if any signature is dated before ``cutoff``."""
    deduplicated = signatures.groupBy(*_SIGNATURE_KEY).agg(
        F.bool_or(parse_signature_date() < cutoff).alias("is_history")
    )
    return deduplicated.dropna(subset="is_history")


def cluster_signers(history: DataFrame) -> DataFrame:
    """Return each signer's k-means cluster (``taste``) and campaign count (``signed``)."""
    title_words = F.regexp_extract_all(
        F.lower("campaign_name"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    words = history.select(
        "signer", F.posexplode_outer(title_words).alias("index", "word")
    )
    projection = (
        F.expr(f"sum(getbit(hash, {bit}) - 0.5D)") for bit in range(FEATURE_DIMENSIONS)
    )
    profiles = (
        words.withColumn("hash", F.xxhash64("word"))
        .groupBy("signer")
        .agg(
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("signed"),
            array_to_vector(F.array(*projection)).alias("words"),
        )
    )
    profiles = stage(
        Normalizer(inputCol="words", outputCol="features")
        .transform(profiles)
        .drop("words"),
        "tastes",
    )
    if profiles.isEmpty():
        return profiles.select("signer", "signed", F.lit(0).alias("taste"))
    model = fit_kmeans(profiles, NUM_CLUSTERS, tolerance=0.01, predictionCol="taste")
    return model.transform(profiles).drop("features")


def rank_campaigns(history: DataFrame, signer_clusters: DataFrame) -> DataFrame:
    """Rank all campaigns for each cluster by in-cluster popularity, then overall popularity, then name."""
    counts = F.array(
        *(
            F.count_if(F.col("taste") == cluster_id)
            for cluster_id in range(NUM_CLUSTERS)
        ),
        F.count("*"),
    )
    campaigns = (
        join_on(history, signer_clusters, ["signer"])
        .groupBy("campaign_name")
        .agg(counts.alias("signers"))
    )
    cluster_counts = campaigns.select(
        "*", F.posexplode("signers").alias("taste", "own_signers")
    )
    sort_key = F.struct(
        -F.col("own_signers"), -F.col("signers")[GLOBAL_CLUSTER_ID]
    ).alias("unpopularity")
    order_by = ["unpopularity", "campaign_name"]
    sliced = slice_by_range(
        cluster_counts.select("taste", sort_key, "campaign_name"), ["taste"], order_by
    )
    return sliced_window(sliced, ["taste"], order_by, rank=row_number()).select(
        "taste", "rank", "campaign_name"
    )


def recommend_new_campaigns(
    signer_clusters: DataFrame, ranking: DataFrame, signatures: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` campaigns per signer and cluster, excluding those in the signer's history.

    For a signer with n signed campaigns, only the first n + ``top_k`` ranks need to be read.
    ``signed_later`` is used only for evaluation and does not affect the selection.
    """
    first_rank = F.col("first_rank")
    last_rank = F.col("signed") + top_k
    buckets = signer_clusters.withColumn(
        "first_rank",
        F.explode(F.sequence(F.lit(1), last_rank, F.lit(RANKS_PER_BUCKET))),
    )
    ranks = F.sequence(
        first_rank, F.least(first_rank + RANKS_PER_BUCKET - 1, last_rank)
    )
    candidate_ranks = spread(buckets).select(
        "signer", "taste", F.explode(ranks).alias("rank")
    )
    candidates = join_on(
        join_on(candidate_ranks, ranking, ["taste", "rank"]),
        signatures,
        _SIGNATURE_KEY,
        "left",
    )
    position = F.row_number().over(
        Window.partitionBy("signer", "taste").orderBy("rank")
    )
    new_campaigns = candidates.filter(~F.col("is_history").eqNullSafe(True)).withColumn(
        "place", position
    )
    return new_campaigns.filter(F.col("place") <= top_k).select(
        "signer",
        "taste",
        "place",
        "campaign_name",
        F.col("is_history").isNotNull().alias("signed_later"),
    )


def compute_hit_rates(recommendations: DataFrame) -> DataFrame:
    """Compute hit rates for the cluster and baseline rankings over signers who later signed a new campaign."""
    is_baseline = F.col("taste") == GLOBAL_CLUSTER_ID
    is_hit = F.col("signed_later")
    signer_hits = recommendations.groupBy("signer").agg(
        F.bool_or(is_hit & ~is_baseline).alias("hit"),
        F.bool_or(F.when(is_baseline, is_hit)).alias("baseline_hit"),
    )
    return signer_hits.dropna().agg(
        F.count("*").alias("testable_signers"),
        F.avg(F.col("hit").cast("int")).alias("hit_rate"),
        F.avg(F.col("baseline_hit").cast("int")).alias("most_signed_hit_rate"),
    )


def recommend_campaigns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Recommend ``count`` petitions per signer from the first half of the year, and report hit rates on the second."""
    reports = Reports.open(spark, data_dir)
    signatures = stage(
        split_signatures(
            get_named_signatures(reports), date(reports.settings.year, 7, 1)
        ),
        "signed",
    )
    history = signatures.filter("is_history")
    signer_clusters = cluster_signers(history)
    test_signers = left_semi_join(
        signer_clusters, signatures.filter(~F.col("is_history")), ["signer"]
    )
    assignments = signer_clusters.unionByName(
        test_signers.withColumn("taste", F.lit(GLOBAL_CLUSTER_ID))
    )
    recommendations = stage(
        recommend_new_campaigns(
            assignments, rank_campaigns(history, signer_clusters), signatures, count
        ),
        "offers",
    )
    report_evaluation(
        compute_hit_rates(recommendations),
        resolve_output_folder(spark, output_dir, "recommend_campaigns"),
    )
    return recommendations.filter(F.col("taste") != GLOBAL_CLUSTER_ID).select(
        "signer", "place", "campaign_name"
    )
