"""Segment members by their engagement patterns."""

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.errors import ConvergenceError
from musterbook.plans.engagements.combined import (
    counts_by_source,
    stage_mentions_and_roster,
)
from musterbook.plans.engagements.labels import ENGAGEMENT_TYPES_BY_SOURCE
from musterbook.plans.engagements.linking import link_members
from musterbook.plans.learning.convergence import fit_kmeans
from musterbook.sources.reports import Reports
from musterbook.workspace import (
    resolve_output_folder,
    stage,
    stage_with_metrics,
    write_table,
)

SHARE_COLUMNS = tuple(f"{source}_share" for source in ENGAGEMENT_TYPES_BY_SOURCE)

# Poor initialization can leave a cluster empty, so k-means is tried with up to this many seeds.
MAX_INIT_ATTEMPTS = 10


def compute_engagement_shares(mentions: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each active member's engagement count and the share from each source."""
    shares = (
        (F.col(source) / F.col("engagements")).alias(name)
        for source, name in zip(ENGAGEMENT_TYPES_BY_SOURCE, SHARE_COLUMNS)
    )
    return link_members(counts_by_source(mentions), roster).select(
        "member_id", "engagements", *shares
    )


def assign_segments(members: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` in ``[0, num_segments)`` using k-means on distinct share vectors, weighted by member count."""
    profiles, metrics = stage_with_metrics(
        members.groupBy(*SHARE_COLUMNS).count(), "mixes", distinct=F.count("*")
    )
    if metrics["distinct"] <= num_segments:
        profile_segments = profiles.select(
            *SHARE_COLUMNS,
            (F.row_number().over(Window.orderBy(*SHARE_COLUMNS)) - 1).alias("segment"),
        )
        return members.join(profile_segments, list(SHARE_COLUMNS)).select(
            *members.columns, "segment"
        )
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    model = _fit_kmeans_with_retries(
        profiles.withColumn("features", features), num_segments
    )
    predictions = model.transform(members.withColumn("features", features))
    return predictions.select(*members.columns, F.col("prediction").alias("segment"))


def segment_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster active members into five segments by engagement share per source, and write the centroids and sizes."""
    members = stage(
        compute_engagement_shares(
            *stage_mentions_and_roster(Reports.open(spark, data_dir))
        ),
        "members",
    )
    segmented = assign_segments(members)
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("members"),
        *(F.avg(share).alias(share) for share in SHARE_COLUMNS),
    )
    write_table(
        centroids,
        f"{resolve_output_folder(spark, output_dir, 'segment_members')}/segments",
    )
    return segmented


def _fit_kmeans_with_retries(profiles: DataFrame, num_segments: int) -> KMeansModel:
    for seed in range(MAX_INIT_ATTEMPTS):
        model = fit_kmeans(
            profiles, num_segments, tolerance=0.002, seed=seed, weightCol="count"
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    raise ConvergenceError(
        f"k-means left a segment empty in each of {MAX_INIT_ATTEMPTS} starts"
    )
