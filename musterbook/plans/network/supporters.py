"""Deduplication of supporters: people outside the roster who have no id and are identified only by free-text names."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.graphs import follow_chains
from musterbook.operators.joins import salted_join
from musterbook.operators.spellings import best_within_one_edit
from musterbook.plans.engagements.combined import stage_mentions_and_roster
from musterbook.plans.quality.matching import unmatched_names
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, release, stage, write_table

logger = logging.getLogger(__name__)


def with_supporter_name(name_counts: DataFrame) -> DataFrame:
    """Add a canonical ``supporter_name``. Expects one row per ``full_name`` with its ``mentions`` count.

    Each name points to the most mentioned name within a case-insensitive edit distance of 1, with ties broken by code
    point order. Edges only lead to higher-ranked names, so a typo close to two common names never merges them.
    """
    lowercase_name = F.lower("full_name")
    rank = F.struct((-F.col("mentions")).alias("place"), "full_name")
    best_matches = name_counts.join(
        best_within_one_edit(name_counts, lowercase_name, rank),
        lowercase_name == F.col("text"),
    )
    edges = best_matches.filter("full_name != best.full_name").selectExpr(
        "full_name", "best.full_name AS points_to"
    )
    roots = follow_chains(stage(edges, "pointers")).selectExpr(
        "start AS full_name", "end"
    )
    resolved = name_counts.join(roots, "full_name", "left")
    return resolved.withColumn("supporter_name", F.coalesce("end", "full_name")).drop(
        "end"
    )


def supporter_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge spelling variants of unmatched names into a directory so that distinct supporters can be counted.

    Writes the ``supporters`` (one row per supporter) and ``supporter_spellings`` tables, and returns the latter.
    """
    folder = resolve_output_folder(spark, output_dir, "supporter_directory")
    unmatched = unmatched_names(
        *stage_mentions_and_roster(Reports.open(spark, data_dir))
    )
    name_counts = stage(
        unmatched.select("full_name", "mentions", "first_date", "last_date"),
        "unmatched",
    )
    resolved = stage(with_supporter_name(name_counts), "spellings")
    totals = resolved.groupBy("supporter_name").agg(
        F.count("*").alias("spellings"),
        F.sum("mentions").alias("supporter_mentions"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    directory = write_table(totals, f"{folder}/supporters")
    logger.info("the directory holds %d supporters", directory.count())
    name_mapping = resolved.select("full_name", "mentions", "supporter_name")
    enriched = salted_join(
        name_mapping, directory, ["supporter_name"], F.col("full_name")
    )
    spellings = write_table(
        enriched.select("full_name", "mentions", *totals.columns),
        f"{folder}/supporter_spellings",
    )
    release(name_counts, resolved)
    return spellings
