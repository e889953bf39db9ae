"""Identity resolution for prior-year roster records that may refer to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import is_blank
from musterbook.operators.graphs import connected_components
from musterbook.operators.joins import join_on
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.social import with_handle
from musterbook.plans.roster.exports import get_prior_members
from musterbook.sources.reports import Reports
from musterbook.workspace import stage

# Handle values that do not match, such as "n/a", do not identify a person and must not be used as match keys.
_VALID_HANDLE_PATTERN = r"^[a-z0-9._]+\z"


def cluster_records(records: DataFrame) -> DataFrame:
    """Label each record with its cluster's first record position, size and distinct name count.

    Records with the same name always share a cluster, so the graph uses names as nodes. Names that share an id
    or handle are each linked to the minimum of those names, which needs one edge per name instead of all pairs.
    """
    member_id = F.col("member_id")
    handle = F.col("handle")
    match_key_array = F.array(
        F.when(~is_blank(member_id), F.concat(F.lit("id "), member_id)),
        F.when(handle.rlike(_VALID_HANDLE_PATTERN), F.concat(F.lit("handle "), handle)),
    )
    match_keys = (
        records.select("full_name", F.explode(match_key_array).alias("clue"))
        .dropna(subset="clue")
        .distinct()
    )
    name_ranges = match_keys.groupBy("clue").agg(
        F.min("full_name").alias("least"), F.max("full_name").alias("greatest")
    )
    shared_keys = name_ranges.filter(F.col("least") != F.col("greatest")).drop(
        "greatest"
    )
    components = connected_components(
        stage(
            join_on(match_keys, shared_keys, ["clue"]).select("full_name", "least"),
            "ties",
        )
    )
    labelled = join_on(
        records, components.toDF("full_name", "cluster"), ["full_name"], "left"
    )
    labelled = labelled.withColumn("cluster", F.coalesce("cluster", "full_name"))
    first_position = F.min(F.struct(*POSITION))
    clusters = labelled.groupBy("cluster").agg(
        first_position.getField("file_id").alias("cluster_file_id"),
        first_position.getField("row_no").alias("cluster_row_no"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("full_name").alias("name_count"),
    )
    return join_on(
        labelled.select(*POSITION, "cluster"), clusters, ["cluster"], "left"
    ).drop("cluster")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster prior-year roster records that are transitively linked by shared ids, names or handles."""
    reports = Reports.open(spark, data_dir)
    records = with_handle(get_prior_members(reports), reports).select(
        *POSITION, "full_name", "member_id", "handle"
    )
    return cluster_records(stage(records, "records"))
