"""Split a corpus into shards stratified by source, using only DataFrame functions.

Each source's rows are ranked by a seeded hash. Row r of n gets the fractional rank (r + 1/2) / n, so sorting by it
spreads every source evenly over the global order, which is then split into equal ranges. Ranks are computed on narrow
keys, so the texts are shuffled only once, to join them to their shard assignments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.frames import content_hash, stage_step, unwrap_row, wrap_row
from musterbook.llm.common.ordering import slice_count, hash_to_slice, with_prefix_sum
from musterbook.workspace import release


def interleave_into_shards(
    df: DataFrame, num_shards: int, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a consecutive 0-based ``slot`` within that shard.

    Shard sizes differ by at most one row. For a source with proportion p among k sources, each shard holds its share
    of that source's rows to within 1 + p (k + 1). The result depends on the seed and each row's ``doc_id`` and source,
    not on input partitioning or order. A null source is treated as a regular source; a row without an id is assigned
    by its content hash. Duplicate rows are kept and assigned independently. Ties in fractional rank are broken by the
    seeded hash.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_slices = slice_count(df)
    wrapped = wrap_row(
        df,
        key=F.struct(
            "doc_id",
            F.col(source_col).alias("source"),
            content_hash(df).alias("content"),
        ),
    )
    key_counts = stage_step(wrapped.groupBy("key").count(), "shard-keys")

    copies = key_counts.selectExpr(
        "key", "struct(key.source) AS stratum", "explode(sequence(1, count)) AS copy"
    )
    sort_hash = F.xxhash64(
        F.lit(seed),
        F.coalesce(F.col("key.doc_id").cast("bigint"), "key.content"),
        "copy",
    )
    hashed = copies.withColumns(
        {"draw": sort_hash, "slice": hash_to_slice(sort_hash, num_slices)}
    )
    fraction = ((F.col("before") + 0.5) / F.col("total")).alias("fraction")
    ranked = _with_group_rank(hashed, ["stratum"], ["draw", "key", "copy"]).select(
        "key", "copy", "draw", fraction
    )
    ranked = stage_step(ranked, "shard-ranks")
    release(key_counts)

    sliced = ranked.withColumn("slice", F.floor(F.col("fraction") * num_slices))
    global_ranks = _with_group_rank(sliced, [], ["fraction", "draw", "key", "copy"])
    assignments = global_ranks.withColumn(
        "shard", F.expr(f"int(before * {num_shards} div total)")
    )
    assignments = assignments.selectExpr(
        "key",
        "shard",
        f"before - (shard * total + {num_shards - 1}) div {num_shards} AS slot",
    )
    return unwrap_row(
        wrapped.dropDuplicates(["key"]).join(assignments, "key"), "shard", "slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_group_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(*group_cols, "slice").agg(F.count("*").alias("amount"))
    return with_prefix_sum(df, counts, group_cols, order_cols, F.lit(1))
