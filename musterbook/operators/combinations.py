"""Pair generation and cross joins, tiled to balance the work across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import join_on
from musterbook.operators.partitions import spread

ITEMS_PER_BLOCK = 256
GRID_STRIPES = 16


def build_pair_tiles(
    df: DataFrame, keys: Sequence[str], item_col: str, block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Split each group's pairs of distinct items into tiles of about ``block`` by ``block`` items.

    A tile holds two sorted arrays, ``some`` and ``others``, and represents each pair of an item from the first
    with a greater item from the second. Every pair in a group belongs to exactly one tile, and a small group fits
    in a single tile. Identical groups produce identical tiles, which can be merged before exploding the pairs.
    """
    sizes_df = df.groupBy(*keys).agg(F.ceil(F.count("*") / block).alias("blocks"))
    sized_df = join_on(df, sizes_df.filter(F.col("blocks") > 1), keys, "left").fillna(
        {"blocks": 1}
    )
    item_block = F.col("own")
    other_block = F.col("other")
    blocked_df = sized_df.select(
        *keys,
        item_col,
        F.pmod(F.xxhash64(item_col), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    tile = F.explode(
        F.array_distinct(
            F.array(F.array(item_block, other_block), F.array(other_block, item_block))
        )
    )
    item_arrays = [
        F.sort_array(
            F.collect_set(F.when(F.col("tile")[side] == item_block, F.col(item_col)))
        ).alias(name)
        for side, name in enumerate(("some", "others"))
    ]
    return (
        blocked_df.withColumn("tile", tile)
        .groupBy(*keys, "tile")
        .agg(*item_arrays)
        .drop("tile")
    )


def explode_tile_pairs(
    tiles_df: DataFrame, lower_col: str, higher_col: str
) -> DataFrame:
    """Explode each tile into one row per pair, keeping the tile's other columns."""
    exploded_df = spread(tiles_df).withColumn(lower_col, F.explode("some"))
    pairs_df = exploded_df.withColumn(higher_col, F.explode("others")).drop(
        "some", "others"
    )
    return pairs_df.filter(F.col(lower_col) < F.col(higher_col))


def report_grid(row_labels_df: DataFrame, col_labels_df: DataFrame) -> DataFrame:
    """Cross join a report's distinct row and column labels to produce one row per cell.

    Neither input is assumed to be small: column labels are hashed into salt buckets, and row labels are
    replicated to every bucket for a regular equi-join.
    """
    salted_df = col_labels_df.withColumn(
        "_stripe", F.pmod(F.hash(*col_labels_df.columns), F.lit(GRID_STRIPES))
    )
    replicated_df = row_labels_df.withColumn(
        "_stripe", F.explode(F.sequence(F.lit(0), F.lit(GRID_STRIPES - 1)))
    )
    return join_on(replicated_df, salted_df, ["_stripe"]).drop("_stripe")
