"""Running totals in a seeded random order, for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.partitions import shuffle_partitions

_SLICES_PER_PARTITION = 4


def slice_count(df: DataFrame) -> int:
    """Return the number of slices needed to spread a single group evenly across all shuffle partitions."""
    return _SLICES_PER_PARTITION * shuffle_partitions(df)


def hash_to_slice(hash_col: Column, num_slices: int) -> Column:
    """Range-partition a 64-bit hash into equal-width slices. Hashes are uniform, so no sampling is needed."""
    return F.shiftright(hash_col, 64 - num_slices.bit_length())


def with_prefix_sum(
    df: DataFrame,
    slice_totals_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group, and ``total``, the group total.

    ``df`` must have a ``slice`` column consistent with the sort order, and ``slice_totals_df`` holds the ``amount`` per
    group and slice. Each slice is sorted separately, and the group-wide window processes only one row per slice.
    Keys must not be null.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_cols).orderBy("slice")
    slice_offsets_df = slice_totals_df.select(
        *group_cols,
        "slice",
        F.sum("amount")
        .over(group_window.rowsBetween(*preceding_frame))
        .alias("before"),
        F.sum("amount")
        .over(group_window.rowsBetween(preceding_frame[0], Window.unboundedFollowing))
        .alias("total"),
    )
    slice_prefix_sum = F.sum(amount).over(
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    joined_df = df.withColumn("_inside", slice_prefix_sum).join(
        slice_offsets_df, [*group_cols, "slice"]
    )
    return joined_df.withColumn(
        "before", F.zeroifnull("before") + F.zeroifnull("_inside")
    ).drop("_inside")
