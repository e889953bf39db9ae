"""Window functions for groups that are too large for one task.

A standard window sorts an entire group in one task, and a single file or person may account for a third of
all rows. This module splits each group into ordered slices of bounded size and evaluates the window per
slice. One summary row per slice then propagates state across slice boundaries::

    sliced_window(slice_by_position(df), ["file_id"], ["row_no"], name=forward_fill(F.col("name")))
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.operators.columns import quote_columns
from musterbook.operators.partitions import estimated_bytes
from musterbook.workspace import stage

SLICE = "_slice"
NARROWEST_SLICE, WIDEST_SLICE = 2**11, 2**18


class SlicedFunction(NamedTuple):
    """A window function decomposed for per-slice evaluation.

    Attributes:
        inside: Computes the value within a slice, given the ordered window over its rows.
        summary: Aggregates a slice to a single value, given the row sort key.
        across: Computes the contribution of other slices, given the summary column and the ordered window over slices.
        combine: Merges the ``inside`` and ``across`` values into the final result.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def slice_by_position(
    df: DataFrame, position_col: str = "row_no", width: int | None = None
) -> DataFrame:
    """Assign slices of ``width`` positions to groups ordered by a row number, without a shuffle.

    The width defaults to the square root of the estimated table size, which keeps both the slice size and the
    number of slices per group small relative to the table.
    """
    width = width or min(
        max(math.isqrt(estimated_bytes(df)), NARROWEST_SLICE), WIDEST_SLICE
    )
    return df.withColumn(SLICE, F.expr(f"{quote_columns(position_col)} div {width}"))


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign slices for any sort order using range partitioning, which splits skewed groups.

    Range boundaries are sampled, so the result is staged to give every reader the same slices.
    """
    return stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE, F.spark_partition_id()
        ),
        "slices",
    )


def sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one window column per keyword, partitioned by ``keys`` and sorted by ``order_by``. ``df`` must be sliced.

    The keys are packed into the slice struct, where nulls compare as equal. Rows are shuffled on that column once, and
    both the join with the summaries and later windows over the same slices reuse the partitioning.
    """
    if not isinstance(df.schema[SLICE].dataType, StructType):
        df = df.withColumn(SLICE, F.struct(*keys, SLICE))
    sort_key = F.struct(*order_by)
    group_window = Window.partitionBy(*(F.col(SLICE)[key] for key in keys)).orderBy(
        SLICE
    )
    inside_cols = {}
    summaries = []
    across_cols = {}
    results = {}
    for name, function in functions.items():
        inside_name = f"_inside_{name}"
        across_name = f"_across_{name}"
        inside_cols[inside_name] = function.inside(slice_window_spec(*order_by))
        summaries.append(function.summary(sort_key).alias(across_name))
        across_cols[across_name] = function.across(F.col(across_name), group_window)
        results[name] = function.combine(F.col(inside_name), F.col(across_name))
    summary_df = df.groupBy(SLICE).agg(*summaries).withColumns(across_cols)
    return (
        df.withColumns(inside_cols)
        .join(summary_df, SLICE, "left")
        .withColumns(results)
        .drop(*inside_cols, *across_cols)
    )


def slice_window_spec(*order_by: str) -> WindowSpec:
    """Return a standard window spec over each slice of a ``sliced_window`` result."""
    return Window.partitionBy(SLICE).orderBy(*order_by)


def running_sum(value: Column) -> SlicedFunction:
    """Compute the cumulative sum of ``value`` through the current row. ``value`` must be non-null."""
    return SlicedFunction(
        inside=lambda window: F.sum(value).over(_frame_up_to(window, 0)),
        summary=lambda _: F.sum(value),
        across=lambda total, window: F.sum(total).over(_frame_up_to(window, -1)),
        combine=lambda local_sum, preceding_sum: local_sum
        + F.coalesce(preceding_sum, F.lit(0)),
    )


def row_number() -> SlicedFunction:
    """Number the rows in each group, starting at 1."""
    return running_sum(F.lit(1))


def forward_fill(value: Column) -> SlicedFunction:
    """Return the last non-null ``value`` at or before the current row."""
    return SlicedFunction(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _frame_up_to(window, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
    )


def forward_fill_slice_start(value: Column) -> SlicedFunction:
    """Forward-fill ``value`` on the first row of each slice only, so slices can then be filled independently."""
    return forward_fill(value)._replace(
        inside=lambda window: F.row_number().over(window) == 1,
        combine=lambda is_first, fill_value: F.coalesce(
            value, F.when(is_first, fill_value)
        ),
    )


def sliced_lag(value: Column) -> SlicedFunction:
    """Return the previous row's ``value``, or null on a group's first row. ``value`` must be non-null."""
    return SlicedFunction(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        across=lambda last, window: F.lag(last).over(window),
    )


def sliced_lead(value: Column) -> SlicedFunction:
    """Return the next row's ``value``, or null on a group's last row. ``value`` must be non-null."""
    return SlicedFunction(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first, window: F.lead(first).over(window),
    )


def group_minimum(value: Column) -> SlicedFunction:
    """Compute the minimum of ``value`` over the entire group."""
    return _group_aggregate(F.min, value)


def group_total(value: Column) -> SlicedFunction:
    """Compute the sum of ``value`` over the entire group."""
    return _group_aggregate(F.sum, value)


def _group_aggregate(
    aggregate: Callable[[Column], Column], value: Column
) -> SlicedFunction:
    return SlicedFunction(
        inside=lambda _: F.lit(None),
        summary=lambda _: aggregate(value),
        across=lambda summary, window: aggregate(summary).over(
            _frame_up_to(window, Window.unboundedFollowing)
        ),
    )


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
