"""Deduplicate rows by key using an explicit sort order.

These are aggregations, so map-side partial aggregation reduces a hot key to one row per task before the
shuffle. ``dropDuplicates`` would keep an arbitrary row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.columns import quote_columns


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Null is treated as a regular key value, and nulls sort first."""
    return _deduplicate("min_by", df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key. Null is treated as a regular key value, and nulls sort first."""
    return _deduplicate("max_by", df, keys, order_by)


def _deduplicate(
    agg_name: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_cols = quote_columns(*(name for name in df.columns if name not in keys))
    selected_row = F.expr(
        f"{agg_name}(struct({value_cols}), struct({quote_columns(*order_by)})) AS kept"
    )
    return df.groupBy(*keys).agg(selected_row).select(*keys, "kept.*")
