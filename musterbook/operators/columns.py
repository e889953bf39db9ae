"""Column helpers that raise on schema problems Spark would silently accept."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from musterbook.errors import SchemaError


def quote_columns(*names: str) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join("`{}`".format(name.replace("`", "``")) for name in names)


def require_columns(
    available: Iterable[str], required: Iterable[str], table_name: str
) -> None:
    """Raise a ``SchemaError`` listing any required columns missing from ``table_name``."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(available)}"
        )


def rename_columns(
    df: DataFrame, new_names: Mapping[str, str], table_name: str
) -> DataFrame:
    """Rename columns like ``withColumnsRenamed``, but raise if a column is missing."""
    require_columns(df.columns, new_names, table_name)
    return df.withColumnsRenamed(dict(new_names))


def union_by_name(*dfs: DataFrame, same_columns: bool = False) -> DataFrame:
    """Union DataFrames by column name. Missing columns become null, or raise if ``same_columns`` is set.

    Each column must have the same type in every input. Otherwise Spark would coerce to a common type, for
    example casting date strings to dates, and fail only on reaching the first invalid value.
    """
    column_types: dict[str, str] = {}
    for df in dfs:
        for name, dtype in df.dtypes:
            if column_types.setdefault(name, dtype) != dtype:
                raise SchemaError(
                    f"column {name} is {column_types[name]} in one table and {dtype} in another"
                )
    if same_columns:
        for index, df in enumerate(dfs, start=1):
            require_columns(df.columns, column_types, f"table {index} of {len(dfs)}")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
