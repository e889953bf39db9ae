"""Decorator that lets column functions accept a column name, like Spark's built-in functions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Result = TypeVar("Result")


def takes_column_name(function: Callable[..., Result]) -> Callable[..., Result]:
    """Accept a column name as the first argument, caching expressions built from names per SparkContext.

    Each expression node requires several Py4J calls, and most jobs reuse the same large expressions.
    """

    @lru_cache
    def build_cached_expr(
        context: SparkContext, col_name: str, /, *args, **kwargs
    ) -> Result:
        return function(F.col(col_name), *args, **kwargs)

    @wraps(function)
    def wrapper(column: Column | str, *args, **kwargs) -> Result:
        if isinstance(column, str):
            return build_cached_expr(
                SparkContext.getOrCreate(), column, *args, **kwargs
            )
        return function(column, *args, **kwargs)

    return wrapper
