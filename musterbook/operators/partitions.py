"""DataFrame size estimates, and partitioning helpers for steps that are expensive relative to their input size."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``128m`` or ``-1``, in bytes."""
    raw_value = spark.conf.get(key).strip().lower()
    number = raw_value.rstrip("kmgtpb")
    return int(number) * 1024 ** "bkmgtp".index(raw_value.removeprefix(number)[:1])


@contextmanager
def setting_at_most(spark: SparkSession, key: str, size: int) -> Iterator[None]:
    """Temporarily cap a size config value at ``size`` bytes, restoring the original on exit."""
    if 0 <= get_conf_bytes(spark, key) <= size:
        yield
        return
    original_value = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition evenly before a step with high fan-out.

    Adaptive query execution would otherwise size the tasks for the small input and leave most cores idle.
    """
    return df.repartition(shuffle_partitions(df))
