"""DataFrame helpers for passing input columns through an operator and staging intermediate results."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterbook.operators.columns import quote_columns
from musterbook.workspace import stage

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when a query ends rather than on garbage collection, so only one step uses disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, because several copies of each text batch are held outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1500k",
}


def wrap_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so their names cannot collide with ``working_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items())
    )


def unwrap_row(wrapped_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return wrapped_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, to distinguish rows with duplicate or missing ids."""
    columns = [F.col(quote_columns(name)) for name in df.columns]
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it launches no Python task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the tasks expect."""
    return docs_df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def stage_step(df: DataFrame, label: str) -> DataFrame:
    """Stage one step of a job using settings that reduce disk and memory usage."""
    with frugal(df.sparkSession):
        return stage(df, label)


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Apply session settings that reduce disk and memory usage, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_SETTINGS}
    for key, value in _LOW_RESOURCE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items() - _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
