"""Helpers for staging intermediate results in a shared folder and writing Parquet outputs.

A result used by several steps is materialized once. Unlike a cache, a staged table survives executor
loss, truncates the lineage, and has an on-disk size that tells Spark whether it is safe to broadcast.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from musterbook.errors import SettingError
from musterbook.folders import Folder

logger = logging.getLogger(__name__)

_staged_paths: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, else one in the session's warehouse.

    A cluster whose warehouse lies on each machine's own disk has no such folder, and is refused.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    fallback = Folder(
        spark,
        f"{spark.conf.get('spark.sql.warehouse.dir')}/musterbook/{sc.applicationId}",
    ).uri
    if fallback.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return fallback


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, job_name: str
) -> str:
    """Return ``output_folder`` if given, otherwise a unique path in the shared folder."""
    folder = (
        output_folder.rstrip("/")
        if output_folder
        else make_unique_path(spark, job_name)
    )
    logger.info("%s writes to %s", job_name, folder)
    return folder


def output_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises ``FileExistsError`` if ``path`` contains anything but job output."""
    if Folder(rows.sparkSession, path).holds_foreign_files():
        raise FileExistsError(
            f"{path} holds files that no job wrote, so it is not replaced"
        )
    return rows.write.mode("overwrite")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return a DataFrame that reads it."""
    output_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` to a temporary table that is deleted on ``release`` or when the application exits."""
    spark = rows.sparkSession
    path = make_unique_path(spark, f"staged-{label}")
    rows.write.parquet(path, compression=compression)
    Folder(spark, path).remove_at_exit()
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = [path]
    return staged_df


def is_staged(rows: DataFrame) -> bool:
    """Return whether ``rows`` is backed by staged tables that it owns."""
    return rows in _staged_paths


def attach_staged_tables(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Transfer ownership of staged ``tables`` to the derived DataFrame ``rows``, so releasing it deletes them."""
    _staged_paths[rows] = [
        path for table in tables for path in _staged_paths.pop(table, [])
    ]
    return rows


def release(*tables: DataFrame) -> None:
    """Delete the files of staged tables, ignoring other DataFrames. Call only once nothing will read them again."""
    for table in tables:
        for path in _staged_paths.pop(table, []):
            parent, _, name = path.rpartition("/")
            Folder(table.sparkSession, parent).remove(name)


def stage_with_metrics(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        label,
    )
    return staged_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Intended for micro-batches, where staged tables would accumulate."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def quarantine_rows(rows: DataFrame, path: str, description: str) -> int:
    """Write rows that need manual review, log a warning if there are any, and return the row count."""
    observation = Observation()
    output_writer(rows.observe(observation, F.count("*").alias("rows")), path).parquet(
        path
    )
    count = observation.get["rows"]
    if count:
        logger.warning("%d %s, listed in %s", count, description, path)
    return count
