"""Persist a vector index across sessions so it can be built once and queried many times.

An index is stored as two Parquet tables: ``pages`` and a single-row ``geometry`` metadata table. Each save writes a new
version that is published only when complete, so queries keep using the previous version during the write.
"""

import numpy as np
from pyspark.sql import SparkSession

from musterbook.folders import VersionedFolder
from musterbook.llm.common.frames import create_literal_df
from musterbook.llm.neighbours import IndexGeometry, VectorIndex

_GEOMETRY_SCHEMA = "lists int, dimensions int, block_dimensions int, centres binary, rotation binary, probes int, recall double"
_STORAGE_DTYPE = "<f8"


def save_index(index: VectorIndex, folder: str) -> None:
    """Publish a possibly empty index as the current version in ``folder``. Earlier versions are left unchanged."""
    spark, (centroids, rotation, split_points) = (
        index.pages.sparkSession,
        index.geometry,
    )
    matrix_bytes = (
        matrix.astype(_STORAGE_DTYPE).tobytes() for matrix in (centroids, rotation)
    )
    geometry_row = (
        *centroids.shape,
        split_points.step,
        *matrix_bytes,
        index.probes,
        index.recall,
    )
    versions = VersionedFolder(spark, folder)
    path = versions.new()
    index.pages.write.parquet(f"{path}/pages")
    create_literal_df(spark, [geometry_row], _GEOMETRY_SCHEMA).write.parquet(
        f"{path}/geometry"
    )
    versions.publish(path)


def open_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load the latest published index. Its pages are read lazily from their saved location."""
    path = VersionedFolder(spark, folder).current()
    if not path:
        raise FileNotFoundError(f"no index has been saved in {folder}")
    metadata = spark.read.parquet(f"{path}/geometry").first()
    geometry = IndexGeometry(
        np.frombuffer(metadata.centres, _STORAGE_DTYPE).reshape(
            metadata.lists, metadata.dimensions
        ),
        np.frombuffer(metadata.rotation, _STORAGE_DTYPE).reshape(
            metadata.dimensions, metadata.dimensions
        ),
        range(
            metadata.block_dimensions, metadata.dimensions, metadata.block_dimensions
        ),
    )
    return VectorIndex(
        spark.read.parquet(f"{path}/pages"), geometry, metadata.probes, metadata.recall
    )
