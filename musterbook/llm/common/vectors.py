"""Matrix helpers for embeddings, and in-memory k-means clustering for a bounded number of them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CHUNK_ELEMENTS = 2_000_000

_KMEANS_ITERATIONS = 10


def is_finite(vector: Column, upper_bound: float = float("inf")) -> Column:
    """Check that a vector is non-null and every element is a number with absolute value below ``upper_bound``."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < upper_bound))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), dimensions))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def split_into_chunks(indices: np.ndarray, elements_per_row: int) -> list[np.ndarray]:
    """Split row indices into chunks to limit the size of a matrix with ``elements_per_row`` columns."""
    chunk_size = max(MAX_CHUNK_ELEMENTS // max(elements_per_row, 1), 1)
    return np.split(indices, range(chunk_size, len(indices), chunk_size))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centroid."""
    return (
        squared_norms(points)[:, None]
        - 2 * (points @ centres.T)
        + squared_norms(centres)
    )


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    chunks = split_into_chunks(np.arange(len(points)), len(centres))
    return np.concatenate(
        [squared_distances(points[chunk], centres).argmin(axis=1) for chunk in chunks]
    )


def kmeans(points: np.ndarray, max_clusters: int, seed: int = 0) -> np.ndarray:
    """Compute up to ``max_clusters`` distinct centroids with a fixed number of Lloyd iterations.

    Centroid quality affects only performance, not correctness.
    """
    centres = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
        :max_clusters
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = nearest_centroid(points, centres)
        order = np.argsort(labels, kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centres
