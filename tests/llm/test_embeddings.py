from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterbook.llm.embeddings import (
    cosine_upper_bounds,
    embedding_components,
    quantize,
)
from musterbook.llm.jobs import embedding_near_dedup
from tests.llm.support import find_connected_components, read_stored_rows, table
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows):
    unit_vectors = {}
    for vec_id, vector, label in rows:
        vector = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            unit_vectors[vec_id] = (label, len(vector)), vector / np.linalg.norm(vector)
    candidate_pairs = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if unit_vectors[a][0] == unit_vectors[b][0]
    ]
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if unit_vectors[a][1] @ unit_vectors[b][1] >= 0.98
    ]
    degree = Counter(node for edge in edges for node in edge)
    roots = find_connected_components([row[0] for row in rows], edges)
    return [
        (vec_id, degree[vec_id], root, vec_id == root) for vec_id, root in roots.items()
    ]


def test_job_matches_brute_force(spark, small_data):
    expected = brute_force(
        read_stored_rows(small_data, "embeddings", "vec_id", "embedding", "label")
    )
    assert to_multiset(embedding_near_dedup(spark, small_data)) == to_multiset(expected)


@pytest.mark.parametrize("tile_size", [40, 2048])
def test_near_threshold_and_edge_case_vectors_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    cluster = (rng.normal(size=16) + rng.normal(0, 0.2, (300, 16))).tolist()
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    edge_cases += [[1.0, 1.0], [3e38, 3e38], [1.0]]
    labelled = [
        (vector, 1) for vector in [*cluster, *cluster[:5] * 3, *edge_cases, *edge_cases]
    ]
    labelled += [(cluster[0], 2), (cluster[0], None), (cluster[0], None)]
    rows = [(vec_id, *row) for vec_id, row in enumerate(labelled)]
    expected = brute_force(rows)
    assert 30 < sum(row[3] for row in expected) < 300
    vectors_df = table(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["point", "kept", "digest"], F.lit("other"))
    )
    assert to_multiset(
        embedding_components(vectors_df, tile_size=tile_size)
    ) == to_multiset(expected)


def test_components_include_duplicate_rows_and_null_ids(spark):
    rows = [
        (4, [1.0, 0.0], 1),
        (4, [1.0, 0.0], 1),
        (None, [2.0, 0.01], None),
        (None, [0.0, 1.0], 1),
    ]
    actual = embedding_components(table(spark, rows, VECTORS_SCHEMA), group=None)
    assert to_multiset(actual) == to_multiset(
        [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (None, 0, None, False)]
    )


@pytest.mark.parametrize("dimensions", [2, 64, 3000])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = quantize(np.random.default_rng(2).laplace(size=(150, dimensions)) * 1e200)
    slack = cosine_upper_bounds(vectors, vectors) - vectors.units @ vectors.units.T
    assert vectors.codes.dtype == np.int8
    assert 0 <= slack.min() and slack.max() < 4.1 * vectors.error.max()
    assert (vectors.error <= vectors.scale * dimensions**0.5 / 2).all()
