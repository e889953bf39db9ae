import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterbook.llm.jobs import vector_neighbours
from musterbook.llm.neighbours import (
    IndexConfig,
    index_vectors,
    nearest_neighbours,
    prune_candidate_pairs,
)
from tests.llm.support import read_stored_rows, table
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(vectors, query_ids, k=10):
    for query_id in query_ids:
        candidates = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
        )
        nearest = [candidate for candidate in candidates if candidate[1] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        )


def recall(actual, vectors, query_ids):
    """Return recall@10, after asserting that each query has ten results in rank order with exact distances."""
    actual, expected = sorted(actual.collect()), list(brute_force(vectors, query_ids))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    assert all(
        row.score == pytest.approx(math.dist(vectors[row[0]], vectors[row[2]]), 1e-14)
        for row in actual
    )
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_job_reaches_90_percent_recall(spark, medium_data):
    vectors = dict(read_stored_rows(medium_data, "embeddings", "vec_id", "embedding"))
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert recall(vector_neighbours(spark, medium_data), vectors, query_ids) >= 0.9


@pytest.mark.parametrize(
    ("spread", "most_probed"), [(0.1, 0.2), (100, 1)], ids=["clustered", "shapeless"]
)
def test_probe_count_adapts_to_data_and_maintains_recall(spark, spread, most_probed):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 50))[
        rng.integers(40, size=6000)
    ] + spread * rng.normal(size=(6000, 50))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = index_vectors(vectors_df, IndexConfig(sample_numbers=100_000))
    assert index.probes <= most_probed * len(index.geometry.centres)
    actual = nearest_neighbours(
        index, vectors_df.filter("vec_id % 40 = 0"), block_bytes=50_000
    )
    assert recall(actual, vectors, range(0, 6000, 40)) >= 0.95


def test_prunes_far_candidates_on_first_block_and_rarely_prunes_near_ones():
    rng = np.random.default_rng(2)
    directions = rng.normal(size=(4000, 256))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    query = np.split(np.zeros((1, 256), np.float32), 16, axis=1)

    def get_retention_rate(distance, num_blocks, significance=2.1):
        page = np.split((distance * directions).astype(np.float32), 16, axis=1)
        page[num_blocks:] = [np.zeros_like(block) for block in page[num_blocks:]]
        return len(
            prune_candidate_pairs(query, page, np.ones(1), significance)[0]
        ) / len(directions)

    assert get_retention_rate(0.999, 16) > 0.99 and get_retention_rate(1.001, 16) == 0
    assert get_retention_rate(3, 1) < 0.01 < 0.9 < get_retention_rate(3, 1, math.inf)


def test_page_size_is_bounded_under_skew_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(3).normal(1000, 1, size=(1500, 20))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = index_vectors(vectors_df, IndexConfig(page_rows=50))
    max_page_size, num_indexed = index.pages.selectExpr(
        "max(size(vec_ids))", "sum(size(vec_ids))"
    ).first()
    assert max_page_size < 80 and num_indexed == 1500
    actual = nearest_neighbours(index, vectors_df.filter("vec_id % 15 = 0"))
    assert to_multiset(actual) == to_multiset(brute_force(vectors, range(0, 1500, 15)))


def test_handles_edge_case_vectors(spark):
    valid = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [0.0, 1e-40],
        4: [3e38, -3e38],
        -5: [2.0, 0.0],
    }
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    rows = [
        *(valid | {-5: [2.0]}).items(),
        *enumerate(invalid, 10),
        (1, valid[1]),
        (2, [7.0]),
        (None, valid[1]),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["score", "page", "nearest"], F.lit("own"))
    )
    index = index_vectors(vectors_df)
    assert to_multiset(nearest_neighbours(index, vectors_df)) == to_multiset(
        brute_force(valid, valid)
    )
    assert nearest_neighbours(index, vectors_df.filter("vec_id >= 10")).isEmpty()
    single_id_df = vectors_df.filter("vec_id = 1")
    assert nearest_neighbours(index_vectors(single_id_df), single_id_df).isEmpty()
