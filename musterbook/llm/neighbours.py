"""Approximate nearest neighbour search with adaptive dimension sampling (ADSampling: Gao and Long, 2023).

Each vector is assigned to the inverted list of its nearest centroid, randomly rotated, and stored in column blocks.
After the rotation, the distance over the first d of D dimensions estimates the full distance. After each block, a
hypothesis test prunes the candidates that are very likely farther than the query's current k-th neighbour. Exact
distances are computed, on the original vectors, only for candidates that pass every test.

Lists are split into bounded-size pages, so a skewed list is distributed like any other. The number of lists that a
query probes is calibrated against an exact search when the index is built.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.arrays import concat_ranges, mix_bits
from musterbook.llm.common.frames import frugal, create_literal_df, stage_step
from musterbook.llm.common.ranking import (
    TopKCandidates,
    iter_query_blocks,
    top_k_per_query,
)
from musterbook.llm.common.vectors import (
    as_matrix,
    split_into_chunks,
    is_finite,
    kmeans,
    nearest_centroid,
    squared_distances,
    squared_norms,
)
from musterbook.operators.columns import union_by_name
from musterbook.workspace import release, stage_with_metrics, attach_staged_tables

logger = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_LIST = 16

# While more than this fraction of pairs remains, a dense matrix product is faster than gathering individual pairs.
_DENSE_SHARE = 0.05

# Conservative bounds on float32 and float64 rounding error, relative to the squared norms in a distance.
_SINGLE_ROUNDING, _DOUBLE_ROUNDING = 1e-5, 1e-12

_PAGES_SCHEMA = "list_no int, vec_ids array<bigint>, earlier_copies array<bigint>, blocks array<binary>, originals binary"


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. Every valid vector is indexed; only the centroids and probe count come from a sample.

    Attributes:
        recall: Target fraction of the calibration queries' true neighbours that must lie in the probed lists.
        neighbours: Number of neighbours at which recall is measured.
        pilots: Number of sampled vectors held out from centroid training and searched exactly as calibration queries.
        sample_numbers: Maximum number of values (vectors times dimensions) collected to the driver, in seeded order.
        page_rows: Approximate maximum number of vectors per page.
        block_dimensions: Number of dimensions read between consecutive hypothesis tests.
        seed: Random seed for the sample, the initial centroids and the rotation.
    """

    recall: float = 0.98
    neighbours: int = 10
    pilots: int = 200
    sample_numbers: int = 4_000_000
    page_rows: int = 512
    block_dimensions: int = 16
    seed: int = 0


class IndexGeometry(NamedTuple):
    """The list centroids (``centres``), the ``rotation`` matrix, and the column block boundaries (``cuts``)."""

    centres: np.ndarray
    rotation: np.ndarray
    cuts: range


class VectorIndex(NamedTuple):
    """The staged ``pages``, their geometry, and the calibrated number of ``probes`` with its measured ``recall``."""

    pages: DataFrame
    geometry: IndexGeometry
    probes: int
    recall: float


class _QueryBlock(NamedTuple):
    """A block of queries. Each scans the lists whose squared centroid distance is in (``since``, ``until``]."""

    ids: np.ndarray
    vectors: np.ndarray
    since: np.ndarray
    until: np.ndarray
    radius: np.ndarray


def index_vectors(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Build an index over ``vec_id`` and ``embedding`` rows, with about sqrt(n) inverted lists for n vectors.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or non-finite element.
    The rest are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    """
    spark = vectors.sparkSession
    with frugal(spark):
        valid_vectors, metrics = stage_with_metrics(
            _get_valid_vectors(vectors),
            "vectors",
            rows=F.count("*"),
            most=F.max(F.size("embedding")),
        )
    if not metrics["rows"]:
        return VectorIndex(
            create_literal_df(spark, [], _PAGES_SCHEMA),
            IndexGeometry(np.empty((0, 0)), np.empty((0, 0)), range(0)),
            0,
            1,
        )
    dimensions = metrics["most"]
    step = config.block_dimensions
    ids, sample = _sample_vectors(valid_vectors, metrics["rows"], dimensions, config)
    num_holdout = min(config.pilots, len(sample) // 2)
    training = sample[num_holdout:]
    centres = kmeans(
        training,
        max(
            min(math.isqrt(metrics["rows"]), len(training) // _SAMPLE_ROWS_PER_LIST), 1
        ),
        config.seed,
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(config.seed).normal(size=(dimensions, dimensions))
    )
    geometry = IndexGeometry(centres, rotation, range(step, dimensions, step))
    list_fractions = (
        np.bincount(nearest_centroid(sample, centres), minlength=len(centres)) + 1
    ) / len(sample)
    pages = stage_step(
        _build_pages(
            valid_vectors,
            geometry,
            np.ceil(list_fractions * metrics["rows"] / config.page_rows),
        ),
        "vector-pages",
    )
    release(valid_vectors)
    return VectorIndex(
        pages,
        geometry,
        *_calibrate_probes(
            pages, geometry, ids[:num_holdout], sample[:num_holdout], config
        ),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    significance: float = 2.1,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance. Queries follow the same schema and validation rules as ``index_vectors``, and must
    not have more dimensions than the index. A query never matches its own id, and returns fewer than ``k`` rows only if
    the index has no more vectors. Ties are broken by ascending id. A higher ``significance`` prunes fewer candidates;
    if it is infinite and all lists are probed, the search is exact. The index is scanned twice per ``block_bytes`` of
    queries, and is never shuffled.
    """
    results = [
        create_literal_df(
            queries.sparkSession,
            [],
            "query_id bigint, rank int, vec_id bigint, score double",
        )
    ]
    if not index.probes:
        return results[0]
    geometry = index.geometry
    dimensions = len(index.geometry.rotation)
    valid_queries = _get_valid_vectors(queries)
    add_bounds = partial(
        _add_probe_bounds, centres=geometry.centres, probes=index.probes
    )
    with_bounds = valid_queries.mapInArrow(
        add_bounds, f"{valid_queries.schema.toDDL()}, nearest double, farthest double"
    )
    for block in iter_query_blocks(
        with_bounds, "vec_id", F.lit(8 * dimensions + 16 * k), block_bytes
    ):
        ids, nearest, farthest = (
            block[name].to_numpy() for name in ("vec_id", "nearest", "farthest")
        )
        vectors = as_matrix(block["embedding"], dimensions)
        unbounded = np.full(len(ids), np.inf)
        first_pass = _QueryBlock(ids, vectors, -unbounded, nearest, unbounded)
        initial_top_k = stage_step(
            _scan_pages(index.pages, geometry, first_pass, k, significance), "near"
        )
        kth_neighbours = initial_top_k.filter(F.col("rank") == k).toArrow()
        radius = unbounded.copy()
        radius[np.searchsorted(ids, kth_neighbours["query_id"].to_numpy())] = (
            kth_neighbours["score"].to_numpy()
        )
        second_pass = _QueryBlock(
            ids, vectors, nearest, np.where(radius < np.inf, farthest, np.inf), radius
        )
        candidates = union_by_name(
            initial_top_k,
            _scan_pages(index.pages, geometry, second_pass, k, significance),
        )
        results.append(
            stage_step(
                top_k_per_query(candidates, ["query_id"], ["score", "vec_id"], k),
                "neighbours",
            )
        )
        release(initial_top_k)
    return attach_staged_tables(union_by_name(*results), *results)


def prune_candidate_pairs(
    queries: list[np.ndarray],
    page: list[np.ndarray],
    radius: np.ndarray,
    significance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that no test rejects as being more than ``radius`` apart.

    Both inputs are lists of column blocks. After d of D dimensions, the partial distance is compared with
    radius sqrt(d / D) (1 + significance / sqrt(d)).
    """
    dimensions = sum(block.shape[1] for block in page)
    dims_read = 0
    partial_sums = np.zeros((len(radius), len(page[0])), np.float32)
    pairs = None
    for query_block, page_block in zip(queries, page):
        dims_read += page_block.shape[1]
        limit = radius**2 * min(
            dims_read / dimensions * (1 + significance / math.sqrt(dims_read)) ** 2, 1
        )
        query_sq_norms, page_sq_norms = (
            (1 - _SINGLE_ROUNDING) * squared_norms(block)
            for block in (query_block, page_block)
        )
        if pairs is None:
            partial_sums += (
                query_sq_norms[:, None]
                + page_sq_norms
                - 2 * (query_block @ page_block.T)
            )
            within_limit = ~_exceeds_limit(partial_sums, limit[:, None])
            if within_limit.mean() < _DENSE_SHARE or dims_read == dimensions:
                pairs = np.nonzero(within_limit)
                partial_sums = partial_sums[within_limit]
        else:
            query, candidate = pairs
            partial_sums += (
                query_sq_norms[query]
                + page_sq_norms[candidate]
                - 2 * np.einsum("ij,ij->i", query_block[query], page_block[candidate])
            )
            within_limit = ~_exceeds_limit(partial_sums, limit[query])
            pairs = (query[within_limit], candidate[within_limit])
            partial_sums = partial_sums[within_limit]
    return pairs


def _exceeds_limit(partial_sums: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Return a mask of the sums above ``limit``. Sums that overflowed float32 are inconclusive and are not flagged."""
    return (limit < partial_sums) & (partial_sums < np.inf)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    non_null = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), vector
    ).dropna()
    valid_vectors = non_null.filter(
        is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min(vector).alias("embedding"))


def _sample_vectors(
    df: DataFrame, num_rows: int, dimensions: int, config: IndexConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a seeded sample of ids and vectors. A hash pre-filter makes tasks send only about twice that many."""
    sample_size = max(config.sample_numbers // dimensions, _SAMPLE_ROWS_PER_LIST)
    sample_hash = F.pmod(F.xxhash64("vec_id", F.lit(config.seed)), F.lit(num_rows))
    sample = (
        df.filter(sample_hash < 2 * sample_size)
        .orderBy(sample_hash, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), as_matrix(sample["embedding"], dimensions)


def _build_pages(
    df: DataFrame, geometry: IndexGeometry, pages_per_list: np.ndarray
) -> DataFrame:
    dimensions = len(geometry.rotation)

    def assign_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_no = nearest_centroid(
                as_matrix(batch["embedding"], dimensions), geometry.centres
            )
            page = (
                mix_bits(batch["vec_id"].to_numpy().astype(np.uint64))
                % pages_per_list.astype(np.uint64)[list_no]
            )
            yield batch.append_column(
                "list_no", list_no.astype(np.int32)
            ).append_column("page", page.astype(np.int64))

    def pack_page(page: pa.Table) -> pa.Table:
        page = page.sort_by("vec_id")
        vectors = as_matrix(page["embedding"], dimensions)
        list_no = page["list_no"][:1]
        _, vector_no, counts = np.unique(
            vectors.view(f"V{8 * dimensions}"), return_inverse=True, return_counts=True
        )
        order = np.argsort(vector_no.ravel(), kind="stable")
        blocks = _column_blocks(
            vectors[order] @ geometry.rotation, list_no[0].as_py(), geometry
        )
        storage_dtype = (
            np.float32
            if pa.types.is_float32(page["embedding"].type.value_type)
            else np.float64
        )
        return pa.table(
            {
                "list_no": list_no,
                "vec_ids": [page["vec_id"].to_numpy()[order]],
                "earlier_copies": [concat_ranges(0, counts)],
                "blocks": [[block.tobytes() for block in blocks]],
                "originals": [vectors[order].astype(storage_dtype).tobytes()],
            }
        )

    assigned = df.mapInArrow(
        assign_pages, f"{df.schema.toDDL()}, list_no int, page bigint"
    )
    return assigned.groupBy("list_no", "page").applyInArrow(pack_page, _PAGES_SCHEMA)


def _column_blocks(
    rotated: np.ndarray, list_no: int, geometry: IndexGeometry
) -> list[np.ndarray]:
    """Split vectors into column blocks, as residuals from the list's centroid to limit float32 precision loss."""
    residuals = rotated - geometry.centres[list_no] @ geometry.rotation
    return [
        np.ascontiguousarray(block, np.float32)
        for block in np.split(residuals, geometry.cuts, axis=1)
    ]


def _calibrate_probes(
    pages: DataFrame,
    geometry: IndexGeometry,
    ids: np.ndarray,
    holdout: np.ndarray,
    config: IndexConfig,
) -> tuple[int, float]:
    """Return the minimum probe count that meets the target recall against an exact search, and its measured recall."""
    unbounded = np.full(len(ids), np.inf)
    ground_truth = _scan_pages(
        pages,
        geometry,
        _QueryBlock(ids, holdout, -unbounded, unbounded, unbounded),
        config.neighbours,
        math.inf,
    )
    neighbour_rows = (
        pages.select("list_no", F.explode("vec_ids").alias("vec_id"))
        .join(F.broadcast(ground_truth), "vec_id")
        .collect()
    )
    list_ranks = dict(
        zip(
            ids.tolist(),
            squared_distances(holdout, geometry.centres).argsort(axis=1).argsort(axis=1)
            + 1,
        )
    )
    required_probes = np.array(
        [list_ranks[row.query_id][row.list_no] for row in neighbour_rows]
        or [len(geometry.centres)]
    )
    probes = int(np.quantile(required_probes, config.recall, method="higher"))
    recall = float(np.mean(required_probes <= probes))
    logger.info(
        "probing %d of %d lists takes in %.3f of the pilots' neighbours",
        probes,
        len(geometry.centres),
        recall,
    )
    return probes, recall


def _add_probe_bounds(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray, probes: int
) -> Iterator[pa.RecordBatch]:
    """Add each query's squared distances to its ``nearest`` and ``farthest`` probed centroids, padded for rounding."""
    for batch in batches:
        for row_indices in split_into_chunks(np.arange(batch.num_rows), len(centres)):
            chunk = batch.take(row_indices)
            vectors = as_matrix(chunk["embedding"], centres.shape[1])
            probe_order = squared_distances(vectors, centres).argsort(axis=1)
            for name, rank in (
                ("nearest", 0),
                ("farthest", min(probes, len(centres)) - 1),
            ):
                bound = squared_norms(vectors - centres[probe_order[:, rank]]) * (
                    1 + _DOUBLE_ROUNDING
                )
                chunk = chunk.append_column(name, bound)
            yield chunk


def _scan_pages(
    pages: DataFrame,
    geometry: IndexGeometry,
    queries: _QueryBlock,
    k: int,
    significance: float,
) -> DataFrame:
    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(-queries.radius, k)
        rotated = queries.vectors @ geometry.rotation
        tolerance = _DOUBLE_ROUNDING * np.sqrt(squared_norms(queries.vectors))
        list_no = active_queries = None
        for page in (page for batch in batches for page in batch.to_struct_array()):
            if list_no != page["list_no"].as_py():
                list_no = page["list_no"].as_py()
                sq_distances = squared_norms(
                    queries.vectors - geometry.centres[list_no]
                )
                active_queries = np.flatnonzero(
                    (queries.since < sq_distances) & (sq_distances <= queries.until)
                )
            if not len(active_queries):
                continue
            ids, blocks, originals = _unpack_page(page, len(geometry.rotation), k)
            for chunk in split_into_chunks(active_queries, len(ids)):
                query_blocks = _column_blocks(rotated[chunk], list_no, geometry)
                query, candidate = prune_candidate_pairs(
                    query_blocks,
                    blocks,
                    tolerance[chunk] - top_k.floor[chunk],
                    significance,
                )
                query = chunk[query]
                for pairs in split_into_chunks(
                    np.flatnonzero(queries.ids[query] != ids[candidate]),
                    originals.shape[1],
                ):
                    diffs = queries.vectors[query[pairs]] - originals[candidate[pairs]]
                    top_k.offer(
                        query[pairs],
                        -np.sqrt(np.square(diffs).sum(axis=1)),
                        ids[candidate[pairs]],
                    )
        query, scores, ids = top_k.entries()
        yield pa.record_batch(
            {"query_id": queries.ids[query], "vec_id": ids, "score": -scores}
        )

    candidates = pages.mapInArrow(
        scan_partition, "query_id bigint, vec_id bigint, score double"
    )
    return top_k_per_query(candidates, ["query_id"], ["score", "vec_id"], k)


def _unpack_page(
    page: pa.StructScalar, dimensions: int, k: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Decode a page into its ids, column blocks and original vectors.

    Vectors with more than ``k`` earlier duplicates are dropped, since they cannot be in any query's top k.
    """
    ids = page["vec_ids"].values.to_numpy()
    is_candidate = page["earlier_copies"].values.to_numpy() <= k
    blocks = [
        np.frombuffer(block.as_buffer(), np.float32).reshape(len(ids), -1)[is_candidate]
        for block in page["blocks"]
    ]
    buffer = page["originals"].as_buffer()
    originals = np.frombuffer(
        buffer, f"f{buffer.size // (len(ids) * dimensions)}"
    ).reshape(len(ids), dimensions)
    return ids[is_candidate], blocks, originals[is_candidate]
