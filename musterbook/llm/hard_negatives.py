"""Hard negative mining by exact inner-product search over shared candidate lists (MAXIMUS: Abuzaid et al., 2019).

Anchors are clustered by direction. If every member is within an angle b of its centroid, a candidate x at an angle a
from that centroid scores at most |x| cos(max(a - b, 0)) times the member's norm. Candidates are sorted by this upper
bound once per cluster, and all members scan the same list using matrix products. A member terminates early once the
bound falls below its current score threshold, which guarantees that no result is missed.

Candidates are searched in place: each task sorts and scans its own partition. The first pass finds the positives, and
the second finds the negatives within each positive's score range. How tightly the anchors cluster affects how early a
scan terminates, but never the result.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.frames import frugal, create_literal_df, stage_step
from musterbook.llm.common.ranking import (
    TopKCandidates,
    iter_query_blocks,
    top_k_per_query,
)
from musterbook.llm.common.vectors import (
    MAX_CHUNK_ELEMENTS,
    as_matrix,
    split_into_chunks,
    is_finite,
    kmeans,
    nearest_centroid,
)
from musterbook.operators.columns import union_by_name
from musterbook.workspace import release, stage_with_metrics, attach_staged_tables

ANCHORS_PER_CLUSTER = 64

# Number of candidates scored between early-termination checks.
STRIDE = 512

MAX_SCORE = 2**63 - 1

_NO_SCORE = -(2**63)
_FLOAT64_EXACT_LIMIT = 2.0**52

# Safety margin well above the float64 rounding error in an angle or its cosine.
_ROUNDING_TOLERANCE = 1e-6

_TRIPLETS_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Mining parameters. Scores are inner products of integer codes, so they are reproducible across machines.

    Attributes:
        positives: Number of top-scoring rows with the same label to pair with each anchor, excluding itself.
        negatives: Number of top-scoring rows with a different label to select per pair, within the score range.
        least_percent: Minimum score of a negative, as a percentage of the positive's score.
        most_percent: Maximum score of a negative, on the same scale. Rows above it are likely mislabelled positives.
        scale: Quantization scale. A component x is encoded as floor(scale * x).
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


class Coded(NamedTuple):
    """Quantized vectors with their integer ``codes``, stored as doubles, and the codes' L2 norms (``lengths``)."""

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.Table | pa.RecordBatch, dimensions: int, scale: int
    ) -> "Coded":
        codes = np.floor(scale * as_matrix(batch["embedding"], dimensions))
        return cls(
            batch["vec_id"].to_numpy(),
            batch["label"].to_numpy(),
            codes,
            np.linalg.norm(codes, axis=1),
        )

    def take(self, indices: np.ndarray) -> "Coded":
        return Coded(*(field[indices] for field in self))

    def angles_to(self, direction: np.ndarray) -> np.ndarray:
        """Return each row's angle to a unit vector. Zero vectors get angle 0, since they score 0 at any angle."""
        cosines = np.divide(
            self.codes @ direction,
            self.lengths,
            np.ones(len(self.ids)),
            where=self.lengths > 0,
        )
        return np.arccos(np.clip(cosines, -1, 1))


class SearchBatch(NamedTuple):
    """Top-``k`` queries per ``anchor`` for scores in [``least``, ``most``], with the same or a different label."""

    anchor: np.ndarray
    least: np.ndarray
    most: np.ndarray
    k: int
    same_label: bool


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    The input has ``vec_id``, ``label`` (any type) and ``embedding``. Rows are dropped if any of these is null or a
    component is null or non-finite. The rest are deduplicated by id, keeping the lowest label and vector. Shorter
    vectors are zero-padded, and empty and zero vectors score 0. Results are ranked by descending score, then ascending
    id; score magnitudes are clipped to ``MAX_SCORE``. A positive that scores below zero has an empty score range.
    Candidates are scanned twice per ``block_bytes`` of anchors, and these scans do not shuffle them.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding")
    valid_vectors = vectors.dropna(subset=["vec_id", "label"]).filter(
        is_finite(vector, sys.float_info.max / config.scale)
    )
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.min(F.struct("label", vector, is_anchor.alias("is_anchor"))).alias("row")
    )
    candidates = deduplicated.selectExpr(
        "bigint(vec_id) AS vec_id",
        "xxhash64(row.label) AS label",
        "row.embedding",
        "row.is_anchor",
    )
    with frugal(spark):
        candidates, metrics = stage_with_metrics(
            candidates,
            "candidates",
            dimensions=F.greatest(F.max(F.size(vector)), F.lit(1)),
        )
    bytes_per_anchor = F.lit(
        8 * metrics["dimensions"] + 16 * config.positives * config.negatives
    )
    triplet_dfs = [create_literal_df(spark, [], _TRIPLETS_SCHEMA)]
    for block in iter_query_blocks(
        candidates.filter("is_anchor"), "vec_id", bytes_per_anchor, block_bytes
    ):
        clusters = AnchorClusters(Coded.of(block, metrics["dimensions"], config.scale))
        triplet_dfs.append(
            stage_step(
                _build_triplets(candidates.drop("is_anchor"), clusters, config),
                "triplets",
            )
        )
    release(candidates)
    return attach_staged_tables(union_by_name(*triplet_dfs), *triplet_dfs)


class AnchorClusters:
    """A block of anchors clustered by direction. Each cluster's centroid and maximum member angle bound its scores."""

    def __init__(self, anchors: Coded):
        unit_vectors = anchors.codes / np.maximum(anchors.lengths, 1)[:, None]
        centroids = kmeans(
            unit_vectors, math.ceil(len(unit_vectors) / ANCHORS_PER_CLUSTER)
        )
        centroids[np.linalg.norm(centroids, axis=1) < _ROUNDING_TOLERANCE] = 1
        self.anchors = anchors
        self._cluster = nearest_centroid(unit_vectors, centroids)
        self._directions = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)

    def walk(
        self, candidates: Coded, queries: SearchBatch, top_k: TopKCandidates
    ) -> int:
        """Update ``top_k`` for each query, pruning candidates by upper bound. Return the number of scores computed."""
        num_scored = 0
        query_clusters = self._cluster[queries.anchor]
        for cluster in np.unique(query_clusters):
            active_idx = np.flatnonzero(query_clusters == cluster)
            members = self.anchors.take(queries.anchor[active_idx])
            direction = self._directions[cluster]
            min_angles = np.maximum(
                candidates.angles_to(direction)
                - members.angles_to(direction).max()
                - _ROUNDING_TOLERANCE,
                0,
            )
            bounds = candidates.lengths * (np.cos(min_angles) + _ROUNDING_TOLERANCE)
            candidate_idx = np.flatnonzero(
                np.isin(candidates.labels, members.labels) | (not queries.same_label)
            )
            candidate_idx = candidate_idx[np.argsort(-bounds[candidate_idx])]
            for start in range(0, len(candidate_idx), STRIDE):
                max_scores = (
                    self.anchors.lengths[queries.anchor[active_idx]]
                    * bounds[candidate_idx[start]]
                )
                if not len(
                    active_idx := active_idx[~(max_scores < top_k.floor[active_idx])]
                ):
                    break
                chunk = candidates.take(candidate_idx[start : start + STRIDE])
                for query_idx in split_into_chunks(active_idx, STRIDE):
                    self._offer(chunk, queries, query_idx, top_k)
                num_scored += len(active_idx) * len(chunk.ids)
        return num_scored

    def _offer(
        self,
        candidates: Coded,
        queries: SearchBatch,
        query_idx: np.ndarray,
        top_k: TopKCandidates,
    ) -> None:
        anchor_idx, inverse_idx = np.unique(
            queries.anchor[query_idx], return_inverse=True
        )
        members = self.anchors.take(anchor_idx)
        is_eligible = (
            members.labels[:, None] == candidates.labels
        ) == queries.same_label
        is_eligible &= members.ids[:, None] != candidates.ids
        scores = np.where(is_eligible, inner_products(members, candidates), _NO_SCORE)[
            inverse_idx
        ]
        in_range = (top_k.floor[query_idx, None] <= scores) & (
            scores <= queries.most[query_idx, None]
        )
        if np.count_nonzero(in_range) > 4 * queries.k * len(query_idx):
            in_range &= (
                scores
                >= np.partition(np.where(in_range, scores, _NO_SCORE), -queries.k)[
                    :, -queries.k, None
                ]
            )
        row, column = np.nonzero(in_range)
        top_k.offer(query_idx[row], scores[row, column], candidates.ids[column])


def inner_products(left: Coded, right: Coded) -> np.ndarray:
    """Compute exact pairwise inner products, using Python integers for the rare pairs where float64 might round."""
    products = left.codes @ right.codes.T
    if left.lengths.max() * right.lengths.max() < _FLOAT64_EXACT_LIMIT:
        return products.astype(np.int64)
    is_exact = np.outer(left.lengths, right.lengths) < _FLOAT64_EXACT_LIMIT
    scores = np.where(is_exact, products, 0).astype(np.int64)
    for row, column in zip(*np.nonzero(~is_exact)):
        exact_score = sum(
            int(x) * int(y) for x, y in zip(left.codes[row], right.codes[column])
        )
        scores[row, column] = min(max(exact_score, -MAX_SCORE), MAX_SCORE)
    return scores


def _build_triplets(
    candidates: DataFrame, clusters: AnchorClusters, config: MiningConfig
) -> DataFrame:
    unbounded = np.full(len(clusters.anchors.ids), MAX_SCORE)
    queries = SearchBatch(
        np.arange(len(unbounded)),
        -unbounded,
        unbounded,
        config.positives,
        same_label=True,
    )
    with frugal(candidates.sparkSession):
        pairs = _search_top_k(candidates, clusters, queries, config.scale).toArrow()
    anchor_idx = pairs["search"].to_numpy()
    scores = pairs["score"].to_numpy().astype(object)
    score_range = (
        -(-scores * config.least_percent // 100),
        scores * config.most_percent // 100,
    )
    min_scores, max_scores = (
        np.clip(bound, -MAX_SCORE, MAX_SCORE).astype(np.int64) for bound in score_range
    )
    queries = SearchBatch(
        anchor_idx, min_scores, max_scores, config.negatives, same_label=False
    )
    query_columns = {
        "search": np.arange(len(anchor_idx)),
        "anchor_id": clusters.anchors.ids[anchor_idx],
    }
    positive_columns = {
        "positive_id": pairs["vec_id"],
        "positive_score": pairs["score"],
    }
    positives = candidates.sparkSession.createDataFrame(
        pa.table(query_columns | positive_columns)
    )
    negatives = (
        _search_top_k(candidates, clusters, queries, config.scale)
        .join(F.broadcast(positives), "search")
        .drop("search")
    )
    return negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )


def _search_top_k(
    candidates: DataFrame, clusters: AnchorClusters, queries: SearchBatch, scale: int
) -> DataFrame:
    dimensions = clusters.anchors.codes.shape[1]

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(queries.least, queries.k)
        for batch in _coalesce_batches(batches, MAX_CHUNK_ELEMENTS // dimensions):
            clusters.walk(Coded.of(batch, dimensions, scale), queries, top_k)
        yield pa.record_batch(
            list(top_k.entries()), names=["search", "score", "vec_id"]
        )

    partition_results = candidates.mapInArrow(
        search_partition, "search bigint, score bigint, vec_id bigint"
    )
    return top_k_per_query(
        partition_results, ["search"], [F.desc("score"), "vec_id"], queries.k
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach ``min_rows``, since a longer sorted list lets a larger fraction be pruned."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
