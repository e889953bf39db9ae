"""Top-k search over all rows for each query.

Queries are processed in blocks of bounded size. Each block is sent to every task, so the searched rows are not
shuffled. Each task returns only its local top k, so disk usage does not grow with the number of blocks.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.workspace import release, stage_with_metrics


def iter_query_blocks(
    queries: DataFrame, key_col: str, row_size: Column, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield queries in blocks whose ``row_size`` sums to about ``block_bytes``. Rows with the same key share a block."""
    staged_df, metrics = stage_with_metrics(
        queries, "queries", size=F.zeroifnull(F.sum(row_size))
    )
    num_blocks = math.ceil(metrics["size"] / block_bytes)
    for block_index in range(num_blocks):
        if block := staged_df.filter(
            F.pmod(F.xxhash64(key_col), F.lit(num_blocks)) == block_index
        ).toArrow():
            yield block.sort_by(key_col)
    release(staged_df)


def top_k_per_query(
    df: DataFrame, query_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Merge per-task candidates into the global top ``k`` for each query, adding a 1-based ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*query_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


class TopKCandidates:
    """Track the ``k`` highest-scoring candidates for each of several searches, breaking ties by lowest id.

    ``floor`` is the minimum score a candidate needs in each search. It rises once that search has ``k`` candidates.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floor, self.k = min_scores.copy(), k
        self._scores = np.zeros((len(min_scores), k), min_scores.dtype)
        self._ids = np.zeros((len(min_scores), k), np.int64)
        self._is_taken = np.zeros((len(min_scores), k), bool)

    def offer(self, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge each candidate into the top k of its search. A candidate must be offered at most once per search."""
        meets_threshold = scores >= self.floor[search]
        candidates = (
            search[meets_threshold],
            scores[meets_threshold],
            ids[meets_threshold],
        )
        search, scores, ids = map(
            np.concatenate, zip(candidates, self.entries(np.unique(candidates[0])))
        )
        order = np.lexsort((ids, -scores, search))
        ranks = np.arange(len(order)) - np.searchsorted(search[order], search[order])
        top_indices = order[ranks < self.k]
        ranks = ranks[ranks < self.k]
        slots = search[top_indices], ranks
        self._scores[slots], self._ids[slots], self._is_taken[slots] = (
            scores[top_indices],
            ids[top_indices],
            True,
        )
        kth_indices = top_indices[ranks == self.k - 1]
        self.floor[search[kth_indices]] = scores[kth_indices]

    def entries(
        self, searches: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the search index, score and id of each retained candidate in ``searches`` (default: all)."""
        searches = np.arange(len(self.floor)) if searches is None else searches
        rows, ranks = np.nonzero(self._is_taken[searches])
        return (
            searches[rows],
            self._scores[searches[rows], ranks],
            self._ids[searches[rows], ranks],
        )
