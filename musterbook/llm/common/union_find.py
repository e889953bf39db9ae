"""Local and distributed union-find.

The distributed version assigns each node to a partition (its owner) by hash and alternates two steps. *Union*: each
partition merges the sets connected by its nodes' edges. *Find*: each partition redirects the edges that end at its
nodes to their roots. A node's parent is the smallest node of its set in the same partition, and only that node points
to the root, so no task has to load all of a huge component (partition-aware components: Park, Park, Myaeng and Kang,
2016).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.arrays import mix_bits
from musterbook.llm.common.frames import frugal
from musterbook.operators.partitions import shuffle_partitions
from musterbook.workspace import release, stage_with_metrics

LINKS_PER_PARTITION = 500_000

Links = tuple[np.ndarray, np.ndarray]

_FOREST_SCHEMA = "node bigint, parent bigint, root bigint, node_owner bigint, parent_owner bigint, moved boolean"


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``edges_df`` must have two non-null bigint columns. The smallest node of each component is omitted from the output.
    Converges in about log n iterations, even for one long chain.
    """
    with frugal(edges_df.sparkSession):
        staged_df, edge_metrics = stage_with_metrics(
            edges_df.toDF("node", "parent"), "links", links=F.count("*")
        )
        union_find = _PartitionedUnionFind(
            max(
                shuffle_partitions(edges_df),
                math.ceil(edge_metrics["links"] / LINKS_PER_PARTITION),
            )
        )

        def apply_union(forest_df: DataFrame) -> DataFrame:
            return forest_df.groupBy("node_owner").applyInArrow(
                lambda edges: union_find.union(edges), _FOREST_SCHEMA
            )

        # The input edges are dense. Two unions before the first find leave each root with about one edge per partition.
        forest_df = apply_union(
            staged_df.mapInArrow(union_find.union_batches, _FOREST_SCHEMA)
        )
        while True:
            replicated_df = apply_union(forest_df).selectExpr(
                "*", "explode(array_distinct(array(node_owner, parent_owner))) AS owner"
            )
            compressed_df = replicated_df.groupBy("owner").applyInArrow(
                lambda edges: union_find.find(edges), _FOREST_SCHEMA
            )
            forest_df, forest_metrics = stage_with_metrics(
                compressed_df, "forest", moved=F.count_if("moved")
            )
            release(staged_df)
            staged_df = forest_df
            if not forest_metrics["moved"]:
                return forest_df.select("node", F.col("root").alias("component"))


def spanning_links(*edge_lists: Links) -> Links:
    """Reduce the edge lists to a spanning forest that links each node to the smallest node in its component."""
    src, dst = (
        np.concatenate(
            [np.empty(0, np.int64), *(edges[endpoint] for edges in edge_lists)]
        )
        for endpoint in (0, 1)
    )
    nodes, src, dst = _index_nodes(src, dst)
    root = _find_roots(len(nodes), src, dst)
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]


class _PartitionedUnionFind:
    """The per-partition union and find steps, for nodes hashed into ``num_partitions`` partitions."""

    def __init__(self, num_partitions: int):
        self.count = num_partitions

    def union_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run a map-side union before the first shuffle, leaving high-degree nodes with few edges per batch."""
        for batch in batches:
            yield from self.union(pa.table(batch)).to_batches()

    def union(self, edges: pa.Table) -> pa.Table:
        nodes, child, old_parent = _index_nodes(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        root = _find_roots(len(nodes), child, old_parent)
        parent = self._parents(nodes, np.arange(len(nodes)), root)
        non_root = np.flatnonzero(root != np.arange(len(nodes)))
        moved = np.full(len(non_root), (parent[child] != old_parent).any())
        return self._forest(
            nodes[non_root], nodes[parent[non_root]], nodes[root[non_root]], moved
        )

    def find(self, edges: pa.Table) -> pa.Table:
        """Compress paths and return only the edges that end in this partition.

        Edges that start in this partition are used to resolve roots, and always point to a smaller node id.
        """
        nodes, child, old_parent = _index_nodes(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        min_parent = np.arange(len(nodes))
        np.minimum.at(min_parent, child, old_parent)
        root = _compress_paths(min_parent)[old_parent]
        has_local_parent = edges["parent_owner"].to_numpy() == edges["owner"].to_numpy()
        parent = self._parents(nodes, child, root)
        moved = edges["moved"].to_numpy() | (parent != old_parent)
        return self._forest(nodes[child], nodes[parent], nodes[root], moved).filter(
            has_local_parent
        )

    def _owner(self, nodes: np.ndarray) -> np.ndarray:
        return (mix_bits(nodes.astype(np.uint64)) % np.uint64(self.count)).astype(
            np.int64
        )

    def _parents(
        self, nodes: np.ndarray, child: np.ndarray, root: np.ndarray
    ) -> np.ndarray:
        """Return each child's parent: the smallest child with the same root and partition.

        That smallest child, and any child in the root's partition, points directly to the root.
        """
        owner = self._owner(nodes)
        group_keys, group_index = np.unique(
            root * self.count + owner[child], return_inverse=True
        )
        min_child = np.full(len(group_keys), len(nodes))
        np.minimum.at(min_child, group_index, child)
        return np.where(
            (min_child[group_index] == child) | (owner[child] == owner[root]),
            root,
            min_child[group_index],
        )

    def _forest(
        self, node: np.ndarray, parent: np.ndarray, root: np.ndarray, moved: np.ndarray
    ) -> pa.Table:
        owners = {"node_owner": self._owner(node), "parent_owner": self._owner(parent)}
        return pa.table(
            {"node": node, "parent": parent, "root": root, **owners, "moved": moved}
        )


def _index_nodes(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and both endpoints of each edge as indices into them."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return nodes, indices[: len(src)], indices[len(src) :]


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        root = _compress_paths(root)
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _compress_paths(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent
