"""Near-duplicate detection by cosine similarity, prefiltered with int8-quantized dot products.

A unit vector x is approximated by x', an int8 code times a scale, with known error e = |x - x'|. By Cauchy-Schwarz,
x.y <= x'.y' + e(x) + e(y) + e(x) e(y). Only pairs whose bound reaches the threshold are verified in double precision,
so the result matches an exact all-pairs comparison. The cost is quadratic in group size and is split into tiles
distributed evenly across executors; groups are intended to be clusters or classes. Each vector is quantized once for
the prefilter, and only its code is shuffled to the tiles. Full vectors go only to tiles where they may have a match.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.arrays import concat_bytes
from musterbook.llm.common.frames import stage_step
from musterbook.llm.common.tiles import assign_tiles
from musterbook.llm.common.union_find import connected_components, spanning_links
from musterbook.operators.joins import salted_join

_TILE_POINT_KEYS = ["tile", "slice", "point"]
_MAX_INT8 = 127
_ROWS_PER_CHUNK = 256
_MAX_CHUNK_ELEMENTS = 2_000_000

# float32 represents every integer up to this limit, so a fast floating-point product of codes is exact below it.
_FLOAT32_EXACT_LIMIT = 2**24

# Safety margin well above the float64 rounding error in computing a bound.
_ROUNDING_TOLERANCE = 1e-9


class Quantized(NamedTuple):
    """Unit vectors with their int8 ``codes``, per-vector ``scale`` and quantization ``error`` norm."""

    units: np.ndarray | None
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def take(self, indices: np.ndarray) -> "Quantized":
        return Quantized(*(None if field is None else field[indices] for field in self))


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    group: str | None = "label",
    tile_size: int = 2048,
) -> DataFrame:
    """Group near-duplicates by ``embedding``, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Rows are linked if they have the same ``group`` value (when set), the same dimensions and a cosine similarity of at
    least ``threshold``. Each connected component is identified by its lowest id, which is the one kept. Rows with a
    null group are never linked, nor are vectors that are null, empty, zero or contain a null or non-finite element.
    Duplicate rows link to each other. Rows with a null id are linked as usual but never kept.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    label = F.col(group) if group else F.lit(0)
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.unhex(F.sha2(F.to_json(F.struct(label.alias("label"), vector)), 256))
    hashed = vectors.select(
        "vec_id", label.alias("label"), vector, F.when(is_valid, digest).alias("digest")
    )

    agg_exprs = [F.first(name).alias(name) for name in ("label", "embedding")]
    agg_exprs += [F.count("*").alias("copies"), F.min("vec_id").alias("first_id")]
    deduplicated = (
        hashed.filter(F.col("digest").isNotNull()).groupBy("digest").agg(*agg_exprs)
    )
    points = stage_step(
        deduplicated.withColumn("point", F.monotonically_increasing_id()), "vectors"
    )
    tile_links = stage_step(
        _compare_within_tiles(points, threshold, tile_size), "compared"
    )

    roots = connected_components(
        tile_links.filter("point != linked_to").select("point", "linked_to")
    ).toDF("point", "root")
    degrees = tile_links.groupBy("point").agg(F.sum("links").alias("links"))
    point_stats = points.join(roots, "point", "left").join(degrees, "point", "left")
    point_stats = point_stats.selectExpr(
        "digest",
        "first_id",
        "coalesce(root, point) AS root",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    point_stats = stage_step(point_stats, "described")
    component_ids = point_stats.groupBy("root").agg(F.min("first_id").alias("name"))
    assignments = salted_join(point_stats, component_ids, ["root"], F.col("digest"))
    component_id = F.coalesce("name", "vec_id")
    return salted_join(
        hashed.select("vec_id", "digest"), assignments, ["digest"], F.col("vec_id")
    ).select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def quantize(vectors: np.ndarray) -> Quantized:
    """Normalize finite, non-zero vectors and quantize them to int8 with a per-vector scale."""
    max_scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(max_scaled, axis=1)
    unit_vectors = max_scaled / norms[:, None]
    codes = np.rint(max_scaled * _MAX_INT8).astype(np.int8)
    scale = 1 / (_MAX_INT8 * norms)
    return Quantized(
        unit_vectors,
        codes,
        scale,
        np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1),
    )


def cosine_upper_bounds(left: Quantized, right: Quantized) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair of left and right vectors."""
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_INT8**2 <= _FLOAT32_EXACT_LIMIT
        else np.float64
    )
    bounds = (left.codes.astype(dtype) @ right.codes.astype(dtype).T) * np.outer(
        left.scale, right.scale
    )
    return (
        bounds + np.outer(1 + left.error, 1 + right.error) - (1 - _ROUNDING_TOLERANCE)
    )


def _compare_within_tiles(
    points: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return, per tile and linked ``point``, its link count (including duplicates) and a point in its component."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        codes = np.frombuffer(
            concat_bytes(tile["code"].combine_chunks()), np.int8
        ).reshape(tile.num_rows, -1)
        quantized = Quantized(
            None, codes, tile["scale"].to_numpy(), tile["error"].to_numpy()
        )
        is_candidate = np.zeros(tile.num_rows, bool)
        for left_idx, right_idx in _candidate_pairs(tile, quantized, threshold):
            is_candidate[left_idx] = is_candidate[right_idx] = True
        return tile.select(_TILE_POINT_KEYS).filter(is_candidate)

    def verify_tile(tile: pa.Table) -> pa.Table:
        point_ids = tile["point"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        vectors = quantize(
            tile["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(tile.num_rows, -1)
        )
        link_counts = np.zeros(tile.num_rows, np.int64)
        forest = spanning_links()
        for pairs in _candidate_pairs(tile, vectors, threshold):
            left_idx, right_idx = _filter_pairs_by_cosine(
                threshold, vectors.units, *pairs
            )
            np.add.at(link_counts, left_idx, copy_counts[right_idx])
            np.add.at(link_counts, right_idx, copy_counts[left_idx])
            forest = spanning_links(forest, (left_idx, right_idx))
        linked_to = point_ids.copy()
        linked_to[forest[0]] = point_ids[forest[1]]
        return pa.table(
            {"point": point_ids, "links": link_counts, "linked_to": linked_to}
        ).filter(link_counts > 0)

    encode_udf = F.arrow_udf(
        _encode_quantized, "code binary, scale double, error double"
    )
    encoded = points.select(
        "point",
        "label",
        F.size("embedding").alias("dimensions"),
        encode_udf("embedding").alias("coded"),
    )
    tiles = assign_tiles(encoded, ["label", "dimensions"], "point", tile_size).select(
        *_TILE_POINT_KEYS, "coded.*"
    )
    candidates = tiles.groupBy("tile").applyInArrow(
        prefilter_tile, tiles.select(*_TILE_POINT_KEYS).schema
    )
    candidate_vectors = candidates.join(
        points.select("point", "copies", "embedding").hint("merge"), "point"
    )
    return candidate_vectors.groupBy("tile").applyInArrow(
        verify_tile, "point bigint, links bigint, linked_to bigint"
    )


def _encode_quantized(vectors: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    codes = np.empty(len(vectors), object)
    scale = np.empty(len(vectors))
    error = np.empty(len(vectors))
    for indices in (np.flatnonzero(lengths == length) for length in np.unique(lengths)):
        matrix = vectors.take(indices).flatten().to_numpy().reshape(len(indices), -1)
        _, group_codes, scale[indices], error[indices] = quantize(matrix)
        codes[indices] = np.fromiter(map(np.ndarray.tobytes, group_codes), object)
    return pa.StructArray.from_arrays(
        [pa.array(codes, pa.binary()), scale, error], ["code", "scale", "error"]
    )


def _candidate_pairs(
    tile: pa.Table, vectors: Quantized, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row indices, one from each of the tile's slices, whose upper bound reaches the threshold."""
    slices = tile["tile"][0].as_py()
    left_idx, right_idx = (
        np.flatnonzero(tile["slice"].to_numpy() == slices[side])
        for side in ("first", "second")
    )
    right_vectors = vectors.take(right_idx)
    for chunk_idx in np.split(
        left_idx, range(_ROWS_PER_CHUNK, len(left_idx), _ROWS_PER_CHUNK)
    ):
        is_candidate = (
            cosine_upper_bounds(vectors.take(chunk_idx), right_vectors) >= threshold
        )
        if slices["first"] == slices["second"]:
            is_candidate &= chunk_idx[:, None] < right_idx
        row, column = np.nonzero(is_candidate)
        yield chunk_idx[row], right_idx[column]


def _filter_pairs_by_cosine(
    threshold: float,
    unit_vectors: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose double-precision cosine similarity is at least the threshold."""
    is_match = np.zeros(len(left_idx), bool)
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // unit_vectors.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        is_match[chunk] = (
            np.einsum(
                "ij,ij->i",
                unit_vectors[left_idx[chunk]],
                unit_vectors[right_idx[chunk]],
            )
            >= threshold
        )
    return left_idx[is_match], right_idx[is_match]
