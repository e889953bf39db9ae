"""Near-duplicate detection with SimHash, using a range join on the popcounts of fingerprint segments.

Flipping a bit changes one segment's popcount by one, so the Manhattan distance between two popcount vectors is a
lower bound on the fingerprints' Hamming distance. A range join over multiple grids finds all candidate pairs within
the threshold, and each is then verified by exact Hamming distance. There are no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from musterbook.llm.common.arrays import release_memory
from musterbook.llm.common.frames import (
    content_hash,
    select_id_and_text,
    stage_step,
    unwrap_row,
    wrap_row,
)
from musterbook.llm.common.tiles import assign_tiles, link_within_tiles
from musterbook.llm.common.union_find import Links, connected_components, spanning_links
from musterbook.operators.joins import salted_join
from musterbook.workspace import release

HASH_SEED = 42

# Popcounts of wider segments concentrate around their mean, which makes them less selective.
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS

GRIDS_AT_ONCE = 16

_SEGMENT_MASK = 2**SEGMENT_BITS - 1
_EQUAL_COUNTS_PROBABILITY = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
_FALSE_CANDIDATES_PER_CELL = 256
_SHINGLES_PER_CHUNK = 100_000
_LINKS_PER_CHUNK = 1_000_000


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` per input row.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and a component's id is its minimum doc id.
    Null and empty texts have fingerprint zero and are linked as usual. Duplicate rows get the same result.
    Rows with a null id are also linked; a component with only null ids has a null ``component_id``. Texts are
    never truncated.
    """
    hashed_docs = select_id_and_text(docs).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = stage_step(hashed_docs, "fingerprints")
    points = stage_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "points",
    )
    roots = connected_components(
        link_similar_fingerprints(points, max_distance, tile_size)
    ).toDF("fingerprint", "root")
    with_roots = points.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = stage_step(with_roots, "rooted")
    release(points)
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = salted_join(
        with_roots, component_ids, ["root"], F.col("fingerprint")
    ).select("fingerprint", "component_id")
    return salted_join(
        fingerprints, components, ["fingerprint"], F.col("doc_id")
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, one is chosen deterministically. Rows with a null id are dropped.
    """
    canonical_ids = (
        simhash_components(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_docs = wrap_row(
        docs, doc_id=F.col("doc_id").cast("bigint"), content=content_hash(docs)
    ).join(canonical_ids, "doc_id", "semi")
    return unwrap_row(
        canonical_docs.groupBy("doc_id").agg(F.min_by("row", "content").alias("row"))
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle is treated as one shingle.
    """

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = (
                _simhash(text.as_py() or b"", shingle_words)
                for text in texts.cast(pa.large_binary())
            )
            yield pa.array(fingerprints, pa.int64())
        release_memory()

    return simhash(text)


def link_similar_fingerprints(
    points: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return links with the same connected components as all ``fingerprint`` pairs within ``max_distance`` bits.

    Grids are processed in batches, and the accumulated links are contracted to one per point between batches, so
    disk usage does not grow with the number of grids.
    """
    grids = grid_axes(points.count(), max_distance)
    first_batch, *remaining_batches = np.split(
        grids, range(GRIDS_AT_ONCE, len(grids), GRIDS_AT_ONCE)
    )
    links = _links_in_grids(points, first_batch, max_distance, tile_size)
    for grid_batch in remaining_batches:
        links = _links_in_grids(points, grid_batch, max_distance, tile_size).union(
            connected_components(links)
        )
    return links


def _links_in_grids(
    points: DataFrame, grids: np.ndarray, max_distance: int, tile_size: int
) -> DataFrame:
    with_counts = points.select(
        "fingerprint", segment_counts(F.col("fingerprint")).alias("counts")
    )
    with_grids = with_counts.select(
        "*", F.posexplode(F.lit(grids)).alias("grid", "axes")
    )
    cells = with_grids.select(
        "fingerprint",
        "counts",
        "grid",
        F.col("counts").bitwiseAND(F.col("axes")).alias("cell"),
    )
    tiles = assign_tiles(cells, ["grid", "cell"], "fingerprint", tile_size)
    return link_within_tiles(
        tiles,
        ["fingerprint", "counts"],
        partial(_range_join, max_distance=max_distance),
    )


def segment_counts(bits: Column) -> Column:
    """Return each segment's popcount, unary-encoded at that segment's bit offset.

    With this encoding, the Manhattan distance between two vectors is the popcount of their XOR.
    """

    def add_segment(acc: Column, bit_offset: Column) -> Column:
        count = F.bit_count(
            F.call_function("shiftright", bits, bit_offset).bitwiseAND(_SEGMENT_MASK)
        )
        unary = F.call_function("shiftleft", F.lit(1).cast("bigint"), count) - 1
        return acc.bitwiseOR(F.call_function("shiftleft", unary, bit_offset))

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63), F.lit(SEGMENT_BITS)),
        F.lit(0).cast("bigint"),
        add_segment,
    )


def grid_axes(points: int, max_distance: int) -> np.ndarray:
    """Return a bitmask of partitioning axes per grid, so that vectors within the distance share at least one cell.

    Such vectors differ on at most ``max_distance`` axes. Axes are assigned to blocks round-robin, with one grid for
    each way to exclude that many blocks. The block count grows with the point count to limit false positives.
    """
    if not 0 <= max_distance <= SEGMENTS - 2:
        raise ValueError(f"max_distance must lie between 0 and {SEGMENTS - 2}")
    for n_blocks in range(max_distance + 2, SEGMENTS + 1):
        if (
            points
            * _EQUAL_COUNTS_PROBABILITY ** (SEGMENTS * (1 - max_distance / n_blocks))
            <= _FALSE_CANDIDATES_PER_CELL
        ):
            break
    axis_masks = [
        _SEGMENT_MASK << bit_offset for bit_offset in range(0, 64, SEGMENT_BITS)
    ]
    block_masks = [sum(axis_masks[block::n_blocks]) for block in range(n_blocks)]
    return np.array(
        [sum(masks) for masks in combinations(block_masks, n_blocks - max_distance)],
        np.uint64,
    ).view(np.int64)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_words = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_words + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLES_PER_CHUNK]
            for shift in range(shingle_words)
        )
        hashes = np.array(
            [
                xxh64_intdigest(shingle, HASH_SEED)
                for shingle in map(b" ".join, zip(*shifted_words))
            ],
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _range_join(
    points: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Links:
    """Compare each point with those 1, 2, ... rows after it in the same tile, vectorized across all tiles."""
    fingerprints = points["fingerprint"].to_numpy()
    counts = points["counts"].to_numpy()
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    left_idx, step = np.arange(points.num_rows), 1
    link_chunks, n_buffered = [], 0

    def filter_by_distance(values: np.ndarray, idx: np.ndarray) -> np.ndarray:
        return idx[
            np.bitwise_count((values[idx] ^ values[idx + step]).view(np.uint64))
            <= max_distance
        ]

    while len(left_idx := left_idx[left_idx + step < tile_end[left_idx]]):
        match_idx = filter_by_distance(
            fingerprints, filter_by_distance(counts, left_idx)
        )
        link_chunks.append((fingerprints[match_idx], fingerprints[match_idx + step]))
        n_buffered += len(match_idx)
        if n_buffered > _LINKS_PER_CHUNK:
            link_chunks = [spanning_links(*link_chunks)]
            n_buffered = 0
        step += 1
    return spanning_links(*link_chunks)
