"""Pairwise comparison within skewed groups, where one group may hold a third of all rows.

A hot group is split into slices of bounded size. Each pair of slices forms a tile, as does each slice with itself, and
a task holds one tile at a time. Tasks return counts or spanning edges, never the pairs they compared.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.arrays import is_run_start
from musterbook.llm.common.union_find import Links
from musterbook.operators.joins import row_as_value
from musterbook.workspace import stage_with_metrics

LARGEST_BROADCAST_BYTES = 4_000_000

_SALT_BUCKETS = 64


def crowds(
    rows: DataFrame, group: Sequence[str], max_group_size: int, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for hot groups, those with more than ``max_group_size`` rows."""
    stats_df = rows.groupBy(*group).agg(
        F.count("*").alias("_size"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return stats_df.filter(F.col("_size") > max_group_size).drop("_size")


def join_hot_group_stats(
    rows: DataFrame, stats_df: DataFrame, group: Sequence[str], member_col: str
) -> DataFrame:
    """Left join ``stats_df``, which has one row per hot group, onto ``rows``. Rows in other groups get nulls.

    Hot groups are rare, so the stats are broadcast if their measured size allows. Otherwise the join is salted to
    avoid skew.
    """
    stats_df, metrics = stage_with_metrics(
        stats_df,
        "crowds",
        size=F.sum(F.octet_length(F.to_json(row_as_value(stats_df)))),
    )
    if (metrics["size"] or 0) <= LARGEST_BROADCAST_BYTES:
        return rows.join(F.broadcast(stats_df), list(group), "left")
    replicated_df = stats_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    salted_df = rows.withColumn(
        "_lane", F.pmod(F.hash(member_col), F.lit(_SALT_BUCKETS))
    )
    return salted_df.join(replicated_df.hint("merge"), [*group, "_lane"], "left").drop(
        "_lane"
    )


def assign_tiles(
    rows: DataFrame,
    group: Sequence[str],
    member_col: str,
    slice_size: int,
    is_closed: Column | None = None,
) -> DataFrame:
    """Replicate each row once per ``tile`` it belongs to, and add its ``slice`` index.

    ``tile`` is a struct of the group columns and the ``first`` and ``second`` slice indices. Slices hold up to about
    ``slice_size`` rows. ``is_closed`` marks rows that do not need to be compared with each other. In a hot group they
    go into separate closed slices, which are paired only with the remaining open slices.
    """
    is_closed = F.lit(False) if is_closed is None else is_closed
    slice_counts = {
        "_open": F.ceil(F.count_if(~is_closed) / slice_size),
        "_closed": F.ceil(F.count_if(is_closed) / slice_size),
    }
    with_counts_df = join_hot_group_stats(
        rows, crowds(rows, group, slice_size, **slice_counts), group, member_col
    )
    with_counts_df = with_counts_df.fillna({"_open": 1, "_closed": 0})
    open_slices = F.col("_open")
    closed_slices = F.col("_closed")
    member_hash = F.xxhash64(member_col)
    in_closed_slice = is_closed & (closed_slices > 0)
    slice_index = F.when(
        in_closed_slice, open_slices + F.pmod(member_hash, closed_slices)
    ).otherwise(F.pmod(member_hash, open_slices))
    num_tiles = F.when(in_closed_slice, open_slices).otherwise(
        open_slices + closed_slices
    )
    other_slice = F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1)))
    tile = F.struct(
        *group,
        F.least("slice", "_other").alias("first"),
        F.greatest("slice", "_other").alias("second"),
    )
    paired_df = with_counts_df.withColumn("slice", slice_index).withColumn(
        "_other", other_slice
    )
    return paired_df.withColumn("tile", tile).drop("_open", "_closed", "_other")


def link_within_tiles(
    tiles_df: DataFrame,
    columns: Sequence[str],
    find_edges: Callable[[pa.RecordBatch, np.ndarray], Links],
) -> DataFrame:
    """Return the edges that ``find_edges`` finds within each tile.

    ``find_edges`` receives ``columns`` for a batch of complete tiles, along with the tile offsets. Tiles are batched
    because most have only one or two rows, too few to justify a call each.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            src, dst = find_edges(
                batch,
                np.append(
                    np.flatnonzero(is_run_start(batch["tile"].to_numpy())),
                    batch.num_rows,
                ),
            )
            yield pa.record_batch({"one": src, "other": dst})

    keyed_df = tiles_df.select(F.xxhash64("tile").alias("tile"), *columns)
    return (
        keyed_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, "one bigint, other bigint")
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align batches to tile boundaries, buffering each batch's last tile because it may continue in the next batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending
