"""Shuffle and reduce large numbers of small records by hash key.

A corpus has far more k-mers or band keys than rows. As Spark rows they would take several times their raw size,
so they are shuffled in packets: one binary value per input chunk and key bucket.

With many buckets, packets would shrink to one record each. A chunk is therefore split into at most ``FAN_OUT`` packets,
each covering a range of buckets. A combiner merges a bucket's worth of packets for one range and repartitions them into
narrower ranges, until each range is a single bucket. One shuffle hop handles half a billion records, two handle 500
billion, and three handle any corpus.

Every hop leaves a copy of its records on disk until the query ends. The buckets are therefore processed in as many
passes as a full shuffle would need hops. Each pass rereads the input as a separate query, so the disk holds at most one
copy.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from musterbook.llm.common.arrays import is_run_start
from musterbook.llm.common.frames import stage_step
from musterbook.operators.columns import union_by_name
from musterbook.operators.partitions import shuffle_partitions
from musterbook.workspace import attach_staged_tables

RECORDS_PER_BUCKET = 500_000
FAN_OUT = 1024
BUCKETS_PER_TASK = 16

# Key bits kept in addition to the bucket id, so the collision rate is independent of corpus size.
KEY_BITS = 40

Producer = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]
Reducer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def reduce_records(
    rows: DataFrame,
    producer: Producer,
    reducer: Reducer,
    record_dtype: np.dtype,
    result_dtype: np.dtype,
    estimated_records: int,
    final_reducer: Reducer | None = None,
) -> DataFrame:
    """Group records by key and stage the results of ``reducer`` as bigint columns.

    ``reducer`` runs on each chunk, in each combiner and on each bucket. It returns its results and the few
    records that still need to be combined with other chunks, so hot keys are mostly reduced map-side.

    Args:
        rows: The input to ``producer``.
        producer: Converts a task's batches into chunks of records.
        reducer: Converts records into results and the records to forward.
        record_dtype: The record dtype, with a uniformly distributed uint64 ``key`` field.
        result_dtype: The result dtype. All fields must be integers.
        estimated_records: The approximate record count, used to choose the number of buckets.
        final_reducer: Replaces ``reducer`` for the final per-bucket reduction.
    """
    num_buckets = max(
        shuffle_partitions(rows), math.ceil(estimated_records / RECORDS_PER_BUCKET)
    )
    key_bits = min(KEY_BITS, 63 - num_buckets.bit_length())
    buckets_per_pass = math.ceil(num_buckets / len(bucket_spans_per_hop(num_buckets)))
    first_span, *later_spans = bucket_spans_per_hop(buckets_per_pass)

    def reduce_and_pack(
        records: np.ndarray, span: int, source_id: int
    ) -> list[pa.RecordBatch]:
        """Reduce records and pack the output for the next hop.

        A range has as many combiners as buckets. Within a range, all records from one source go to the same combiner.
        """
        results, forwarded = reducer(records)
        combiner_ids = (
            forwarded["key"] >> np.uint64(key_bits)
        ) % buckets_per_pass // span * span + source_id % span
        result_buckets = (
            source_id
            + np.arange(len(results))
            * min(buckets_per_pass, FAN_OUT)
            // max(len(results), 1)
        ) % buckets_per_pass
        return [
            _pack_records(forwarded, combiner_ids, finished=False),
            _pack_records(results, result_buckets, finished=True),
        ]

    def map_partition(
        batches: Iterable[pa.RecordBatch], pass_index: int
    ) -> Iterator[pa.RecordBatch]:
        for records in producer(batches):
            records["key"] %= np.uint64(num_buckets << key_bits)
            if buckets_per_pass < num_buckets:
                records = records.compress(
                    records["key"] // np.uint64(buckets_per_pass << key_bits)
                    == pass_index
                )
            if len(records):
                yield from reduce_and_pack(
                    records, first_span, int(records["key"].sum()) % buckets_per_pass
                )

    def make_combiner(span: int) -> Callable[[pa.Table], pa.Table]:
        def combine(packets: pa.Table) -> pa.Table:
            finished = packets["finished"].to_numpy()
            combiner_id = packets["bucket"][0].as_py()
            repacked = pa.Table.from_batches(
                reduce_and_pack(
                    _unpack_records(packets["content"].filter(~finished), record_dtype),
                    span,
                    combiner_id,
                )
            )
            return pa.concat_tables(
                [repacked, packets.filter(finished).cast(repacked.schema)]
            )

        return combine

    def group_by_bucket(packets_df: DataFrame) -> GroupedData:
        num_tasks = buckets_per_pass // BUCKETS_PER_TASK
        return (
            packets_df.repartition(num_tasks, "bucket")
            if num_tasks > shuffle_partitions(rows)
            else packets_df
        ).groupBy("bucket")

    def reduce_bucket(packets: pa.Table) -> pa.Table:
        finished = packets["finished"].to_numpy()
        bucket_results, _ = (final_reducer or reducer)(
            _unpack_records(packets["content"].filter(~finished), record_dtype)
        )
        results = np.concatenate(
            [
                bucket_results,
                _unpack_records(packets["content"].filter(finished), result_dtype),
            ]
        )
        return pa.table(
            {name: results[name].astype(np.int64) for name in result_dtype.names}
        )

    def build_pass(pass_index: int) -> DataFrame:
        # Sort so that a retried task produces the same chunks regardless of input row order.
        sorted_df = rows.sortWithinPartitions(*rows.columns)
        packets_df = sorted_df.mapInArrow(
            partial(map_partition, pass_index=pass_index),
            "bucket bigint, finished boolean, content binary",
        )
        for span in later_spans:
            packets_df = group_by_bucket(packets_df).applyInArrow(
                make_combiner(span), packets_df.schema
            )
        return group_by_bucket(packets_df).applyInArrow(
            reduce_bucket, ", ".join(f"`{name}` bigint" for name in result_dtype.names)
        )

    result_dfs = [
        stage_step(build_pass(pass_index), "reduced-records")
        for pass_index in range(math.ceil(num_buckets / buckets_per_pass))
    ]
    return attach_staged_tables(union_by_name(*result_dfs), *result_dfs)


def bucket_spans_per_hop(num_buckets: int) -> list[int]:
    """Return the number of buckets a packet spans at each hop, using the fewest hops with roughly equal fan-out."""
    hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_buckets)
    fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= num_buckets)
    return [fan_out**hop for hop in reversed(range(hops))]


def _pack_records(
    records: np.ndarray, bucket: np.ndarray, finished: bool
) -> pa.RecordBatch:
    """Serialize records into one row per bucket.

    Records are stored as byte planes (all first bytes, then all second bytes, and so on), which compresses well.
    All-zero planes after the first are omitted, and a bitmask header marks the planes that are present.
    """
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(is_run_start(bucket[order]))
    used_bits = np.array(
        [tuple(np.bitwise_or.reduce(records[name]) for name in records.dtype.names)],
        records.dtype,
    )
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    used_planes = used_bits.view(np.uint8) > 0
    used_planes[0] = True
    mask = np.packbits(used_planes).tobytes()
    payloads = [
        mask + record_bytes.take(indices, axis=0).T[used_planes].tobytes()
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int64),
            "finished": np.full(len(starts), finished),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_records(payloads: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    parts = [np.empty((0, kind.itemsize), np.uint8)]
    mask_size = math.ceil(kind.itemsize / 8)
    for payload in payloads:
        packet = np.frombuffer(payload.as_buffer(), np.uint8)
        used_planes = np.flatnonzero(np.unpackbits(packet[:mask_size]))
        planes = packet[mask_size:].reshape(len(used_planes), -1)
        parts.append(np.zeros((planes.shape[1], kind.itemsize), np.uint8))
        parts[-1].T[used_planes] = planes
    return np.concatenate(parts).view(kind).ravel()
