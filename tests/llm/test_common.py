import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.llm.common import exchange
from musterbook.llm.common.arrays import (
    rebatch_by_size,
    flag_possible_duplicates,
    tokenize_words,
    mix_bits,
)
from musterbook.llm.common.exchange import bucket_spans_per_hop, reduce_records
from musterbook.llm.common.tiles import assign_tiles
from musterbook.llm.common.union_find import connected_components, spanning_links
from tests.llm.support import find_connected_components, table


def test_rebatching_does_not_drop_or_split_rows():
    texts = ["x" * 300, None, "", "y" * 5000, *["z" * 100] * 20]
    batches = [
        pa.record_batch({"text": pa.array(texts[i : i + 3], pa.string())})
        for i in range(0, 24, 3)
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 1000)
    ]
    assert sum(rebatched, []) == texts
    assert [len(batch) for batch in rebatched] == [4, 7, 7, 6]


def test_tokenization_ignores_case_and_punctuation():
    words = tokenize_words(pa.array(["Élan, élan! D.o.g", None, " -- ", "dog"]))
    assert words.vocabulary.take(words.code).to_pylist() == [
        "élan",
        "élan",
        "dog",
        "dog",
    ]
    assert words.text.tolist() == [0, 0, 0, 3]


def test_flags_duplicate_hashes():
    hashes = np.array([5, 1, 5, 2, 9, 9, 9], np.uint64)
    assert flag_possible_duplicates(hashes).tolist() == [
        True,
        False,
        True,
        False,
        True,
        True,
        True,
    ]
    assert flag_possible_duplicates(hashes[:0]).tolist() == []


def test_spanning_links_point_to_minimum_node():
    nodes, roots = spanning_links((np.array([9, 4, 4, -2]), np.array([4, 7, 4, 3])))
    assert dict(zip(nodes, roots)) == {7: 4, 9: 4, 3: -2}


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2999, leaf) for leaf in range(2000, 2999)),
        *((rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(600)),
        (2**63 - 1, -(2**63)),
        (5000, 5000),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, edges, "one bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_edge_list_produces_no_components(spark):
    assert connected_components(table(spark, [], "one bigint, other bigint")).isEmpty()


@pytest.mark.parametrize(
    ("acquainted_from", "broadcast_bytes"), [(1000, 0), (40, 10**6)]
)
def test_tiles_are_bounded_and_cover_all_uncompared_pairs(
    spark, monkeypatch, acquainted_from, broadcast_bytes
):
    monkeypatch.setattr(
        "musterbook.llm.common.tiles.LARGEST_BROADCAST_BYTES", broadcast_bytes
    )
    rows = [("hot", member) for member in range(300)] + [
        ("cold", member) for member in range(300, 305)
    ]
    members = table(spark, rows, "name string, member int")
    tiles = defaultdict(list)
    for row in assign_tiles(
        members, ["name"], "member", 32, F.col("member") >= acquainted_from
    ).collect():
        tiles[row.tile].append(row.member)
    pairs = {pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)}
    assert pairs >= {
        (a, b)
        for (key_a, a), (key_b, b) in combinations(rows, 2)
        if key_a == key_b and a < acquainted_from
    }
    assert max(map(len, tiles.values())) < 100
    assert len(tiles) == (56 if acquainted_from == 1000 else 22)


@pytest.mark.parametrize("records", [10**6, 10**9, 17 * 10**12])
def test_packets_hold_hundreds_of_records_up_to_100_tb_scale(records):
    num_buckets = records // exchange.RECORDS_PER_BUCKET
    spans = [num_buckets, *bucket_spans_per_hop(num_buckets)]
    assert spans[-1] == 1 and len(spans) <= 4
    assert all(
        exchange.RECORDS_PER_BUCKET * next_span / span >= 480
        for span, next_span in pairwise(spans)
    )


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_records_with_same_key_are_reduced_together(spark, monkeypatch, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    record_dtype = np.dtype([("key", "u8"), ("id", "i8")])
    result_dtype = np.dtype([("id", "i8")])

    def emit_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield np.rec.fromarrays(
                [mix_bits(ids.astype(np.uint64) % 50), ids], dtype=record_dtype
            )

    def split_duplicates(records):
        records = np.sort(records, order=["key", "id"])
        is_first = np.isin(
            np.arange(len(records)), np.unique(records["key"], return_index=True)[1]
        )
        return records["id"][~is_first].view(result_dtype), records[is_first]

    actual = reduce_records(
        spark.range(0, 500, 1, 4),
        emit_records,
        split_duplicates,
        record_dtype,
        result_dtype,
        500,
    )
    assert Counter(row.id for row in actual.collect()) == Counter(range(50, 500))


def test_multi_hop_shuffle_does_not_duplicate_records_on_disk(spark, monkeypatch):
    record_dtype = np.dtype([("key", "u8"), ("id", "i8")])
    result_dtype = np.dtype([("passed_on", "i8")])

    def emit_records(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield np.rec.fromarrays(
                [mix_bits(ids.astype(np.uint64)), ids], dtype=record_dtype
            )

    def count_and_forward(records):
        return np.array([len(records)]).view(result_dtype), records

    def finalize(records):
        return np.empty(0, result_dtype), records

    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    actual = reduce_records(
        spark.range(0, 8000, 1, 2),
        emit_records,
        count_and_forward,
        record_dtype,
        result_dtype,
        8000,
        finalize,
    )
    query_outputs = [
        spark.read.parquet(folder)
        for folder in {file.rpartition("/")[0] for file in actual.inputFiles()}
    ]
    shuffled_counts = [
        df.agg(F.sum("passed_on")).first()[0] for df in query_outputs or [actual]
    ]
    assert sum(shuffled_counts) == 2 * 8000 and max(shuffled_counts) < 1.1 * 8000
