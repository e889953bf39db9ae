import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from musterbook.llm.jobs import stratified_shards
from musterbook.llm.sharding import interleave_into_shards, write_shards
from tests.llm.support import get_executed_plan, read_stored_rows, table
from tests.support import to_multiset

ROWS = "doc_id bigint, source string, text string"
SIZES = {"web": 2000, "books": 700, None: 250, "rare": 53}


@pytest.fixture(scope="module")
def corpus():
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return [(doc_id, source, f"text {doc_id}") for doc_id, source in enumerate(sources)]


def assert_balanced_and_contiguous(sharded_rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots_by_shard[shard]) for shard in range(num_shards)} <= {
        len(sharded_rows) // num_shards,
        len(sharded_rows) // num_shards + 1,
    }


def test_every_shard_preserves_source_distribution(spark, corpus):
    sharded_rows = interleave_into_shards(table(spark, corpus, ROWS), 17).collect()
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(corpus)
    assert_balanced_and_contiguous(sharded_rows, 17)
    counts = Counter((row.shard, row.source) for row in sharded_rows)
    assert all(
        abs(counts[shard, source] - size / 17) < 2
        for shard in range(17)
        for source, size in SIZES.items()
    )
    first_shard_web_ids = [
        row.doc_id for row in sharded_rows if (row.shard, row.source) == (0, "web")
    ]
    assert max(first_shard_web_ids) - min(first_shard_web_ids) > 1500


def test_order_matches_sort_by_fractional_rank(spark, corpus):
    docs_df = table(spark, corpus, ROWS)
    hash_by_id = dict(docs_df.selectExpr("doc_id", "xxhash64(0, doc_id, 1L)").collect())
    ranked = []
    for source, size in SIZES.items():
        shuffled = sorted(
            (hash_by_id[doc_id], doc_id)
            for doc_id, doc_source, _ in corpus
            if doc_source == source
        )
        ranked += [((rank + 0.5) / size, *row) for rank, row in enumerate(shuffled)]
    shards = defaultdict(list)
    for position, (*_, doc_id) in enumerate(sorted(ranked)):
        shards[position * 7 // len(ranked)].append(doc_id)
    expected = [
        (doc_id, shard, slot)
        for shard, doc_ids in shards.items()
        for slot, doc_id in enumerate(doc_ids)
    ]
    assert to_multiset(
        interleave_into_shards(docs_df, 7).select("doc_id", "shard", "slot")
    ) == to_multiset(expected)


def test_empty_input_writes_no_shard_directories(spark, tmp_path):
    write_shards(
        interleave_into_shards(table(spark, [], ROWS), 4), f"{tmp_path}/shards"
    )
    assert (tmp_path / "shards/_SUCCESS").exists() and not list(
        tmp_path.glob("shards/shard=*")
    )


def test_order_depends_only_on_seed(spark, corpus, configure):
    baseline = to_multiset(interleave_into_shards(table(spark, corpus, ROWS), 5))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        to_multiset(
            interleave_into_shards(table(spark, corpus[::-1], ROWS, partitions=7), 5)
        )
        == baseline
    )
    assert (
        to_multiset(interleave_into_shards(table(spark, corpus, ROWS), 5, seed=1))
        != baseline
    )


@pytest.mark.parametrize("shards", [3, 40])
def test_edge_case_rows_are_all_assigned_to_shards(spark, shards):
    rows = [(1, "a", "x")] * 4 + [
        (1, "a", "y" * 10**6),
        (None, None, None),
        (None, None, None),
        (None, "", ""),
    ]
    conflicting_columns = {
        "slot": F.lit("old"),
        "key": F.create_map(F.lit("k"), F.lit(1)),
        "a.b": F.lit(2),
    }
    sharded = interleave_into_shards(
        table(spark, rows, ROWS).withColumns(conflicting_columns), shards
    )
    assert sharded.columns == [
        "doc_id",
        "source",
        "text",
        "key",
        "a.b",
        "shard",
        "slot",
    ]
    sharded = sharded.collect()
    assert to_multiset(row[:3] for row in sharded) == to_multiset(rows)
    assert_balanced_and_contiguous(sharded, shards)


def test_written_shards_are_in_slot_order(spark, corpus, tmp_path):
    write_shards(
        interleave_into_shards(table(spark, corpus, ROWS), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1001))


def test_job_computes_full_text_size_and_checksum_without_python_udfs(
    spark, small_data
):
    result_df = stratified_shards(spark, small_data)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_stored_rows(small_data, "documents", "doc_id", "text")
    ]
    sharded_rows = result_df.collect()
    assert to_multiset(row[:4] for row in sharded_rows) == to_multiset(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in texts
    )
    assert_balanced_and_contiguous(sharded_rows, 40)
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas")
    )
