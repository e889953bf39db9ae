from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from musterbook.llm import jobs
from musterbook.llm.__main__ import main
from musterbook.workspace import stage
from tests.llm.support import generate_text, table
from tests.llm.test_toxicity import generate_toxic_text


@pytest.fixture(scope="module")
def empty_corpus(small_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty corpus")
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}.parquet")[:0],
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = generate_text(1000, 30)
    texts = {
        doc_id: (
            generate_toxic_text(doc_id) if doc_id < 40 else generate_text(doc_id, 100)
        )
        for doc_id in range(200)
    }
    texts |= {
        200: texts[50],
        201: texts[51].replace(" ", "\n"),
        202: f"{generate_text(202, 80)} {item}",
        203: None,
        204: "",
    }
    texts[205] = generate_text(205, 20_000)
    rows = [
        (doc_id, text, [None, "web", "books"][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs = table(
        spark,
        [*rows, rows[60], (None, generate_text(999, 50), "web")],
        "doc_id bigint, text string, source string",
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["score", "row", "size", "copies", "similarity", "slot"], F.lit("own")
        )
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(5, 190)]
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_dtypes = docs.dtypes
    id_counts_by_stage = []
    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_batch_size = spark.conf.get(batch_size_key)
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, str(tmp_path)), name)
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert spark.conf.get(batch_size_key) == original_batch_size
    non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert non_toxic == Counter([*range(40, 206), 60, None])
    assert deduplicated == Counter([*range(40, 200), 202, 203, 205])
    assert decontaminated == deduplicated - Counter([202])
    assert set(mixed) <= set(decontaminated) and set(mixed.values()) == {1, 2}
    assert sharded == mixed
    assert docs.select("shard", "slot").distinct().count() == mixed.total()
    assert all(
        row.text == texts[row.doc_id] and row.copies == "own" for row in docs.collect()
    )


def test_pipeline_populates_all_shards(spark, small_data):
    shards = corpus_pipeline.run(spark, small_data)
    assert shards.columns == [
        *jobs.read_table(spark, small_data, "documents").columns,
        "shard",
        "slot",
    ]
    assert {row.shard for row in shards.collect()} == set(range(jobs.NUM_SHARDS))


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda job: job(spark.newSession(), empty_corpus).count(),
            [corpus_pipeline.run, *jobs.JOBS],
        )
    assert list(counts) == [0] * 14


def test_job_runs_from_command_line(spark, small_data, tmp_path):
    main(["source_mix", small_data, f"{tmp_path}/mix"])
    assert (
        spark.read.parquet(f"{tmp_path}/mix").count()
        == jobs.read_table(spark, small_data, "documents").count()
    )
