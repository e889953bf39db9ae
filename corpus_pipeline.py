"""Build training shards from raw documents.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet in the shared
directory and read back, so executor loss only recomputes part of the current stage.

Every stage processes full texts of any length, returns an empty DataFrame for empty input, and passes extra
columns through unchanged regardless of their names. Only the last stage adds columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm import jobs
from musterbook.llm.common.frames import stage_step, unwrap_row, wrap_row
from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.mixing import mix_sources, repeat_documents
from musterbook.llm.sharding import interleave_into_shards, write_shards
from musterbook.llm.simhash import drop_near_duplicates
from musterbook.llm.toxicity import drop_toxic
from musterbook.session import build_session
from musterbook.workspace import is_staged, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return stage_step(
        drop_toxic(
            docs, jobs.fit_toxicity_model(docs, sf_dir), jobs.TOXICITY_THRESHOLD
        ),
        "toxicity",
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Texts with no words form a single cluster. Rows with null IDs are dropped.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0-2 times to reach the target source weights by word count. Null counts as a source."""
    wrapped_df = wrap_row(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=jobs.word_count()
    )
    return unwrap_row(
        repeat_documents(
            mix_sources(
                wrapped_df, F.array("source"), F.col("size"), jobs.MIX_CONFIG
            ).documents
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates and rows with nulls.

    Existing columns with these names are overwritten.
    """
    return interleave_into_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        result_df = stage_fn(spark, docs, sf_dir)
        staged_df = (
            result_df if is_staged(result_df) else stage_step(result_df, stage_name)
        )
        release(docs)
        docs = staged_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder, which gets one folder per shard")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data), options.output)
