"""A bag-of-subwords toxicity classifier. See ``subword_softmax`` for the model.

The embeddings and softmax are trained jointly in NumPy on a bounded sample of labelled documents. Scoring uses the
full text of every document and requires no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.arrays import release_memory
from musterbook.llm.common.frames import (
    select_id_and_text,
    create_literal_df,
    stage_step,
)
from musterbook.llm.subword_softmax import SubwordModel, fit_softmax
from musterbook.operators.columns import union_by_name
from musterbook.workspace import release, stage_with_metrics


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        sample_rows: Maximum number of labelled documents per class to collect to the driver.
        sample_bytes: Maximum bytes of text per class. Whole documents are sampled in seeded order. Those exceeding
            the remaining budget are skipped, and those larger than a tenth of the limit are considered last.
        dimensions: Embedding size.
        most_steps: Maximum optimizer steps per fit. Failing to converge within this limit raises an error.
        seed: Random seed for sampling, the validation split and weight initialization.
    """

    sample_rows: int = 10_000
    sample_bytes: int = 12_000_000
    dimensions: int = 16
    most_steps: int = 50_000
    seed: int = 0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train a model on a sample of the documents whose ``doc_id`` appears in ``labels`` with ``toxic`` 0 or 1.

    Classes are weighted by their frequency among all labelled documents, so scores are comparable whether or not the
    sample limits are reached. Null ids, texts and labels are ignored. Duplicate rows count once, and conflicting
    labels resolve to toxic. If either class is missing, the model gives every text a score near 0.
    """
    docs = select_id_and_text(docs)
    deduped_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    metrics = {
        name: F.count_if(F.col("toxic") == label)
        for label, name in enumerate(("clean", "toxic"))
    }
    matched_labels, class_counts = stage_with_metrics(
        deduped_labels.join(docs.dropna(), "doc_id", "left_semi"), "labelled", **metrics
    )
    sample = _labelled_sample(docs, matched_labels, config)
    release(matched_labels)
    toxic_fraction = class_counts["toxic"] / max(
        class_counts["clean"] + class_counts["toxic"], 1
    )
    return fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy() == 1,
        config,
        toxic_fraction,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least ``threshold``, else 0.

    The score depends only on ``text``, which is never truncated. Null and empty texts score the same as a text with
    no known n-grams.
    """
    scored = docs.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_score_column(model) < threshold)


def fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
    toxic_fraction: float | None = None,
) -> SubwordModel:
    """Fit a model with classes reweighted to match ``toxic_fraction``, which defaults to the sample's own fraction."""
    if is_toxic.all() or not is_toxic.any():
        empty_vectors = np.empty((0, config.dimensions))
        return SubwordModel(
            np.empty(0, np.int64),
            empty_vectors,
            np.zeros((config.dimensions, 2)),
            np.array([10.0, 0]),
        )
    prior = toxic_fraction or is_toxic.mean()
    sample_weight = np.where(
        is_toxic, prior / is_toxic.mean(), (1 - prior) / (1 - is_toxic.mean())
    )
    model = fit_softmax(
        texts,
        is_toxic,
        sample_weight,
        config.dimensions,
        config.most_steps,
        config.seed,
    )
    release_memory()
    return model


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a stratified sample to the driver. Ids are sampled first so that only their texts are shuffled."""
    randomized_labels = labels.withColumn(
        "draw", F.xxhash64("doc_id", F.lit(config.seed))
    ).orderBy("draw")
    candidate_ids = union_by_name(
        *(
            randomized_labels.filter(F.col("toxic") == label).limit(config.sample_rows)
            for label in (0, 1)
        )
    )
    candidates = (
        docs.dropna()
        .join(F.broadcast(candidate_ids), "doc_id")
        .filter(F.octet_length("text") <= config.sample_bytes)
    )
    candidates = stage_step(
        candidates.groupBy("doc_id", "toxic", "draw").agg(F.min("text").alias("text")),
        "sample",
    )
    text_bytes = F.octet_length("text")
    candidate_sizes = candidates.select(
        text_bytes > config.sample_bytes / 10, "draw", "doc_id", "toxic", text_bytes
    )
    selected_ids, bytes_by_class = [], Counter()
    for *_, doc_id, label, n_bytes in sorted(candidate_sizes.collect()):
        if bytes_by_class[label] + n_bytes <= config.sample_bytes:
            bytes_by_class[label] += n_bytes
            selected_ids.append((doc_id,))
    selected_ids_df = F.broadcast(
        create_literal_df(docs.sparkSession, selected_ids, "doc_id bigint")
    )
    sample = (
        candidates.join(selected_ids_df, "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    release(candidates)
    return sample


def _score_column(model: SubwordModel) -> Column:
    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (pa.array(model.scores(texts)) for texts in batches)
        release_memory()

    return toxicity(F.col("text").cast("string"))
