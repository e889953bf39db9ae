import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterbook.errors import ConvergenceError
from musterbook.llm.common.arrays import code_points, window_hashes
from musterbook.llm.jobs import toxicity_scores
from musterbook.llm.subword_softmax import (
    BUCKET_BITS,
    NEUTRAL_WORDS,
    TOLERANCE,
    Bags,
    ProximalGradientSolver,
)
from musterbook.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import generate_text, read_stored_rows, table
from tests.support import to_multiset

# These insults are made up for the test.
INSULTS = ["grumblewort", "snaggletwit", "dunderclod"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, insults=INSULTS, num_words=100):
    return " ".join(
        [
            generate_text(seed, num_words),
            *random.Random(seed).choices(insults, k=num_words // 40),
        ]
    )


@pytest.fixture(scope="module")
def sample():
    return [
        (
            seed,
            generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 100),
            int(seed % 5 == 0),
        )
        for seed in range(250)
    ]


@pytest.fixture(scope="module")
def model(sample):
    return fit(
        pa.array([row[1] for row in sample]), np.array([row[2] == 1 for row in sample])
    )


def test_classifies_unseen_texts(model):
    assert (
        model.scores(
            pa.array([generate_toxic_text(seed) for seed in range(1000, 1100)])
        ).min()
        > 0.5
    )
    assert (
        model.scores(
            pa.array([generate_text(seed, seed % 200) for seed in range(1000, 1400)])
        ).max()
        < 0.3
    )


def test_detects_unseen_misspellings_via_shared_ngrams(model):
    misspelled = [
        generate_toxic_text(seed, ["GRUMBLEW0RT", "snagletwitt", "dunder-clods!"])
        for seed in range(1000, 1100)
    ]
    assert (model.scores(pa.array(misspelled)) >= 0.3).mean() > 0.9


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    text_with_toxic_suffix = f"{generate_text(1, 400_000)} {' '.join(INSULTS * 4000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_toxic_text(7)),
        (5, text_with_toxic_suffix),
        (6, generate_text(2, 50)),
        (6, generate_text(2, 50)),
    ]
    docs_df = table(spark, rows).withColumn("score", F.lit("other"))
    scored = score_toxicity(docs_df, model).drop("text").collect()
    expected = [(1, 0), (2, 0), (3, 0), (None, 1), (5, 1), (6, 0), (6, 0)]
    assert to_multiset((row.doc_id, row.predicted) for row in scored) == to_multiset(
        expected
    )
    assert len({row.score for row in scored if row.doc_id in (1, 2, 3)}) == 1
    assert to_multiset(drop_toxic(docs_df, model).drop("text")) == to_multiset(
        (doc_id, "other") for doc_id in (1, 2, 3, 6, 6)
    )


def test_nulls_duplicates_and_partitioning_do_not_change_model(spark, sample, model):
    docs = [row[:2] for row in sample * 2] + [
        (None, "stray"),
        (900, None),
        (901, "unrated"),
    ]
    labels = [row[::2] for row in sample] + [
        (0, 0),
        (None, 1),
        (900, 1),
        (901, None),
        (902, 1),
    ]
    trained_model = train_toxicity(
        table(spark, docs, partitions=5), table(spark, labels, LABELS_SCHEMA)
    )
    assert all(
        np.array_equal(actual, expected)
        for actual, expected in zip(trained_model, model)
    )


def test_training_sample_respects_row_and_byte_limits(spark, sample, monkeypatch):
    monkeypatch.setattr(
        "musterbook.llm.toxicity.fit", lambda texts, toxic, *_: (texts, toxic)
    )
    docs_df = table(spark, [row[:2] for row in sample])
    labels_df = table(spark, [row[::2] for row in sample], LABELS_SCHEMA)
    _, toxic = train_toxicity(docs_df, labels_df, TrainingConfig(sample_rows=20))
    assert (toxic.sum(), len(toxic)) == (20, 40)
    texts, _ = train_toxicity(docs_df, labels_df, TrainingConfig(sample_bytes=3000))
    assert 0 < len("".join(texts.to_pylist()).encode()) <= 6000
    long_texts = [(doc_id, "x" * 30_500) for doc_id in range(1000, 1040)]
    long_labels_df = table(
        spark, [(doc_id, 1) for doc_id, _ in long_texts], LABELS_SCHEMA
    )
    combined_inputs = docs_df.union(table(spark, long_texts)), labels_df.union(
        long_labels_df
    )
    assert (
        train_toxicity(*combined_inputs, TrainingConfig(sample_bytes=60_000))[1].sum()
        == 50
    )


def test_scores_preserve_class_prior_after_downsampling(spark):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", "'always the same' AS text", "int(id < 100) AS toxic"
    )
    model = train_toxicity(docs_df, docs_df, TrainingConfig(sample_rows=50))
    assert model.scores(pa.array(["always the same"]))[0] == pytest.approx(
        0.1, abs=0.01
    )


def test_scores_match_naive_ngram_loop(model):
    vectors = dict(zip(model.buckets.tolist(), model.vectors))
    for text in (
        f"{generate_text(1, 90)} dunderclod",
        generate_text(2, 30),
        "grumble snaggle",
    ):
        vector_sum = np.zeros(len(model.weights))
        for word in (f"<{word}>" for word in text.split()):
            for ngram in (
                word[start : start + width]
                for width in range(3, 7)
                for start in range(len(word) - width + 1)
            ):
                vector_sum += vectors.get(
                    int(window_hashes(code_points(ngram), len(ngram))[0])
                    >> 64 - BUCKET_BITS,
                    0,
                )
        clean, toxic = map(
            math.exp,
            vector_sum / (len(text.split()) + NEUTRAL_WORDS) @ model.weights
            + model.bias,
        )
        assert model.scores(pa.array([text]))[0] == pytest.approx(
            toxic / (clean + toxic), 1e-4
        )


def test_gradient_matches_finite_differences_and_solver_converges_to_optimum(sample):
    labels = np.array([row[2] == 1 for row in sample])
    rng = np.random.default_rng(1)
    bags = Bags.of(pa.array([row[1] for row in sample]))
    sample_weights = rng.uniform(1, 3, len(labels))
    solver = ProximalGradientSolver(
        bags, labels, sample_weights, rng.normal(size=4), most_steps=5000
    )
    solver.wake(np.arange(0, len(bags.buckets), 500))
    params = rng.normal(0, 0.5, len(solver.point))
    perturbations = 1e-6 * np.eye(len(params))
    numerical_gradient = [
        (
            solver.loss(sample_weights, params + delta)
            - solver.loss(sample_weights, params - delta)
        )
        / 2e-6
        for delta in perturbations
    ]
    assert solver.gradient(sample_weights, params) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
    solver.settle(sample_weights, decay=0.01)
    assert solver.steepest_slope(sample_weights) <= 0.01 * (1 + 2 * TOLERANCE)


def test_fit_raises_on_non_convergence(sample):
    with pytest.raises(ConvergenceError):
        fit(
            pa.array([row[1] for row in sample]),
            np.array([row[2] == 1 for row in sample]),
            TrainingConfig(most_steps=5),
        )


@pytest.mark.parametrize(
    ("texts", "toxic"), [([], []), (["calm"], [False]), (["", ""], [True, False])]
)
def test_degenerate_sample_still_produces_model(texts, toxic):
    scores = fit(pa.array(texts, pa.string()), np.array(toxic, bool)).scores(
        pa.array(["anything", None])
    )
    assert scores[0] == scores[1] == pytest.approx(0.5 if any(toxic) else 0, abs=0.01)


@pytest.mark.parametrize(("scale", "recall"), [("sf0.01", 2 / 3), ("sf0.1", 0.9)])
def test_job_accuracy_on_held_out_data(spark, medium_data, scale, recall):
    data_dir = str(Path(medium_data).with_name(scale))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_stored_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= recall * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 0] >= 20 * confusion_matrix[0, 1]


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    spark.read.parquet(f"{small_data}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, small_data)
    )
