"""Recompute evaluation metrics from each ML job's output and check that they match the reported metrics."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterbook.errors import ConvergenceError
from musterbook.plans.learning import convergence
from musterbook.plans.learning.cross_fitting import predict_out_of_fold
from musterbook.plans.learning.recommendations import recommend_campaigns
from musterbook.plans.learning.segments import SHARE_COLUMNS, assign_segments
from tests.support import to_multiset, run_reference_sql, make_export, query

_RAW_LEVELS_SQL = "SELECT file_id, row_no, investment_level FROM roster_current"


@pytest.fixture
def reported(spark, tmp_path):
    return lambda: spark.read.parquet(f"{tmp_path}/evaluation").first()


def test_out_of_fold_prediction_has_no_label_leakage(spark):
    def predict_first_row(first_label):
        label = F.when(F.col("id") == 0, first_label).otherwise(F.col("id") % 7 > 2)
        return (
            predict_out_of_fold(
                spark.range(0, 30, 1, 1), "id", label, [F.col("id") % 7]
            )
            .filter("id = 0")
            .first()
            .chances
        )

    assert predict_first_row(True) == pytest.approx(predict_first_row(False))


def test_too_few_labels_yield_uniform_probabilities(spark):
    predictions_df = predict_out_of_fold(
        spark.range(1), "id", F.lit(1), [F.col("id")], classes=3
    )
    assert predictions_df.first().chances == pytest.approx([1 / 3] * 3)


@pytest.mark.parametrize("mixes", [2, 5, 6])
def test_imbalanced_feature_vectors_leave_no_segment_empty(spark, mixes):
    rows = [
        tuple(float(index == mix) for index in range(6))
        for mix in [0] * 500 + list(range(mixes))
    ]
    assignments = (
        assign_segments(spark.createDataFrame(rows, list(SHARE_COLUMNS)))
        .distinct()
        .collect()
    )
    assert len(assignments) == mixes and {row.segment for row in assignments} == set(
        range(min(mixes, 5))
    )


def test_unconverged_fit_raises(spark, monkeypatch):
    monkeypatch.setattr(convergence, "MOST_ITERATIONS", 1)
    members_df = spark.range(200).select(
        *(F.rand(seed).alias(col_name) for seed, col_name in enumerate(SHARE_COLUMNS))
    )
    with pytest.raises(ConvergenceError, match="k-means"):
        assign_segments(members_df)


def reference_parse_signature_date(text):
    try:
        month, day, year = map(
            int, text.split("/") if text and text == text.strip() else ""
        )
        return date(year + 2000 if year < 100 else year, month, day)
    except ValueError:
        return None


def test_recommendations_beat_popularity_baseline(
    spark, medium_data, tmp_path, reported
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    signatures = run_reference_sql(
        medium_data,
        "flatten_grouped_report",
        "signer, campaign_name, first_associated_date",
    )
    for signer, campaign, raw_date in signatures:
        if signer and reference_parse_signature_date(raw_date):
            (
                history
                if reference_parse_signature_date(raw_date) < date(2025, 7, 1)
                else holdout
            )[signer].add(campaign)
    for signer, rank, campaign in recommend_campaigns(
        spark, medium_data, str(tmp_path)
    ).collect():
        recommendations[signer][campaign] = rank
    signer_counts = Counter(
        campaign for campaigns in history.values() for campaign in campaigns
    )
    assert recommendations.keys() == history.keys()
    for signer, ranks in recommendations.items():
        assert (
            sorted(ranks.values()) == [1, 2, 3, 4, 5]
            and ranks.keys() <= signer_counts.keys() - history[signer]
        )
    by_popularity = sorted(
        signer_counts, key=lambda campaign: (-signer_counts[campaign], campaign)
    )
    eval_signers = [signer for signer in history if holdout[signer] - history[signer]]
    hit_rate = np.mean(
        [
            bool(holdout[signer] & recommendations[signer].keys())
            for signer in eval_signers
        ]
    )
    baseline_campaigns = {
        signer: [title for title in by_popularity if title not in history[signer]][:5]
        for signer in eval_signers
    }
    baseline_hit_rate = np.mean(
        [
            not holdout[signer].isdisjoint(baseline_campaigns[signer])
            for signer in eval_signers
        ]
    )
    assert hit_rate >= baseline_hit_rate + 0.1
    assert tuple(reported()) == pytest.approx(
        (len(eval_signers), hit_rate, baseline_hit_rate)
    )


def test_recommendations_are_limited_to_unsigned_campaigns_from_training_period(
    spark, make_data
):
    rows = [
        ("Ana", "A", "1/1/25"),
        (None, "Big River", "1/1/25"),
        ("Bo", "A", "2/1/25"),
    ]
    rows += [(None, "New", "7/1/25"), ("Total",)]
    data_dir = make_data(
        petitions=make_export("full_name campaign_name first_associated_date", *rows)
    )
    assert to_multiset(recommend_campaigns(spark, data_dir)) == to_multiset(
        [("Bo", 1, "Big River")]
    )
