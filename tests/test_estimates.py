"""Check approximate results against exact brute-force computations."""

import itertools
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from musterbook.definitions import build_sql_query
from musterbook.plans.summaries import sketches
from tests.support import to_multiset, query


@pytest.fixture(scope="module")
def signers(medium_data):
    """Map each (campaign, month) to its signers, including duplicates. None marks a rolled-up dimension."""
    sql = f"""SELECT f.campaign_name, date_trunc('month', exported_at)::DATE, signer
        FROM ({build_sql_query("flatten_grouped_report")}) f JOIN petitions USING (file_id, row_no) WHERE signer != ''"""
    signers_by_key = defaultdict(list)
    for campaign, month, signer in query(medium_data, sql):
        for key in itertools.product((campaign, None), (month, None)):
            signers_by_key[key].append(signer)
    return signers_by_key


def test_distinct_signers(spark, medium_data, signers, tmp_path):
    estimates = sketches.approx_distinct_signers(
        spark, medium_data, str(tmp_path)
    ).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*key, len(names)) for key, names in signers.items()
    )
    assert all(
        row.signers == pytest.approx(len(set(signers[row[:2]])), rel=0.03, abs=1)
        for row in estimates
    )
    assert spark.read.parquet(f"{tmp_path}/signer_sketches").count() == sum(
        None not in key for key in signers
    )


def test_campaign_overlap(spark, medium_data, signers):
    campaigns = {
        campaign: names
        for (campaign, month), names in signers.items()
        if campaign and not month
    }
    large_campaigns = sorted(
        (name, names)
        for name, names in campaigns.items()
        if len(names) * 200 >= len(signers[None, None])
    )
    exact = {
        (a, b, len(signers_a), len(signers_b)): len({*signers_a} & {*signers_b})
        / len({*signers_a, *signers_b})
        for (a, signers_a), (b, signers_b) in itertools.combinations(large_campaigns, 2)
    }
    estimates = {
        row[:4]: row.overlap
        for row in sketches.approx_campaign_overlap(spark, medium_data).collect()
    }
    assert estimates == pytest.approx(exact, abs=0.02)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    campaign_expr = "explode(filter(array('a', 'b', 'c'), (name, place) -> id % (place + 2) = 0)) AS campaign_name"
    exported_at_expr = "TIMESTAMP_NTZ'2025-05-31 23:59' AS exported_at"
    signatures_df = spark.range(600_000).selectExpr(
        campaign_expr, "string(id) AS signer", exported_at_expr
    )
    overlaps = {
        row[:2]: row.overlap
        for row in sketches.estimate_audience_overlaps(signatures_df).collect()
    }
    assert overlaps == pytest.approx(
        {("a", "b"): 1 / 4, ("a", "c"): 1 / 2, ("b", "c"): 1 / 6}, abs=0.02
    )
    counts = (
        sketches.estimate_distinct_signers(sketches.signer_sketches(signatures_df))
        .filter("month_start IS NULL")
        .collect()
    )
    expected = {"a": 300_000, "b": 200_000, "c": 150_000, None: 400_000}
    assert {row.campaign_name: row.signers for row in counts} == pytest.approx(
        expected, rel=0.03
    )


@pytest.mark.parametrize("data", ["medium_data", "messy_data"])
def test_social_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""SELECT relationship_tags, {", ".join(f"typed.{name}" for name in sketches.QUANTILE_METRICS)}
        FROM ({build_sql_query("social_metrics_typed")}) typed JOIN social_accounts USING (file_id, row_no)"""
    values = defaultdict(list)
    for tag, *metric_values in query(data_dir, sql):
        for metric, value in zip(sketches.QUANTILE_METRICS, metric_values):
            if value is not None:
                values[(tag or "").removeprefix('"').removesuffix('"'), metric].append(
                    value
                )
    estimates = sketches.approx_social_quantiles(spark, data_dir).collect()
    expected_counts = [
        (*key, pct, len(values[key])) for key in values for pct in sketches.PERCENTILES
    ]
    assert to_multiset(row[:4] for row in estimates) == to_multiset(expected_counts)
    for row in estimates:
        sorted_values = sorted(values[row[:2]])
        target_rank = row.value_count * row.pct / 100
        tolerance = 0.005 * row.value_count + 1
        assert row.estimate in sorted_values
        assert (
            bisect_left(sorted_values, row.estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(sorted_values, row.estimate) + tolerance
        )
