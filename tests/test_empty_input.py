"""Jobs must handle a year with no exports, even those that iterate, train models or compute statistics at runtime."""

import pytest

from musterbook.cli import batch_jobs


@pytest.mark.parametrize(
    "name",
    [
        "approx_campaign_overlap",
        "identity_clusters",
        "member_influence_rank",
        "predict_member_departure",
        "recommend_campaigns",
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, name):
    assert batch_jobs()[name](spark, empty_data).count() == 0
