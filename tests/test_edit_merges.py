"""Tests for shuffle and staging volume when merging manual edits into a large table."""

from musterbook.plans.engagements.combined import stage_candidate_mentions_and_roster
from musterbook.plans.merges.edits import review_edits_merge
from musterbook.sources.reports import Reports
from tests.support import (
    to_multiset,
    make_export,
    make_roster_export,
    count_shuffled_rows,
)


def test_merged_table_is_read_without_shuffle_on_first_run_and_rerun(
    unaided, make_data, tmp_path
):
    edits = [
        ("Ana", "newsletters_engagement", description, "Done")
        for description in ("Camp", "Fair")
    ]
    data_dir = make_data(
        roster_current=make_roster_export("Ana"),
        newsletters=make_export(
            "athlete_s campaign_name", ("Ana, Ivy", "Camp"), ("Ana", "Race")
        ),
        edited_engagements=make_export(
            "full_name engagement_type engagement_desc status", *edits
        ),
    )
    expected = [
        ("Camp", "Done", "reviewed"),
        ("Fair", "Done", "added"),
        ("Race", None, "source"),
    ]
    for _ in range(2):
        merged_df = review_edits_merge(unaided, data_dir, str(tmp_path))
        assert to_multiset(
            merged_df.select("engagement_desc", "status", "origin")
        ) == to_multiset(expected)
        assert count_shuffled_rows(merged_df) == []


def test_non_member_mentions_are_filtered_before_staging(spark, make_data):
    non_members = [
        [f"Guest {first}{second}"] for first in "abcdefghij" for second in "abcdefghij"
    ]
    data_dir = make_data(
        roster_current=make_roster_export("Ana"),
        gatherings=make_export("contact", *[["ana"]] * 3, *non_members),
    )
    mentions_df, _ = stage_candidate_mentions_and_roster(Reports.open(spark, data_dir))
    name_counts = to_multiset(mentions_df.select("full_name"))
    assert name_counts["Ana",] == 3 and name_counts.total() < 10
