"""Tests that skewed keys (a third of all rows) are spread across partitions without Spark's own skew handling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from musterbook.operators import joins, lookups
from musterbook.plans.engagements.press import reconcile_appearances
from musterbook.plans.roster.changes import departed
from musterbook.sources import rules
from musterbook.sources.rules import Rules
from tests.support import to_multiset, count_shuffled_rows


def count_rows_per_partition(df, condition):
    """Count matching rows per partition, omitting zeros. Uses count_if to prevent predicate pushdown."""
    counts_df = df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count_if(F.expr(condition))
    )
    return [count for _, count in counts_df.collect() if count]


def is_balanced(counts, total):
    return sum(counts) == total and len(counts) >= 4 and max(counts) < total / 2


@pytest.fixture(scope="module")
def sides():
    """Left and right join inputs with skew on one or both sides, matched and unmatched keys, and null key columns."""
    key_counts = {
        ("both", 1): (150, 120),
        (None, None): (101, 3),
        ("left", None): (300, 0),
        (None, 2): (0, 300),
    }
    key_counts |= {("rare", i): (i % 3, i % 4) for i in range(24)} | {
        ("right", 1): (1, 250)
    }
    left, right = (
        [(*key, i) for key, counts in key_counts.items() for i in range(counts[side])]
        for side in (0, 1)
    )
    # Duplicate rows get the same salt, so the other grid cells for their key are missing a join side.
    left = left + [("copies", 0, 0)] * 250
    right = right + [("copies", 0, 0)] * 210
    return random.Random(1).sample(left, len(left)), right


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("most_keys", [2, 1000])
def test_grid_join_matches_nested_loop_join(
    unaided, sides, monkeypatch, how, most_keys
):
    monkeypatch.setattr(joins, "MOST_SALTED_KEYS", most_keys)
    left, right = sides
    expected = [
        (*left_row, right_row[2])
        for left_row in left
        for right_row in right
        if left_row[:2] == right_row[:2]
    ]
    matched_keys = {row[:2] for row in expected}
    expected += [
        (*row, None) for row in left if row[:2] not in matched_keys and how != "inner"
    ]
    expected += [
        (*row[:2], None, row[2])
        for row in right
        if row[:2] not in matched_keys and how == "full"
    ]
    dfs = (
        unaided.createDataFrame(rows, f"a string, b int, {value_col} int")
        for rows, value_col in zip(sides, "xy")
    )
    assert to_multiset(joins.grid_join(*dfs, ["a", "b"], how)) == Counter(expected)


@pytest.mark.parametrize("most_keys", [2, 1000])
def test_skew_anti_join_returns_unmatched_rows(unaided, sides, monkeypatch, most_keys):
    monkeypatch.setattr(joins, "MOST_SALTED_KEYS", most_keys)
    for left, right in (sides, sides[::-1], (sides[0], []), ([], sides[0])):
        dfs = (
            unaided.createDataFrame(rows, "a string, b int, x int")
            for rows in (left, right)
        )
        right_keys = {row[:2] for row in right}
        assert to_multiset(joins.skew_anti_join(*dfs, ["a", "b"])) == to_multiset(
            row for row in left if row[:2] not in right_keys
        )


@pytest.mark.parametrize(
    ("logged", "tracked"), [(10_000, 2), (2, 10_000), (1_000, 1_000), (0, 10_000)]
)
def test_skewed_undated_appearances_are_balanced_across_partitions(
    unaided, logged, tracked
):
    def make_appearances(hot_row_count, is_tracked):
        return unaided.range(0, 3 * hot_row_count + 9, 1, 2).selectExpr(
            "1L AS file_id",
            "id AS row_no",
            f"if(id < {hot_row_count}, 'Multiple', 'Name ' || id) AS full_name",
            "date(NULL) AS engagement_date",
            "'op-ed' AS placement_format",
            "string(NULL) AS status",
            f"{is_tracked} AS is_tracked",
        )

    reconciled_df = reconcile_appearances(
        make_appearances(logged, False).union(make_appearances(tracked, True))
    )
    assert is_balanced(
        count_rows_per_partition(reconciled_df, "full_name = 'Multiple'"),
        max(logged, 1) * tracked,
    )


@pytest.mark.parametrize("has_left", [True, False])
def test_hot_key_in_prior_roster_is_not_shuffled(unaided, has_left):
    name_exprs = (
        "if(id % 3 = 0, 'Ana', 'Name ' || id) AS first_name",
        "string(NULL) AS last_name",
    )
    prior_df = unaided.range(0, 30_000, 1, 8)
    current_df = unaided.range(int(has_left), 3)
    departed_df = departed(
        prior_df.selectExpr(*name_exprs), current_df.selectExpr(*name_exprs)
    )
    assert max(count_shuffled_rows(departed_df)) < 20_010
    counts = count_rows_per_partition(departed_df, "athlete_name = 'Ana'")
    assert is_balanced(counts, 10_000) if has_left else not counts
    assert departed_df.count() == 19_998 + sum(counts)


class TestAHundredThousandRules:
    NAMES = "CASE id % 4 WHEN 0 THEN 'Anonymous' WHEN 1 THEN 'Typo 7' WHEN 2 THEN if(id < 400, 'Typo ', 'N') || id END"

    def corrected(self, session):
        rule_exprs = (
            "id AS rule_id",
            "'full_name' AS kind",
            "'Typo ' || id AS original",
            "'Name ' || id AS corrected",
        )
        rule_set = Rules(session.range(100_000).selectExpr(*rule_exprs))
        return rule_set.correct(
            session.range(0, 80_000, 1, 8).selectExpr("id", f"{self.NAMES} AS v"),
            "full_name",
            "v",
        )

    def test_unmatched_rows_skip_join_and_hot_keys_are_balanced(self, unaided):
        corrected_df = self.corrected(unaided)
        shuffled_rows, shuffled_rules = sorted(count_shuffled_rows(corrected_df))[-2:]
        assert 20_100 <= shuffled_rows < 20_500 and 100_000 <= shuffled_rules < 100_010
        for condition in ("v = 'Anonymous'", "v IS NULL", "v = 'Name 7'"):
            assert is_balanced(
                count_rows_per_partition(corrected_df, condition), 20_000
            )

    def test_broadcast_and_saturated_filter_give_same_result(
        self, spark, unaided, monkeypatch
    ):
        monkeypatch.setattr(lookups, "MOST_WORDS", 10)
        names = (
            ["Anonymous", "Name 7", f"Name {i}" if i < 400 else f"N{i}", None]
            for i in range(80_000)
        )
        expected = to_multiset(
            (i, candidates[i % 4]) for i, candidates in enumerate(names)
        )
        assert (
            to_multiset(self.corrected(unaided))
            == to_multiset(broadcast_df := self.corrected(spark))
            == expected
        )
        assert not count_shuffled_rows(broadcast_df)
