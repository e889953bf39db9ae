import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from musterbook.errors import SchemaError
from musterbook.operators import (
    columns,
    combinations,
    dedupe,
    joins,
    positions,
    windows,
)
from tests.support import to_multiset, count_shuffled_rows


def test_union_by_name_fills_missing_columns_but_rejects_type_mismatch(spark):
    date_df = spark.sql("SELECT DATE'2025-01-01' AS day, 1 AS a")
    string_df = spark.sql("SELECT 'TBD' AS day")
    assert to_multiset(
        columns.union_by_name(date_df.drop("day"), string_df)
    ) == to_multiset([(1, None), (None, "TBD")])
    with pytest.raises(SchemaError, match="day is date in one table and string"):
        columns.union_by_name(date_df, string_df)
    with pytest.raises(SchemaError, match="lacks the column.* a"):
        columns.union_by_name(date_df, date_df.drop("a"), same_columns=True)
    with pytest.raises(SchemaError, match="the sheet lacks the column.* b"):
        columns.rename_columns(date_df, {"b": "c"}, "the sheet")


@pytest.mark.parametrize("broadcast_limit", [2**63 - 1, -1])
def test_joins_are_null_safe(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "key string, x int")
    right = spark.createDataFrame(
        [("a", 4), ("a", 5), (None, 6), ("c", 7)], "key string, y int"
    )
    matched_rows = [("a", 1, 4), ("a", 1, 5), (None, 2, 6)]
    assert to_multiset(joins.join_on(left, right, ["key"], "left")) == to_multiset(
        [*matched_rows, ("b", 3, None)]
    )
    assert to_multiset(joins.skew_left_join(left, right, ["key"])) == to_multiset(
        [*matched_rows, ("b", 3, None)]
    )
    assert to_multiset(joins.left_anti_join(right, left, ["key"])) == to_multiset(
        [("c", 7)]
    )
    assert to_multiset(joins.left_semi_join(left, right, ["key"])) == to_multiset(
        [("a", 1), (None, 2)]
    )
    assert to_multiset(joins.left_anti_join(left, right, ["key"])) == to_multiset(
        [("b", 3)]
    )
    flagged_df = joins.with_match_flag(left, right, ["key"], "found")
    assert to_multiset(flagged_df) == to_multiset(
        [("a", 1, True), (None, 2, True), ("b", 3, False)]
    )


def test_salted_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_SALTED_KEYS", 3)
    df = spark.range(6000).selectExpr(
        "id", "nullif(if(id % 2 = 0, id % 10, id), 0) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(None, "n"), (2, "a"), (2, "b"), (8, "c"), (9, "d")], "key long, value string"
    )
    for how in ("left", "inner"):
        assert to_multiset(
            joins.salted_join(df, lookup_df, ["key"], F.col("id"), how)
        ) == to_multiset(df.join(lookup_df, "key", how))


def test_fill_nulls_from_fills_only_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (2, None)], "id int, name string")
    source_df = spark.createDataFrame(
        [(1, "Ana", "Ski")], "id int, name string, sport string"
    )
    filled_df = joins.fill_nulls_from(df, source_df, ["id"])
    assert to_multiset(filled_df) == to_multiset(
        [(1, "Ana", "Ski"), (1, "", "Ski"), (2, None, None)]
    )
    assert to_multiset(
        joins.fill_nulls_from(filled_df, source_df, ["id"])
    ) == to_multiset(filled_df)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure, hot_side):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = (
        joins.skew_left_join(skewed_df, counts_df, ["key"])
        if hot_side == "left"
        else joins.skew_left_join(counts_df, skewed_df, ["key"])
    )
    result_df = (
        joined_df.groupBy("key")
        .agg(F.max("value").alias("value"), F.max("count").alias("count"))
        .filter("count > 1")
    )
    assert [row["count"] for row in result_df.collect()] == [30_000]
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_and_last_use_sort_order_not_input_order(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")]
    df = spark.createDataFrame(rows, "k string, n int, v string")
    assert to_multiset(dedupe.keep_first(df, ["k"], ["n"])) == to_multiset(
        [("a", 1, None), (None, 3, "z")]
    )
    assert to_multiset(dedupe.keep_last(df, ["k"], ["n"])) == to_multiset(
        [("a", 2, "x"), (None, 4, "y")]
    )


def test_drop_last_rows_handles_gaps_in_row_numbers(spark):
    df = spark.createDataFrame(
        [(1, 900), (1, 1), (1, 50), (1, 7), (2, 1), (3, 1), (3, 2)],
        "file_id int, row_no int",
    )
    assert to_multiset(positions.drop_last_rows(df, 2)) == to_multiset([(1, 1), (1, 7)])
    assert to_multiset(positions.drop_last_rows(df, 0)) == to_multiset(df)


def test_number_rows_is_consecutive_across_sections(spark):
    numbered_rows = (
        positions.number_rows(spark.range(0, 1000, 1, 7), "x", section=F.col("id") % 3)
        .sort("x")
        .collect()
    )
    assert [row.x for row in numbered_rows] == list(range(1, 1001))
    assert [row.id % 3 for row in numbered_rows] == sorted(i % 3 for i in range(1000))
    assert len({row.id for row in numbered_rows}) == 1000


def test_number_rows_shuffles_only_totals_without_auto_broadcast(unaided):
    numbered_df = positions.number_rows(
        unaided.range(0, 1000, 1, 7), "x", section=F.col("id") % 3
    )
    assert max(count_shuffled_rows(numbered_df)) <= 7 * 3


@pytest.mark.parametrize("slicing", ["position", "range"])
def test_sliced_window_matches_native_window(spark, configure, slicing):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (key, row_no, rng.choice([None] * 40 + [1, 2, 3]))
        for key, size in (("hot", 400), ("one", 1), (None, 30))
        for row_no in rng.sample(range(-20, 900), size)
    ]
    df = spark.createDataFrame(rows, "key string, row_no long, value int")
    value, row_no = F.col("value"), F.col("row_no")
    if slicing == "position":
        sliced_df = windows.slice_by_position(df, width=8)
    else:
        sliced_df = windows.slice_by_range(df, ["key"], ["row_no"])
    assert sliced_df.filter("key = 'hot'").select(windows.SLICE).distinct().count() > 4
    result_df = windows.sliced_window(
        sliced_df,
        ["key"],
        ["row_no"],
        number=windows.row_number(),
        total=windows.running_sum(row_no),
        filled=windows.forward_fill(value),
        before=windows.sliced_lag(row_no),
        after=windows.sliced_lead(row_no),
        least=windows.group_minimum(value),
    )
    window_spec = Window.partitionBy("key").orderBy("row_no")
    native_exprs = (
        F.row_number(),
        F.sum(row_no),
        F.last(value, ignorenulls=True),
        F.lag(row_no),
        F.lead(row_no),
    )
    expected_df = df.select(
        "*",
        *(expr.over(window_spec) for expr in native_exprs),
        F.min(value).over(Window.partitionBy("key")),
    )
    assert to_multiset(result_df.drop(windows.SLICE)) == to_multiset(expected_df)


def test_pair_tiles_cover_each_pair_once_with_bounded_size(spark):
    groups = {"long": range(60), "short": range(3), "single": [1], None: [5, 6]}
    rows = [(name, item) for name, items in groups.items() for item in items]
    df = spark.createDataFrame(rows, "name string, item int")
    tiles_df = combinations.build_pair_tiles(df, ["name"], "item", block=8)
    expected = [
        (name, *pair)
        for name, items in groups.items()
        for pair in itertools.combinations(items, 2)
    ]
    assert to_multiset(
        combinations.explode_tile_pairs(tiles_df, "a", "b")
    ) == to_multiset(expected)
    assert tiles_df.agg(F.max(F.size("some"))).first()[0] <= 16


def test_report_grid_returns_cartesian_product(spark):
    row_labels_df = spark.createDataFrame([("a",), (None,)], "down string")
    assert to_multiset(
        combinations.report_grid(row_labels_df, spark.range(40))
    ) == to_multiset(itertools.product(["a", None], range(40)))
