"""Test what the query plans scan and what data they would shuffle or broadcast."""

import re

from pyspark.sql import functions as F

from musterbook.plans.engagements.campaigns import campaign_mentions
from musterbook.plans.engagements.linking import link, link_members
from musterbook.plans.engagements.petitions import signatures
from musterbook.plans.roster.build import member_roster
from musterbook.sources.reports import Reports
from musterbook.workspace import stage
from tests.support import (
    to_multiset,
    get_explain_output,
    get_shuffle_columns,
    count_shuffled_rows,
)


def get_table_scans(plan, table):
    """Return the pushed filters and the columns read for each scan of a table."""
    matches = re.findall(
        rf"{table}\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", plan
    )
    return [
        (filters, set(re.findall(r"(\w+):", schema))) for filters, schema in matches
    ]


def test_row_number_filter_is_pushed_down(spark, small_data):
    ((filters, _),) = get_table_scans(
        get_explain_output(campaign_mentions(Reports.open(spark, small_data))),
        "campaign_contacts",
    )
    assert "LessThan(row_no,99)" in filters


def test_petition_rows_are_shuffled_once_and_names_are_standardized_once(
    spark, small_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_explain_output(signatures(Reports.open(spark, small_data)))
    narrow_scan_columns, _ = sorted(
        (columns for _, columns in get_table_scans(plan, "petitions")), key=len
    )
    assert narrow_scan_columns == {"file_id", "row_no", "full_name"}
    assert sum("campaign_name" in columns for columns in get_shuffle_columns(plan)) == 1
    assert plan.count("initcap(") == 1


def test_link_spreads_hot_key_across_partitions_without_skew_config(unaided):
    name_expr = (
        "CASE id % 3 WHEN 0 THEN 'Anonymous' WHEN 1 THEN 'Name ' || id END AS full_name"
    )
    roster_df = unaided.range(2).selectExpr(name_expr, "string(id) AS member_id")
    linked_df = link(
        unaided.range(0, 30_000, 1, 2).selectExpr(name_expr, "id"), roster_df
    )
    partition_counts = (
        linked_df.groupBy("full_name", F.spark_partition_id().alias("task"))
        .count()
        .filter("count > 1")
        .collect()
    )
    hot_key_counts = [
        row["count"] for row in partition_counts if row.full_name == "Anonymous"
    ]
    assert (
        sum(hot_key_counts) == 10_000
        and len(hot_key_counts) >= 4
        and max(hot_key_counts) < 5_000
    )
    assert [row["count"] for row in partition_counts if row.full_name is None] == [
        5_000,
        5_000,
    ]


def test_building_roster_and_link_plans_triggers_no_spark_jobs(
    spark, small_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    reports = Reports.open(spark, small_data)
    spark.sparkContext.setJobGroup("planning", "no job should run")
    link(campaign_mentions(reports), member_roster(reports))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_staged_non_member_mentions_are_not_shuffled(unaided):
    mentions_df = unaided.range(5000).selectExpr(
        "'Name ' || nullif(id, 7) AS full_name", "id"
    )
    roster_df = unaided.range(200).selectExpr(
        "'Name ' || (id % 150) AS full_name", "string(id) AS member_id"
    )
    for link_fn in (link, link_members):
        linked_df = link_fn(stage(mentions_df, "mentions"), roster_df)
        assert max(count_shuffled_rows(linked_df)) < 500
        assert to_multiset(linked_df) == to_multiset(link_fn(mentions_df, roster_df))
