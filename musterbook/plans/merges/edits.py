"""Upsert manual edits into the stored member engagements, preserving rows absent from the edited list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.dedupe import keep_last
from musterbook.operators.joins import join_on, left_anti_join
from musterbook.operators.lookups import KeyFilter
from musterbook.operators.positions import EXPORT_ORDER
from musterbook.plans.cleaning.repairs import repair_engagements
from musterbook.plans.engagements.combined import stage_candidate_mentions_and_roster
from musterbook.plans.engagements.edited import edited_mentions
from musterbook.plans.engagements.linking import link_members
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.workspace import resolve_output_folder, release, quarantine_rows, stage

ENGAGEMENT_KEY = ("member_id", "engagement_type", "engagement_desc", "engagement_date")
_EDITABLE_COLUMNS = ("status", "department")


def build_initial_engagements(engagements: DataFrame) -> DataFrame:
    """Build the initial table by aggregating source engagements to one row per key."""
    deduplicated = engagements.groupBy(*ENGAGEMENT_KEY).agg(
        *(F.max(name).alias(name) for name in _EDITABLE_COLUMNS)
    )
    return deduplicated.withColumn("origin", F.lit("source"))


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate linked edits, keeping the most recently exported edit for each engagement."""
    df = edits.select(*ENGAGEMENT_KEY, *_EDITABLE_COLUMNS, *EXPORT_ORDER)
    return keep_last(df, ENGAGEMENT_KEY, EXPORT_ORDER).drop(*EXPORT_ORDER)


def get_upsert_rows(target: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the rows to insert or update. Edits can overwrite values with null but never delete rows."""
    stored = target.select(
        *ENGAGEMENT_KEY, F.struct(*_EDITABLE_COLUMNS, "origin").alias("stored")
    )
    origin = F.when(F.col("stored.origin") != "added", "reviewed").otherwise("added")
    merged = join_on(edits, stored, ENGAGEMENT_KEY, "left").withColumn("origin", origin)
    return merged.filter(
        ~F.col("stored").eqNullSafe(F.struct(*_EDITABLE_COLUMNS, "origin"))
    ).drop("stored")


def merge_edits(table: VersionedTable, edits: DataFrame) -> None:
    """Apply and replay staged edits. Stored rows are prefiltered by key so only possible matches are shuffled."""
    key = F.struct(*ENGAGEMENT_KEY)
    key_filter = KeyFilter.of(edits.select(key))

    def compute_changes(stored: DataFrame) -> DataFrame:
        return get_upsert_rows(
            key_filter.sift(stored.withColumn("key", key), "key"), edits
        )

    table.apply(compute_changes, full_copy=True)
    release(key_filter.table)


def review_edits_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the manually edited list into the stored member engagements, and return the updated table."""
    reports = Reports.open(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "review_edits_merge")
    table = VersionedTable(spark, f"{folder}/member_engagements", ENGAGEMENT_KEY)
    mentions, roster = stage_candidate_mentions_and_roster(reports)
    edited = stage(edited_mentions(reports, "exported_at"), "edited")
    unlinked = left_anti_join(edited, roster, ["full_name"])
    edits, *_ = run_concurrently(
        spark,
        lambda: stage(
            get_latest_edits(repair_engagements(link_members(edited, roster), reports)),
            "edits",
        ),
        lambda: table.start_with(
            build_initial_engagements(
                repair_engagements(link_members(mentions, roster), reports)
            )
        ),
        lambda: quarantine_rows(
            unlinked, f"{folder}/unlinked_edits", "edited row(s) name no member"
        ),
    )
    merge_edits(table, edits)
    return table.read()
