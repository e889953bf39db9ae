"""Build engagements from media appearances in the press log, the op-ed tracker and the outreach sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import parse_free_date, quarter_label
from musterbook.functions.names import expand_shared_surname
from musterbook.functions.text import each_piece, replace_first, strip
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import grid_join
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_clean_name
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.campaigns import outreach_press_rows
from musterbook.plans.engagements.linking import link_source_mentions
from musterbook.sources.reports import Reports
from musterbook.workspace import stage

_APPEARANCE_KEY = ("full_name", "engagement_date", "placement_format")


def union_press_sources(reports: Reports) -> DataFrame:
    """Union the per-person rows of the press log and op-ed tracker (flagged ``is_tracked``), and clean the names."""
    tracker_df = _get_tracked_opeds(reports).withColumn("is_tracked", F.lit(True))
    press_log_df = _get_logged_placements(reports).withColumn(
        "is_tracked", F.lit(False)
    )
    return with_clean_name(
        union_by_name(press_log_df, tracker_df), "full_name", reports.rules
    )


def reconcile_appearances(appearances: DataFrame) -> DataFrame:
    """Full outer join the press log and tracker rows from ``union_press_sources``. The input should be staged.

    Each row carries its ``source_table`` and source position. An op-ed found in both is attributed to the press log.
    """
    press_log_df = appearances.filter("NOT is_tracked").select(
        *_APPEARANCE_KEY, "status", F.struct(*POSITION).alias("logged")
    )
    tracker_df = appearances.filter("is_tracked").select(
        *_APPEARANCE_KEY, F.struct(*POSITION).alias("tracked")
    )
    joined_df = grid_join(press_log_df, tracker_df, _APPEARANCE_KEY, "full").withColumn(
        "origin", F.coalesce("logged", "tracked")
    )
    source_table = (
        "if(logged IS NULL, 'form_responses', 'press_placements') AS source_table"
    )
    return joined_df.selectExpr(source_table, "origin.*", *_APPEARANCE_KEY, "status")


def get_reconciled_appearances(reports: Reports) -> DataFrame:
    """Return all appearances, each tagged with its ``source_table``."""
    outreach_df = outreach_press_rows(reports).withColumn(
        "source_table", F.lit("campaign_contacts")
    )
    return union_by_name(
        reconcile_appearances(stage(union_press_sources(reports), "press")), outreach_df
    )


def press_mentions(reports: Reports) -> DataFrame:
    """Return one mention per person and appearance. An op-ed in both the press log and the tracker counts once."""
    return to_press_mentions(get_reconciled_appearances(reports))


def to_press_mentions(appearances: DataFrame) -> DataFrame:
    """Convert appearances to the mention schema shared by all sources."""
    return appearances.select(
        *POSITION,
        "full_name",
        F.lit(labels.PRESS).alias("engagement_type"),
        F.col("placement_format").alias("engagement_desc"),
        "engagement_date",
        "status",
        quarter_label("engagement_date").alias("quarter_label"),
    )


def is_tracked_oped() -> Column:
    """Return a predicate matching op-ed form responses from athletes."""
    return F.expr("form_name = 'oped' AND member_type = 'Athlete'")


def get_story_mentions(reports: Reports) -> DataFrame:
    """Return the press mentions that are stories. The op-ed tracker has none, so reconciliation is skipped."""
    press_log_df = with_clean_name(
        _get_logged_placements(reports), "full_name", reports.rules
    )
    appearances = union_by_name(press_log_df, outreach_press_rows(reports))
    return to_press_mentions(
        appearances.filter(F.col("placement_format") == labels.STORY_FORMAT)
    )


def press_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile media appearances from the three sources, and link them to members."""
    return link_source_mentions(Reports.open(spark, data_dir), press_mentions)


def _get_logged_placements(reports: Reports) -> DataFrame:
    year = reports.settings.year
    return (
        reports["press_placements"]
        .filter("placement_date IS NOT NULL")
        .withColumn(
            "placement_date",
            replace_first("placement_date", f"Late {year}", f"December {year}"),
        )
        .withColumn("engagement_date", parse_free_date("placement_date", year))
        .withColumn("piece", each_piece("member_s", ";"))
        .withColumn("piece", strip("piece"))
        .withColumn("full_name", F.explode_outer(expand_shared_surname("piece")))
        .select(*POSITION, *_APPEARANCE_KEY, "status")
    )


def _get_tracked_opeds(reports: Reports) -> DataFrame:
    opeds = reports["form_responses"].filter(is_tracked_oped())
    return opeds.select(
        *POSITION,
        F.col("person_name").alias("full_name"),
        parse_free_date("activity_date", reports.settings.year).alias(
            "engagement_date"
        ),
        F.lit(labels.OPED_FORMAT).alias("placement_format"),
    )
