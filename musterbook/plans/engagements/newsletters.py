"""Build engagements from the general activity tracker, which lists an activity's participants in one cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import parse_free_date
from musterbook.functions.names import drop_doctor_titles
from musterbook.functions.text import drop_notes, each_piece, is_none_of, strip
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_clean_name
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.linking import link_source_mentions
from musterbook.sources.reports import Reports

# The statuses of activities that did not take place.
CANCELLED_STATUSES = ("Cancelled", "Canceled")


def newsletter_mentions(reports: Reports) -> DataFrame:
    """Return one mention per participant and activity, excluding activities cancelled by status or by rule."""
    rules = reports.rules
    tracker = reports["newsletters"]
    activities = rules.flag_listed(
        tracker, "cancelled_campaign", "campaign_name", "called_off"
    )
    valid_activities = activities.filter(
        is_none_of("status", *CANCELLED_STATUSES) & ~F.col("called_off")
    )
    entries = (
        valid_activities.withColumn(
            "engagement_date", parse_free_date("start_end_date", reports.settings.year)
        )
        .withColumn("entry", each_piece("athlete_s", ","))
        .withColumn("entry", drop_notes(strip("entry")))
    )
    participants = rules.correct(entries, "newsletter_name", "entry")
    participants = participants.withColumn("entry", drop_doctor_titles("entry"))
    return with_clean_name(participants, "entry", rules).select(
        *POSITION,
        "full_name",
        F.lit(labels.NEWSLETTER).alias("engagement_type"),
        F.col("campaign_name").alias("engagement_desc"),
        "engagement_date",
        "status",
        "department",
    )


def newsletter_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the participants of tracked activities to members, excluding cancelled activities."""
    return link_source_mentions(Reports.open(spark, data_dir), newsletter_mentions)
