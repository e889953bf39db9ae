"""Parse outreach sheets, which store campaign contacts, stories and op-eds in consecutive row ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import each_piece
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_clean_name
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.linking import link_source_mentions
from musterbook.sources.reports import Reports


def campaign_mentions(reports: Reports) -> DataFrame:
    """Return one mention per person in the contacts section. A cell may contain several names or a group name."""
    is_contact_row = F.col("row_no") < reports.settings.first_story_row
    contacts = reports["campaign_contacts"].filter(
        is_contact_row & F.col("first_name").isNotNull()
    )
    raw_name = F.concat_ws(" ", "first_name", "last_name")
    corrected_df = reports.rules.correct(
        contacts, "group_name", "first_name", otherwise=raw_name
    )
    exploded_df = corrected_df.withColumn("person", each_piece("first_name", ","))
    return with_clean_name(exploded_df, "person", reports.rules).select(
        *POSITION,
        "full_name",
        F.lit(labels.CAMPAIGN).alias("engagement_type"),
        F.col("social_campaign").alias("engagement_desc"),
        F.lit(None).cast("date").alias("engagement_date"),
    )


def outreach_press_rows(reports: Reports) -> DataFrame:
    """Return a story for each row after the contacts, plus an op-ed for listed authors in the op-ed section."""
    settings, rules = reports.settings, reports.rules
    is_story_row = F.col("row_no") >= settings.first_story_row
    stories = reports["campaign_contacts"].filter(
        is_story_row & F.col("first_name").isNotNull()
    )
    cleaned_df = with_clean_name(stories, "first_name", rules)
    is_oped = F.col("is_author") & (F.col("row_no") >= settings.first_oped_row)
    story = F.lit(labels.STORY_FORMAT)
    oped = F.lit(labels.OPED_FORMAT)
    formats = F.when(is_oped, F.array(story, oped)).otherwise(F.array(story))
    return rules.flag_listed(
        cleaned_df, "oped_author", "full_name", "is_author"
    ).select(*POSITION, F.explode(formats).alias("placement_format"), "full_name")


def campaign_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link campaign contacts to members."""
    return link_source_mentions(Reports.open(spark, data_dir), campaign_mentions)


def campaign_press_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stories and op-eds from the outreach sheets by row position."""
    return outreach_press_rows(Reports.open(spark, data_dir))
