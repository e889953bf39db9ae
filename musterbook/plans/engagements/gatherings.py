"""Build engagements from appreciation event attendance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import drop_label
from musterbook.operators.positions import POSITION
from musterbook.plans.cleaning.names import with_clean_name
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.linking import link_source_mentions
from musterbook.sources.reports import Reports


def gathering_mentions(reports: Reports) -> DataFrame:
    """Return one mention per guest, with the event title as its description. Guest lists have no dates."""
    guests = reports["gatherings"].filter(F.col("contact").isNotNull())
    return with_clean_name(guests, "contact", reports.rules).select(
        *POSITION,
        "full_name",
        F.lit(labels.GATHERING).alias("engagement_type"),
        drop_label("event_name").alias("engagement_desc"),
    )


def gathering_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link appreciation event guests to members."""
    return link_source_mentions(Reports.open(spark, data_dir), gathering_mentions)
