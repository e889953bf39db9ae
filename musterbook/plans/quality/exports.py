"""Data quality checks for corrupt exports, data entry errors and overlap between sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.dates import parse_free_date
from musterbook.functions.numbers import to_count
from musterbook.functions.text import is_blank, strip
from musterbook.operators.columns import union_by_name
from musterbook.operators.windows import running_sum, sliced_window
from musterbook.plans.cleaning.dates import FREE_TEXT_DATE_COLUMNS
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.combined import (
    is_from_source,
    stage_mentions_and_roster,
)
from musterbook.plans.engagements.linking import link_members
from musterbook.plans.engagements.petitions import (
    SUBTOTAL,
    is_above_total,
    is_signature,
    forward_fill_signers,
)
from musterbook.plans.engagements.press import union_press_sources
from musterbook.settings import Settings
from musterbook.sources.reports import Reports, read_table

# Sources that can record the same activity.
OVERLAPPING_SOURCES = ("grant", "newsletter", "press")


def reconcile_subtotals(reports: Reports) -> DataFrame:
    """Return one row per petition file, comparing its signature counts with its stated subtotals and total.

    A *section* consists of the rows after one subtotal, up to and including the next.
    """
    is_section_end = F.col("signer").eqNullSafe(SUBTOTAL) & (
        F.col("row_no") == F.col("block_row")
    )
    petitions = sliced_window(
        forward_fill_signers(reports),
        ["file_id"],
        ["row_no"],
        closed=running_sum(is_section_end.cast("int")),
    )
    stated_count = to_count("campaign_name")
    sections = petitions.groupBy(
        "file_id", "total_row", F.col("closed") - is_section_end.cast("int")
    ).agg(
        F.count_if(is_signature()).alias("signatures"),
        F.bool_or(is_section_end & is_above_total()).alias("has_subtotal"),
        F.max(F.when(is_section_end, stated_count)).alias("stated_subtotal"),
        F.max(F.when(F.col("row_no") == F.col("total_row"), stated_count)).alias(
            "stated_total"
        ),
    )
    is_mismatch = F.col("has_subtotal") & ~F.col("stated_subtotal").eqNullSafe(
        F.col("signatures")
    )
    return sections.groupBy("file_id").agg(
        F.max("total_row").isNotNull().alias("has_total"),
        F.sum("signatures").alias("signature_rows"),
        F.max("stated_total").alias("stated_total"),
        F.count_if("has_subtotal").alias("subtotals"),
        F.count_if(is_mismatch).alias("wrong_subtotals"),
    )


def find_same_day_overlaps(mentions: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the member and date pairs that appear in at least two of the overlapping sources."""
    source_counts = {
        f"{source}_rows": F.count_if(is_from_source(source))
        for source in OVERLAPPING_SOURCES
    }
    tracked_grant_count = F.count_if(F.col("department").rlike("(?i)grant"))
    daily_counts = (
        mentions.dropna(subset="engagement_date")
        .groupBy("full_name", "engagement_date")
        .agg(
            *(count.alias(name) for name, count in source_counts.items()),
            ((source_counts["grant_rows"] > 0) & (tracked_grant_count > 0)).alias(
                "grant_in_tracker"
            ),
        )
    )
    overlaps = daily_counts.filter(
        sum((F.col(name) > 0).cast("int") for name in source_counts) >= 2
    )
    return link_members(overlaps, roster).select(
        "member_id", "engagement_date", *source_counts, "grant_in_tracker"
    )


def petition_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each petition file with its own subtotals and total to detect truncated or corrupt exports."""
    return reconcile_subtotals(Reports.open(spark, data_dir))


def date_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and implausible free-text dates per file."""
    year = Settings.from_session(spark).year
    raw_dates = union_by_name(
        *(
            read_table(spark, data_dir, table).select(
                F.lit(table).alias("source_table"),
                "file_id",
                "exported_at",
                F.col(column).alias("typed"),
            )
            for table, column in FREE_TEXT_DATE_COLUMNS.items()
        )
    )
    parsed_date = F.col("day")
    is_missing = is_blank(strip("typed"))
    return (
        raw_dates.withColumn("day", parse_free_date("typed", year))
        .groupBy("source_table", "file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("missing"),
            F.count_if(parsed_date.isNull() & ~is_missing).alias("unreadable"),
            F.count_if(F.year(parsed_date) != year).alias("outside_year"),
            F.count_if(parsed_date > F.col("exported_at").cast("date")).alias(
                "after_export"
            ),
            F.min(parsed_date).alias("earliest"),
            F.max(parsed_date).alias("latest"),
        )
    )


def double_counted_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates on which multiple sources may have recorded the same activity for a member."""
    return find_same_day_overlaps(
        *stage_mentions_and_roster(Reports.open(spark, data_dir), *OVERLAPPING_SOURCES)
    )


def oped_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per author and date, whether an op-ed appears in the press log, the op-ed tracker or both.

    Matching entries join many-to-many, so ``engagement_rows`` shows where duplicates on both sides
    inflate the count.
    """
    appearances = union_press_sources(Reports.open(spark, data_dir))
    opeds = appearances.filter(F.col("placement_format") == labels.OPED_FORMAT)
    log_count = F.count_if(~F.col("is_tracked"))
    tracker_count = F.count_if("is_tracked")
    return opeds.groupBy("full_name", "engagement_date").agg(
        log_count.alias("log_rows"),
        tracker_count.alias("tracker_rows"),
        F.when(tracker_count == 0, "log")
        .when(log_count == 0, "tracker")
        .otherwise("both")
        .alias("known_to"),
        (F.greatest(log_count, F.lit(1)) * F.greatest(tracker_count, F.lit(1))).alias(
            "engagement_rows"
        ),
    )
