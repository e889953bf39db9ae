"""Parse petition signatures from reports grouped by signer.

A signer's name appears only on the first row of their block. Each block ends with a ``Subtotal`` row,
and the report ends with a ``Total`` row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.dates import parse_month_day_year
from musterbook.operators.positions import POSITION
from musterbook.operators.windows import (
    forward_fill_slice_start,
    group_minimum,
    slice_window_spec,
    slice_by_position,
    sliced_window,
)
from musterbook.plans.cleaning.names import with_clean_name
from musterbook.plans.engagements import labels
from musterbook.plans.engagements.linking import link_source_mentions
from musterbook.session import run_concurrently
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, quarantine_rows

# Summary row labels, which appear in the report's name column.
TOTAL_LABEL = "Total"
SUBTOTAL = "Subtotal"

# Deduplication key: signatures that match on these columns count as one participation.
PARTICIPATION_KEY = ("signer", "campaign_name", "first_associated_date")


def forward_fill_signers(reports: Reports) -> DataFrame:
    """Return all petition rows with their block's ``signer`` and ``block_row`` and their file's ``total_row``.

    Names are forward-filled per slice, so no single task holds an entire large file or block. Raw names are
    propagated across slice boundaries, then cleaned once per block and slice.
    """
    name, row_no = F.col("full_name"), F.col("row_no")
    windowed_df = sliced_window(
        slice_by_position(reports["petitions"]),
        ["file_id"],
        ["row_no"],
        heading=forward_fill_slice_start(
            F.when(name.isNotNull(), F.struct(row_no, name))
        ),
        total_row=group_minimum(F.when(name == TOTAL_LABEL, row_no)),
    )
    cleaned_df = with_clean_name(
        windowed_df.withColumn("full_name", F.col("heading.full_name")),
        "full_name",
        reports.rules,
    )
    window = slice_window_spec("row_no").rowsBetween(Window.unboundedPreceding, 0)
    fill_exprs = {
        "block_row": F.last("heading.row_no", True).over(window),
        "signer": F.last(name, True).over(window),
    }
    return cleaned_df.withColumns(fill_exprs).drop("heading", "full_name")


def is_above_total() -> Column:
    """Return a predicate matching rows above the total. Files without one may be truncated, so no rows match."""
    return F.col("row_no") < F.col("total_row")


def is_signature() -> Column:
    """Return a predicate matching signature rows, excluding orphaned rows after a subtotal."""
    return (
        is_above_total()
        & (F.col("signer") != SUBTOTAL)
        & F.col("campaign_name").isNotNull()
    )


def signatures(reports: Reports) -> DataFrame:
    """Return one row per exported signature, including duplicates."""
    signatures_df = forward_fill_signers(reports).filter(is_signature())
    return signatures_df.select(
        *POSITION,
        "block_row",
        "signer",
        "campaign_name",
        "first_associated_date",
        "exported_at",
    )


def get_named_signatures(reports: Reports) -> DataFrame:
    """Return the signatures with a non-empty cleaned signer name."""
    return signatures(reports).filter(F.col("signer") != "")


def parse_signature_date() -> Column:
    """Parse the signature date, returning null if it is invalid."""
    return parse_month_day_year("first_associated_date", short_years=True)


def petition_mentions(reports: Reports) -> DataFrame:
    """Return one mention per signer, campaign and raw date string, deduplicated across exports."""
    return to_petition_mentions(signatures(reports))


def to_petition_mentions(signatures_df: DataFrame) -> DataFrame:
    """Deduplicate signatures and convert them to the mention schema."""
    return (
        signatures_df.select(*PARTICIPATION_KEY)
        .distinct()
        .select(
            F.col("signer").alias("full_name"),
            F.lit(labels.PETITION).alias("engagement_type"),
            F.col("campaign_name").alias("engagement_desc"),
            parse_signature_date().alias("engagement_date"),
        )
    )


def report_files_without_total(petitions: DataFrame, path: str) -> None:
    """Report the files skipped for a missing total row, so they can be re-exported."""
    file_counts = petitions.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("full_name") == TOTAL_LABEL).alias("totals"),
    )
    quarantine_rows(
        file_counts.filter(F.col("totals") == 0).drop("totals"),
        path,
        "petition file(s) have no Total row",
    )


def flatten_grouped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the grouped petition reports into one row per signature, each with its signer."""
    return signatures(Reports.open(spark, data_dir)).drop("exported_at")


def link_petitions(reports: Reports, folder: str) -> DataFrame:
    """Build petition engagements. Files skipped for a missing total row are listed in ``folder``."""
    engagements, _ = run_concurrently(
        reports.spark,
        lambda: link_source_mentions(reports, petition_mentions),
        lambda: report_files_without_total(
            reports["petitions"], f"{folder}/files_without_total"
        ),
    )
    return engagements


def petition_engagements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link deduplicated petition signatures to members, and report files without a total row."""
    folder = resolve_output_folder(spark, output_dir, "petition_engagements")
    return link_petitions(Reports.open(spark, data_dir), folder)
