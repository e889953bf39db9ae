"""De-identified export of the final table for sharing outside the organisation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import join_on
from musterbook.plans.engagements.final import edited_list, final_table
from musterbook.plans.engagements.linking import with_roster
from musterbook.plans.roster.build import member_roster
from musterbook.sources.reports import Reports
from musterbook.workspace import resolve_output_folder, write_table

# Neutral labels that replace member groups and investment levels in the export.
UNIT_BY_GROUP = {
    "Climb": "Marketing",
    "Snowboard": "Engineering",
    "Run": "Finance",
    "Bike": "Accounting",
    "Ski": "Data",
}
DEFAULT_UNIT = "Sales"
TIER_BY_LEVEL = {"high": "Executive", "med": "Management", "low": "Contributor"}


def deidentify(final_df: DataFrame, person_keys_df: DataFrame) -> DataFrame:
    """Replace member identifiers with ``person_key``, apply neutral labels and truncate dates to the month."""
    return join_on(final_df, person_keys_df, ["member_id"], "left").select(
        "person_key",
        F.coalesce(_relabel("member_group", UNIT_BY_GROUP), F.lit(DEFAULT_UNIT)).alias(
            "unit"
        ),
        _relabel("investment_level", TIER_BY_LEVEL).alias("tier"),
        "is_engagement",
        "engagement_type",
        F.trunc("engagement_date", "month").alias("month_start"),
    )


def deidentified_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_dir: str | None = None,
) -> DataFrame:
    """Write the final table without names, IDs or locations, using neutral group and level labels.

    Pseudonyms are generated randomly on each run, so they cannot be derived from personal data. The mapping
    table is saved only if ``key_dir`` is set; otherwise it is discarded when the application ends.
    """
    reports = Reports.open(spark, data_dir)
    mentions_df, roster_df = with_roster(reports, edited_list, _build_keyed_roster)
    person_keys_df = roster_df.select("member_id", "person_key")
    if key_dir:
        write_table(person_keys_df, f"{key_dir}/person_keys")
    export_df = deidentify(
        final_table(mentions_df, reports, roster_df.drop("person_key")), person_keys_df
    )
    return write_table(
        export_df,
        f"{resolve_output_folder(spark, output_dir, 'deidentified_export')}/deidentified",
    )


def _build_keyed_roster(reports: Reports) -> DataFrame:
    return member_roster(reports).withColumn("person_key", F.uuid())


def _relabel(column: str, label_mapping: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column) == old, new) for old, new in label_mapping.items())
    )
