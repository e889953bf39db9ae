"""Clean raw names by standardizing their spelling and applying manual corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.names import name_parts, split_people, standardize_name
from musterbook.functions.text import computed_once
from musterbook.operators.columns import union_by_name
from musterbook.operators.positions import POSITION
from musterbook.sources.reports import Reports, read_table
from musterbook.sources.rules import Rules

NAME_COLUMNS = ("full_name", "first_name", "last_name")


def with_clean_name(df: DataFrame, raw_name_col: str, rules: Rules) -> DataFrame:
    """Standardize and correct ``raw_name_col`` into ``full_name``, the join key across all reports."""
    corrected_df = rules.correct(
        df.withColumn("full_name", standardize_name(raw_name_col)),
        "full_name",
        "full_name",
    )
    return corrected_df.withColumn("full_name", computed_once("full_name"))


def with_name_parts(df: DataFrame) -> DataFrame:
    """Derive ``first_name`` and ``last_name`` from ``full_name``."""
    return df.withColumns(name_parts("full_name"))


def union_distinct_values(output_col: str, *columns: DataFrame) -> DataFrame:
    """Union single-column DataFrames and return their distinct non-null values as ``output_col``."""
    return (
        union_by_name(*(df.toDF(output_col) for df in columns))
        .filter(F.col(output_col).isNotNull())
        .distinct()
    )


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw name from guest lists and petitions with its standardized spelling."""
    raw_names_df = union_distinct_values(
        "raw_name",
        read_table(spark, data_dir, "gatherings").select("contact"),
        read_table(spark, data_dir, "petitions").select("full_name"),
    )
    return raw_names_df.withColumn("std_name", standardize_name("raw_name"))


def correct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw guest name with its cleaned name and whether a correction changed it."""
    reports = Reports.open(spark, data_dir)
    raw_names_df = union_distinct_values(
        "raw_name", reports["gatherings"].select("contact")
    )
    std_names_df = raw_names_df.withColumn("std_name", standardize_name("raw_name"))
    clean_df = reports.rules.correct(
        std_names_df.withColumn("full_name", F.col("std_name")),
        "full_name",
        "full_name",
    )
    was_corrected = F.col("full_name") != F.col("std_name")
    return with_name_parts(clean_df).select(
        "raw_name", *NAME_COLUMNS, was_corrected.alias("was_corrected")
    )


def split_press_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each press log entry into one row per raw name, numbered in the original order."""
    placements_df = read_table(spark, data_dir, "press_placements")
    exploded_names = F.posexplode_outer(split_people("member_s")).alias(
        "index", "raw_name"
    )
    name_no = F.coalesce(F.col("index") + 1, F.lit(1))
    return placements_df.select(*POSITION, exploded_names).select(
        *POSITION, name_no.alias("name_no"), "raw_name"
    )
