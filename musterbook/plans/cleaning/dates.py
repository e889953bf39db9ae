"""Parse the free-text dates in the trackers."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.functions.dates import parse_free_date
from musterbook.plans.cleaning.names import union_distinct_values
from musterbook.settings import Settings
from musterbook.sources.reports import read_table

# Maps each tracker table to its free-text date column.
FREE_TEXT_DATE_COLUMNS = {
    "newsletters": "start_end_date",
    "press_placements": "placement_date",
    "form_responses": "activity_date",
}


def parse_free_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct free-text date string with its parsed date."""
    date_dfs = [
        read_table(spark, data_dir, table).select(column)
        for table, column in FREE_TEXT_DATE_COLUMNS.items()
    ]
    parsed_date = parse_free_date("raw_date", Settings.from_session(spark).year)
    return union_distinct_values("raw_date", *date_dfs).withColumn(
        "parsed_date", parsed_date
    )
