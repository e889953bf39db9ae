"""Filter and split exported files by row position, and assign sequential row numbers.

Rows have ``file_id`` and ``row_no`` columns. ``row_no`` may have gaps, so the last N rows are selected by rank.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.joins import join_on
from musterbook.workspace import stage

POSITION = ("file_id", "row_no")
EXPORT_ORDER = ("exported_at", *POSITION)


def last_rows(df: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` rows of each file.

    Spark also applies a small rank limit before the shuffle, so each task shuffles at most ``count`` rows per
    file regardless of file size.
    """
    reverse_rank = F.row_number().over(
        Window.partitionBy("file_id").orderBy(F.desc("row_no"))
    )
    return (
        df.withColumn("_from_end", reverse_rank)
        .filter(F.col("_from_end") <= count)
        .drop("_from_end")
    )


def drop_last_rows(df: DataFrame, count: int) -> DataFrame:
    """Drop the last ``count`` rows of each file."""
    return df.join(last_rows(df.select(*POSITION), count), list(POSITION), "left_anti")


def split_by_file(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into batches for sequential loading. All rows of a file go to the same batch."""
    batch_id = F.pmod(F.xxhash64("file_id"), F.lit(num_batches))
    return [df.filter(batch_id == index) for index in range(num_batches)]


def number_rows(df: DataFrame, output_col: str, section: Column) -> DataFrame:
    """Prepend a column of consecutive row numbers starting at 1, ordered by a low-cardinality ``section``.

    Rows are numbered within each partition without being shuffled. Only one count per partition and section goes
    through a window and is broadcast. The IDs depend on the physical partitioning, so they are staged first.
    """
    sorted_df = df.withColumn("_section", section).sortWithinPartitions("_section")
    id_cols = {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    staged_df = stage(sorted_df.withColumns(id_cols), "numbered")
    group_keys = ["_section", "_task"]
    counts_df = staged_df.groupBy(*group_keys).agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy(*group_keys))
    offsets_df = counts_df.select(
        *group_keys, (cumulative_count - F.col("last_id")).alias("_shift")
    )
    joined_df = join_on(staged_df, F.broadcast(offsets_df), group_keys, "left")
    return joined_df.select(
        (F.col("_id") + F.col("_shift")).alias(output_col), *df.columns
    )
