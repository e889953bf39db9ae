"""Base class and inbox reader shared by all streaming jobs."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from musterbook.folders import Folder
from musterbook.plans.roster.build import member_names
from musterbook.sources.reports import Reports, table_path
from musterbook.sources.schemas import get_table_schema
from musterbook.workspace import stage


def read_inbox(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a table's folder in an inbox.

    An inbox has the same layout as a data folder. Move related files in as a single folder so that they appear
    atomically; unless ``files_per_batch`` is set, they are then processed in the same micro-batch.
    """
    Folder(spark, table_path(inbox, table)).create()
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(inbox, table))


class StreamingJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output table in one folder."""

    # Names of the source tables that the job reads as streams.
    streams: tuple[str, ...]

    def __init__(self, reports: Reports, folder: str):
        self.reports = reports
        self.folder = folder

    @cached_property
    def roster(self) -> DataFrame:
        """Member IDs and names, materialized once so that every micro-batch in a run joins to the same roster."""
        return stage(member_names(self.reports), "roster")

    @abstractmethod
    def writer(self, incoming: Reports) -> DataStreamWriter:
        """Define the transformations and sink. In ``incoming``, the job's ``streams`` are streaming DataFrames."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def query(self, every: str | None = None, **streams: DataFrame) -> DataStreamWriter:
        """Return a configured writer for the given streams. It can be started more than once.

        By default the query processes all available data and stops. If ``every`` is a trigger interval such as
        ``"10 minutes"``, it keeps running.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(self.reports.replacing(**streams))
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").trigger(
            **trigger
        )

    def query_on_inbox(self, inbox: str, every: str | None = None) -> DataStreamWriter:
        """Build the ``query`` with the files in ``inbox`` as its source."""
        return self.query(
            every,
            **{
                table: read_inbox(self.reports.spark, inbox, table)
                for table in self.streams
            },
        )

    def watch(self, inbox: str, every: str | None = None) -> None:
        """Start the query on the files in ``inbox`` and block until it terminates."""
        self.query_on_inbox(inbox, every).start().awaitTermination()
