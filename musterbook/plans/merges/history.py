"""Maintain an SCD Type 2 history of each person's investment level, group and status across roster exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.dedupe import keep_last
from musterbook.operators.joins import left_semi_join
from musterbook.operators.positions import POSITION, split_by_file
from musterbook.operators.windows import (
    sliced_lead,
    forward_fill,
    sliced_lag,
    slice_by_range,
    sliced_window,
)
from musterbook.plans.roster.exports import get_current_members
from musterbook.sources.reports import Reports
from musterbook.sources.stored_table import VersionedTable
from musterbook.workspace import resolve_output_folder, stage

TRACKED_COLUMNS = ("investment_level", "member_group", "member_status")

_PERSON, _TIME = ["full_name"], ["exported_at"]


class StatusHistory:
    """Status history stored in two tables: per-person snapshots and the SCD2 versions derived from them.

    Snapshots are retained because they are needed to split an existing version when an export arrives late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sightings = VersionedTable(
            spark, f"{folder}/sightings", [*_PERSON, *_TIME]
        )
        self._versions = VersionedTable(spark, f"{folder}/versions", _PERSON)

    def load(self, members: DataFrame) -> None:
        """Merge cleaned roster rows and rebuild the affected people's versions. Idempotent and order-independent."""
        snapshots = members.select(*_PERSON, *_TIME, *POSITION, *TRACKED_COLUMNS)
        self._sightings.merge(
            snapshots, lambda df: keep_last(df, [*_PERSON, *_TIME], POSITION)
        )
        self._versions.upsert(
            build_scd2_versions(
                left_semi_join(self._sightings.read(), snapshots, _PERSON)
            )
        )

    def read(self) -> DataFrame:
        """Return one row per person and version."""
        return self._versions.read()


def build_scd2_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse a person's consecutive snapshots with equal attributes into one version, valid until the next."""
    attributes = F.struct(*TRACKED_COLUMNS)
    exported_at = F.col("exported_at")
    df = slice_by_range(
        snapshots.select(*_PERSON, *_TIME, *TRACKED_COLUMNS), _PERSON, _TIME
    )
    df = sliced_window(
        df,
        _PERSON,
        _TIME,
        traits_before=sliced_lag(attributes),
        next_seen_at=sliced_lead(exported_at),
    )
    is_new_version = ~attributes.eqNullSafe(F.col("traits_before"))
    df = sliced_window(
        df, _PERSON, _TIME, valid_from=forward_fill(F.when(is_new_version, exported_at))
    )
    versions = df.groupBy(*_PERSON, "valid_from", *TRACKED_COLUMNS).agg(
        F.max_by("next_seen_at", exported_at).alias("valid_to"),
        F.count("*").alias("sightings"),
    )
    return versions.select(
        *_PERSON, "valid_from", "valid_to", *TRACKED_COLUMNS, "sightings"
    )


def member_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge all roster exports, split by file into ``loads`` batches, and return the updated history."""
    history = StatusHistory(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'member_status_history')}/status_history",
    )
    members = get_current_members(Reports.open(spark, data_dir)).select(
        *_PERSON, *_TIME, *POSITION, *TRACKED_COLUMNS
    )
    for batch in split_by_file(stage(members, "members"), loads):
        history.load(batch)
    return history.read()
