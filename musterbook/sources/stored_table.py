"""A keyed Parquet table with upsert support, for clusters without a table format that supports ``MERGE``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.errors import DataCheckError
from musterbook.folders import Folder
from musterbook.operators.columns import union_by_name
from musterbook.operators.joins import left_semi_join, join_on, left_anti_join
from musterbook.workspace import cached

_FULL, _CHANGES = "full", "changes"
_NUM_BUCKETS = 4096


class VersionedTable:
    """A merge-on-read table. Each upsert writes a versioned delta; deltas are periodically compacted into a snapshot.

    A version is committed once its marker exists, so an interrupted write leaves the table unchanged.
    Rewriting a committed version is a no-op, which makes micro-batch replays idempotent. Concurrent writers
    are not supported. A writer deletes its own versions two snapshots later, giving readers time to finish;
    obsolete versions from earlier runs are left to the folder's retention policy. Files are sorted by the
    key's hash bucket, so a merge can skip the Parquet pages of unaffected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compaction_interval: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._full_copy_every = compaction_interval
        self._markers = Folder(spark, f"{path}/_finished")
        self._schema: StructType | None = None
        self._live: list[str] = []
        self._written_here: list[str] = []
        for version_name in self._markers.names():
            self._take_up(version_name)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return bool(self._live)

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` is at or below the latest committed version."""
        return version <= self._last_version

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored in {self._path} yet")
        return self._current(F.lit(True))

    def start_with(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not self.exists:
            self.upsert(df)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. The first call creates the table."""
        version = self._last_version + 1 if version is None else version
        if self.has_version(version):
            return
        if len(self._live) > self._full_copy_every:
            self._write_full_copy()
        self._write_version(df, version, _CHANGES if self.exists else _FULL)

    def apply(
        self, compute_changes: Callable[[DataFrame], DataFrame], full_copy: bool = False
    ) -> DataFrame:
        """Upsert and return the rows that ``compute_changes`` derives from the current table.

        To verify idempotency, ``compute_changes`` is run again on the result and must return no rows.
        Set ``full_copy`` to write a snapshot when much of the table changes, so that neither this check
        nor later readers have to merge the delta again.
        """
        self.upsert(compute_changes(self.read()))
        changes_df = self._read_version(self._live[-1]).drop("_bucket", "_version")
        if full_copy:
            self._write_full_copy()
        if not compute_changes(self.read()).isEmpty():
            raise DataCheckError(
                f"replaying the last change would alter {self._path} again"
            )
        return changes_df

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union ``df`` with the existing rows that match its keys, apply ``combine``, and upsert the result."""
        if not self.exists:
            self.upsert(combine(df), version)
            return
        with cached(df):
            (bucket_ids,) = df.agg(
                F.array_join(F.collect_set(self._bucket).cast("array<string>"), ", ")
            ).first()
            existing_df = self._current(F.expr(f"_bucket IN ({bucket_ids or 'NULL'})"))
            self.upsert(
                combine(union_by_name(df, left_semi_join(existing_df, df, self._keys))),
                version,
            )

    @property
    def _bucket(self) -> Column:
        return F.pmod(
            F.hash(*(F.col(key).cast("string") for key in self._keys)),
            F.lit(_NUM_BUCKETS),
        )

    @property
    def _last_version(self) -> int:
        return int(self._live[-1].partition("-")[0]) if self.exists else -1

    def _write_version(self, df: DataFrame, version: int, version_type: str) -> None:
        version_name = f"{version:012d}-{version_type}"
        df = df.withColumns(
            {"_bucket": self._bucket, "_version": F.lit(version).cast("bigint")}
        )
        df.sortWithinPartitions("_bucket").write.parquet(
            f"{self._path}/{version_name}", mode="overwrite"
        )
        self._markers.mark(version_name)
        self._schema = self._schema or df.schema
        self._written_here.append(version_name)
        self._take_up(version_name)

    def _write_full_copy(self) -> None:
        self._remove_own_outdated_versions()
        self._write_version(self.read(), self._last_version, _FULL)

    def _remove_own_outdated_versions(self) -> None:
        while self._written_here and self._written_here[0] not in self._live:
            version_name = self._written_here.pop(0)
            self._markers.remove(version_name)
            Folder(self._spark, self._path).remove(version_name)

    def _take_up(self, version_name: str) -> None:
        self._live = (
            [version_name]
            if version_name.endswith(_FULL)
            else [*self._live, version_name]
        )

    def _current(self, predicate: Column) -> DataFrame:
        """Merge the latest snapshot with all later deltas, resolving each key's latest version in one pass."""
        df = self._read_version(self._live[0]).filter(predicate)
        if len(self._live) == 2:
            changes_df = self._read_version(self._live[1]).filter(predicate)
            df = join_on(
                df, changes_df.select(*self._keys), self._keys, "left_anti"
            ).unionByName(changes_df)
        elif self._live[1:]:
            changes_df = self._read_version(*self._live[1:]).filter(predicate)
            latest_df = changes_df.groupBy(*self._keys).agg(
                F.max("_version").alias("_version")
            )
            df = left_anti_join(df, latest_df, self._keys).unionByName(
                left_semi_join(changes_df, latest_df, latest_df.columns)
            )
        return df.drop("_bucket", "_version")

    def _read_version(self, *version_names: str) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in version_names]
        self._schema = self._schema or self._spark.read.parquet(paths[0]).schema
        return self._spark.read.schema(self._schema).parquet(*paths)
