"""Inputs for a reporting year: report tables, manual rules and settings."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from musterbook.settings import Settings
from musterbook.sources.parquet_columns import read_validated_parquet
from musterbook.sources.rules import Rules
from musterbook.sources.schemas import get_table_schema


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. A column missing from any file raises instead of being read as null."""
    return read_validated_parquet(
        spark, table_path(data_dir, name), get_table_schema(name), f"table {name}"
    )


class Reports:
    """The inputs to every plan: ``reports["petitions"]``, ``reports.rules``, ``reports.settings``.

    Tables are loaded lazily on first access, so a job requires only the tables it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        rules: Rules,
        settings: Settings,
    ):
        self.spark = spark
        self.rules = rules
        self.settings = settings
        self._load = cache(load_table)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Reports":
        """Create an instance from the tables in ``data_dir`` and the session's settings."""
        load_table = partial(read_table, spark, data_dir)
        return cls(
            spark,
            load_table,
            Rules(load_table("manual_rules")),
            Settings.from_session(spark),
        )

    @classmethod
    def of_rules(cls, rules: DataFrame) -> "Reports":
        """Create an instance with only the rules and session settings, for jobs that start from uploaded files."""
        spark = rules.sparkSession
        return cls(
            spark,
            {"manual_rules": rules}.__getitem__,
            Rules(rules),
            Settings.from_session(spark),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._load(name)

    def without_rules(self) -> "Reports":
        """Return a copy with an empty rule set."""
        return Reports(
            self.spark, self._load, Rules(self["manual_rules"].limit(0)), self.settings
        )

    def replacing(self, **overrides: DataFrame) -> "Reports":
        """Return a copy with the given tables overridden, for example by a stream, uploads or CSV files."""
        return Reports(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
            self.rules,
            self.settings,
        )
