"""Configuration that varies by reporting year or organisation."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from musterbook.errors import SettingError

CONF_PREFIX = "spark.musterbook."


@dataclass(frozen=True)
class Settings:
    """Job settings, configurable through the Spark conf, for example ``--conf spark.musterbook.year=2026``.

    Attributes:
        year: The reporting year, also the default for dates entered without a year.
        profile_host: The host of the profile URLs that appear in the roster instead of handles.
        organisation: The name that replaces "you" in the social export's column names.
        roster_trailer_rows: The number of footer rows at the end of each roster export.
        first_story_row: The row at which an outreach sheet's contacts end and its stories begin.
        first_oped_row: The first row at which an outreach sheet's stories may also be op-eds.
        roster_table: The table written by ``roster_build``. If set, other jobs read the roster
            from it instead of rebuilding it.
        longest_record: If set, a CSV report is rejected when a multiline record exceeds this size in bytes.
    """

    year: int = 2025
    profile_host: str = "photos.example"
    organisation: str = "org"
    roster_trailer_rows: int = 5
    first_story_row: int = 99
    first_oped_row: int = 120
    roster_table: str = ""
    longest_record: int = 0

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Settings":
        """Load settings from the session conf, falling back to the defaults."""
        values = {}
        for field in fields(cls):
            key = CONF_PREFIX + field.name
            raw_value = spark.conf.get(key, str(field.default))
            try:
                values[field.name] = field.type(raw_value)
            except ValueError:
                raise SettingError(
                    f"{key} must be a whole number, not {raw_value!r}"
                ) from None
        return cls(**values)
