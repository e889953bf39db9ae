"""Parse dates from string columns.

Each parser validates the string's format, reorders it as year-month-day and casts it to a date. Formats are
never inferred from other rows, and results do not depend on the locale or the session's time parser policy.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.by_name import takes_column_name
from musterbook.functions.text import strip

# Spreadsheet serial dates count days from this epoch, up to 9999-12-31.
SERIAL_DATE_EPOCH = date(1899, 12, 30)
MAX_SERIAL_DATE = 2958465

MONTHS = (
    "january february march april may june july august september october november december"
).split()

_YEAR = r"(?!0000)[0-9]{4}"
_ONE_OR_TWO_DIGITS = "[0-9]{1,2}"
_MONTH_DAY = f"{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}"
_MONTH_NAME = "(?i:{})".format("|".join(f"{month}|{month[:3]}" for month in MONTHS))

_YEAR_FIRST = rf"^{_YEAR}(?:-\d\d-\d\d|/{_MONTH_DAY})\z"
_SERIAL = r"^\d+(?:\.0+)?\z"
_MONTH_FIRST = rf"(?U)^{_MONTH_DAY}(?:/[0-9]{{4}}|/[0-9]{{2}})?(?:\z|\s*[-,])"
_MONTH_NAME_DATE = rf"^{_MONTH_NAME} (?:{_ONE_OR_TWO_DIGITS}(?:,? {_YEAR})?|{_YEAR})\z"


@takes_column_name
def parse_free_date(cell: Column, default_year: int) -> Column:
    """Parse a free-form date. Return the first date of a range or list, and null for unrecognized formats.

    Supported formats: ``2025-07-16``, ``2025/7/16``, ``45855.0``, ``7/16/25``, ``7//16/2025``, ``7/16``,
    ``6/12-6/14/2025``, ``7/1, 7/8/25``, ``July 16, 2025``, ``Jul 16`` and ``July 2025``.
    """
    text = F.replace(strip(cell), F.lit("//"), F.lit("/"))
    year = F.lit(str(default_year))
    # The first condition references ``text`` twice, so subexpression elimination evaluates it once for all branches.
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(text.rlike(_YEAR_FIRST), _date_from_parts(text))
        .when(text.rlike(_SERIAL), _parse_serial_date(text))
        .when(text.rlike(_MONTH_FIRST), _parse_range_start(text, year))
        .when(text.rlike(_MONTH_NAME_DATE), _parse_month_name_date(text, year))
    )


@takes_column_name
def parse_month_day_year(text: Column, *, short_years: bool) -> Column:
    """Strictly parse dates like ``7/16/2025``. Also accept ``7/16/25`` if ``short_years`` is set."""
    year_pattern = rf"(?:{_YEAR}|\d\d)" if short_years else _YEAR
    parsed = _date_from_parts(
        _pad_year(F.substring_index(text, "/", -1)), F.substring_index(text, "/", 2)
    )
    return F.when(text.rlike(rf"^{_MONTH_DAY}/{year_pattern}\z"), parsed)


@takes_column_name
def parse_year_month_day(text: Column) -> Column:
    """Strictly parse dates like ``2025-07-16`` or ``2025-7-16``."""
    return F.when(
        text.rlike(rf"^{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}\z"),
        text.try_cast("date"),
    )


@takes_column_name
def quarter_label(day: Column) -> Column:
    """Return the quarter as ``Q1`` to ``Q4``, or null if the date is null."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def _date_from_parts(*parts: Column) -> Column:
    return F.replace(F.concat_ws("-", *parts), F.lit("/"), F.lit("-")).try_cast("date")


def _pad_year(year: Column) -> Column:
    return F.lpad(year, 4, "20")


def _extract_match(text: Column, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(pattern))


def _parse_serial_date(text: Column) -> Column:
    days = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(days <= MAX_SERIAL_DATE, F.date_add(F.lit(SERIAL_DATE_EPOCH), days))


def _parse_range_start(text: Column, default_year: Column) -> Column:
    """Parse the first date of a range or list. A missing year falls back to a later entry's, then the default."""
    start_year = _extract_match(text, rf"(?<=^{_MONTH_DAY}/)\d+")
    last_full_year = _extract_match(text, r"(?s)(?<!\d)\d{4}(?!\d|.*\D\d{4}(?!\d))")
    trailing_short_year = _extract_match(text, rf"(?<=\D{_MONTH_DAY}/)\d\d\z")
    year = _pad_year(
        F.coalesce(start_year, last_full_year, trailing_short_year, default_year)
    )
    nonzero_year = F.replace(year, F.lit("0000"), F.lit("none"))
    return _date_from_parts(nonzero_year, F.regexp_extract(text, _MONTH_DAY, 0))


def _parse_month_name_date(text: Column, default_year: Column) -> Column:
    abbreviations = F.lit(",".join(month[:3] for month in MONTHS))
    month = F.find_in_set(F.lower(F.substring(text, 1, 3)), abbreviations).cast(
        "string"
    )
    day = F.coalesce(
        _extract_match(text, rf"(?<= ){_ONE_OR_TWO_DIGITS}(?!\d)"), F.lit("1")
    )
    return _date_from_parts(
        F.coalesce(_extract_match(text, r"\d{4}"), default_year), month, day
    )
