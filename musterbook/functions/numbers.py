"""Parse numbers from string columns. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.by_name import takes_column_name
from musterbook.functions.text import replace_first

_NUMBER = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_WHOLE_NUMBER = r"^ *[+-]?\d++ *\z"
_COUNT = r"^\d{1,18}(?:\.0)?\z"
_MAX_INT32 = 2**31 - 1


@takes_column_name
def is_number(text: Column) -> Column:
    """Check for a number with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER)


@takes_column_name
def is_integer(text: Column) -> Column:
    """Check for an integer whose absolute value fits in a signed 32-bit int."""
    return text.rlike(_WHOLE_NUMBER) & (F.abs(text.try_cast("double")) <= _MAX_INT32)


@takes_column_name
def to_number(text: Column) -> Column:
    """Parse a double, rejecting values like ``NaN``, ``inf`` and ``1d`` that a plain cast accepts."""
    return F.when(is_number(text), text.try_cast("double"))


@takes_column_name
def to_fraction(percent: Column) -> Column:
    """Convert a percentage to a fraction, e.g. ``12.5%`` or ``12.5`` to 0.125."""
    return to_number(replace_first(percent, "%", "")) / 100


@takes_column_name
def to_count(text: Column) -> Column:
    """Parse a spreadsheet-formatted count, such as ``12`` or ``12.0``, as a bigint."""
    return F.when(
        text.rlike(_COUNT), F.substring_index(text, ".", 1).try_cast("bigint")
    )
