"""String cleaning helpers for manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.by_name import takes_column_name

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@takes_column_name
def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    """Trim ``characters`` from both ends. Defaults to all Unicode whitespace; ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(characters))


@takes_column_name
def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


@takes_column_name
def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


@takes_column_name
def is_none_of(text: Column, *values: str) -> Column:
    """Build a null-safe ``NOT IN`` predicate that is true for null input."""
    return text.isNull() | ~text.isin(*values)


@takes_column_name
def each_piece(cell: Column, separator: str) -> Column:
    """Explode a delimited string into rows. Empty elements are kept, and null input yields one null row."""
    return F.explode_outer(F.split(cell, separator))


def remove(text: Column, pattern: str, sign: str) -> Column:
    """Remove all matches of ``pattern``, skipping the regex if the text does not contain the literal ``sign``."""
    return F.when(text.contains(sign), F.regexp_replace(text, pattern, "")).otherwise(
        text
    )


@takes_column_name
def drop_notes(text: Column) -> Column:
    """Remove parenthesized notes, e.g. ``Ana Vrend (host)`` becomes ``Ana Vrend``."""
    return remove(text, r"(?U)\s*\([^)]*\)", sign="(")


@takes_column_name
def drop_label(text: Column) -> Column:
    """Remove the prefix through the first colon, e.g. ``Gathering: Spring Supper`` becomes ``Spring Supper``."""
    return remove(text, r"(?U)^[^:]*:\s*", sign=":")


@takes_column_name
def unquote(text: Column) -> Column:
    """Remove one leading and one trailing double quote, each if present."""
    return remove(text, r'^"|"\z', sign='"')


@takes_column_name
def replace_first(text: Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of the literal ``old``."""
    position = F.instr(text, old)
    return F.when(
        position > 0, F.overlay(text, F.lit(new), position, len(old))
    ).otherwise(text)


@takes_column_name
def snake_case(header: Column) -> Column:
    """Convert to snake case, e.g. ``MemberStatus`` to ``member_status`` and ``2025 Miles`` to ``x2025_miles``."""
    words = F.lower(F.regexp_replace(header, "(?<=[a-z])(?=[A-Z])", " "))
    snake_cased = F.translate(
        F.trim(F.regexp_replace(words, "[^a-z0-9]+", " ")), " ", "_"
    )
    return F.regexp_replace(snake_cased, "^(?=[0-9])", "x")


@takes_column_name
def computed_once(value: Column) -> Column:
    """Wrap ``value`` in an optimization barrier so downstream filters and joins do not recompute it.

    Predicate pushdown inlines a column's expression at every reference, which is expensive for chained
    regexes. Filters on a generator's output cannot be pushed below it, and this generator emits exactly
    one row per input row. Use it in ``select``/``withColumn``.
    """
    return F.explode(F.array(value))
