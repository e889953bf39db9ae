"""Normalize person names, extract first and last names, and split values that list multiple people."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterbook.functions.by_name import takes_column_name
from musterbook.functions.text import empty_to_null, remove, strip

# Honorifics that may precede a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Mx", "Dr")

_ANY_TITLE = "|".join(TITLES)
_TITLE_OR_NON_LETTERS = rf"(?U)^\s*(?i:{_ANY_TITLE})\.?\s+(?=\S)|[^\p{{L}}']+"
_ALREADY_NORMALIZED = rf"^(?!(?:{_ANY_TITLE}) )[A-Z][a-z]*+(?: [A-Z][a-z]*+){{0,3}}\z"


@takes_column_name
def standardize_name(name: Column) -> Column:
    """``Dr. TAVI o'brel-munt`` becomes ``Tavi O'Brel Munt``.

    One leading title goes, everything but letters and apostrophes turns into single spaces, and the
    rest is lower case except for each a-z that starts a word. Most names are typed that way already;
    one cheap match lets them skip the rewriting.
    """
    words = F.lower(F.trim(F.regexp_replace(name, _TITLE_OR_NON_LETTERS, " ")))
    return F.when(name.rlike(_ALREADY_NORMALIZED), name).otherwise(
        _capitalize_ascii_initials(words)
    )


def _capitalize_ascii_initials(words: Column) -> Column:
    """Capitalize a-z at the start of a word or after an apostrophe.

    ``initcap`` only splits on spaces and also capitalizes non-ASCII letters, so temporarily add a space
    after each apostrophe and escape initials outside a-z with an underscore.
    """
    spaced = F.replace(words, F.lit("'"), F.lit("' "))
    escaped = F.regexp_replace(spaced, r"(?<![^ ])(?=[^a-z ])", "_")
    return F.replace(F.replace(F.initcap(escaped), F.lit("_")), F.lit("' "), F.lit("'"))


@takes_column_name
def name_parts(full_name: Column) -> dict[str, Column]:
    """Split a name at the last space into ``first_name`` and ``last_name``. A single word is used for both."""
    name = F.trim(full_name)
    last_name = F.substring_index(name, " ", -1)
    given_names = F.rtrim(F.left(name, F.length(name) - F.length(last_name)))
    return {
        "first_name": F.when(name.contains(" "), given_names).otherwise(name),
        "last_name": empty_to_null(last_name),
    }


@takes_column_name
def drop_doctor_titles(text: Column) -> Column:
    """Remove every occurrence of ``Dr.`` that starts at a word boundary."""
    return remove(text, r"(?U)(?<![\p{L}\p{Nd}_])Dr\.\s*", sign="Dr.")


@takes_column_name
def expand_shared_surname(people: Column) -> Column:
    """Expand ``Al & Bo Vrend`` to ``[Al Vrend, Bo Vrend]``. Wrap other text in a single-element array."""
    surname = F.substring_index(people, " ", -1)
    given_names = F.split(
        F.left(people, F.length(people) - F.length(surname) - 1), " & "
    )
    full_names = F.transform(
        given_names, lambda given_name: F.concat_ws(" ", given_name, surname)
    )
    return F.when(people.contains(" & "), full_names).otherwise(F.array(people))


@takes_column_name
def split_people(cell: Column) -> Column:
    """Split semicolon-separated names into an array, preserving order and expanding shared surnames."""
    entries = F.transform(F.split(cell, ";"), lambda entry: strip(entry))
    return F.flatten(F.transform(entries, expand_shared_surname))
