"""Text tests and conversions.

The policy systems compare text without regard to case and trailing spaces, but keep accents
apart. ``fold`` is the one place that says so; keys are folded once and then compared as plain
bytes, which keeps joins and aggregations on their hash-based paths.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, column


def fold(text: ColumnOrName) -> Column:
    """The form in which codes and names are compared: upper case, no trailing spaces."""
    return F.upper(F.rtrim(text))


def is_one_of(text: ColumnOrName, *values: str) -> Column:
    """Whether the folded text is among ``values``; null for null text."""
    return fold(text).isin([value.upper() for value in values])


def is_yes(flag: ColumnOrName) -> Column:
    return fold(flag) == "Y"


def contains_ignore_case(text: ColumnOrName, part: str) -> Column:
    """Whether the text contains ``part`` literally, in any case."""
    return F.upper(text).contains(part.upper())


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Whether the whole text, a final line break included, matches a regular expression."""
    return column(text).rlike(rf"(?s)\A(?:{pattern})\z")


def strip_whitespace(text: ColumnOrName) -> Column:
    """The text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def non_empty(text: ColumnOrName) -> Column:
    """The text, null where it is empty."""
    return F.nullif(column(text), F.lit(""))


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """The text for a report cell of ``width`` characters, with dots where more follows."""
    cut = F.concat(F.substring(text, 1, width), F.lit("..."))
    return F.when(F.length(text) > width, cut).otherwise(column(text))


def parse_integer(text: ColumnOrName) -> Column:
    """The bigint that a text spells with an optional sign and digits only, else null."""
    stripped = strip_whitespace(text)
    return F.when(matches_fully(stripped, "[+-]?[0-9]+"), stripped.try_cast("bigint"))
