"""Text tokenising and line splitting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for null or empty text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                      F.array().cast("array<string>"))


def strip_blank(text: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optionally signed run of decimal digits."""
    return F.coalesce(text.rlike(r"^[+-]?[0-9]+\z"), F.lit(False))
