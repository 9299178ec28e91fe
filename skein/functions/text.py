"""Text expressions: words, blank lines, white-space stripping, line layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a maximal run of Unicode letters (general category L); digits,
#: apostrophes, underscores, combining marks and everything else separate.
WORD_PATTERN = r"\p{L}+"

#: Keyword matching sees maximal runs of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

#: A blank line holds only characters U+0000..U+0020 (Java ``String.trim``).
BLANK_PATTERN = r"\A[\x00-\x20]*\z"

#: Leading or trailing Unicode white space, carriage return included.
EDGE_SPACE_PATTERN = r"(?U)\A\s+|\s+\z"


def words(col: Column | str) -> Column:
    """Array of the words of a text column, in order."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(WORD_PATTERN), 0)


def tokens(col: Column | str) -> Column:
    """Array of letter-or-digit runs, used for keyword matching."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(TOKEN_PATTERN), 0)


def is_blank(col: Column | str) -> Column:
    """True when the line is empty after trimming characters up to U+0020."""
    return (F.col(col) if isinstance(col, str) else col).rlike(BLANK_PATTERN)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, EDGE_SPACE_PATTERN, "")


def null_text(col: Column | str) -> Column:
    """The value as text, with NULL printed as ``null`` (Java string concatenation)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def full_match(col: Column | str, pattern: str) -> Column:
    """True when the regular expression matches the whole value."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A(?:" + pattern + r")\z")
