"""Strict scalar parsers for untrusted text fields.

ANSI mode is on in Spark 4, so every conversion goes through ``try_*``
functions and a shape check, and never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO-8601 date-time with optional seconds and fraction, and ``Z`` or an
#: offset like ``+02:00``, ``+0200`` or ``+02``.  The shape check keeps the lenient
#: datetime parser from accepting lower-case ``z``, bare dates or space separators.
ISO_INSTANT_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]"

#: English ``Mon d, yyyy`` dates such as ``Feb 1, 2007``; month in any case,
#: runs of spaces allowed between the parts.
MONTH_DAY_YEAR_SHAPE = r"\A[A-Za-z]{3} +\d{1,2}, +\d{4}\z"
MONTH_DAY_YEAR_FORMAT = "MMM d, yyyy"

#: Base-10 integer: optional sign, ASCII digits.
INTEGER_SHAPE = r"\A[+-]?[0-9]+\z"

#: The same with optional surrounding ASCII white space.
PADDED_INTEGER_SHAPE = r"\A\s*[+-]?[0-9]+\s*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_instant(col: Column | str) -> Column:
    """UTC instant of an ISO-8601 date-time with offset; NULL when invalid.

    Impossible dates and hours (``2009-02-30``, hour 25) are NULL because
    Spark resolves fields strictly.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_INSTANT_SHAPE), F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def month_day_year(col: Column | str) -> Column:
    """Midnight UTC of a ``Mon d, yyyy`` date; NULL for anything else."""
    c = _c(col)
    return F.when(
        c.rlike(MONTH_DAY_YEAR_SHAPE),
        F.try_to_timestamp(F.regexp_replace(c, " +", " "), F.lit(MONTH_DAY_YEAR_FORMAT)),
    )


def strict_long(col: Column | str) -> Column:
    """64-bit integer from ``[+-]digits``; NULL otherwise or on overflow."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_SHAPE), c.try_cast("long"))


def padded_long(col: Column | str) -> Column:
    """As :func:`strict_long`, allowing surrounding white space."""
    c = _c(col)
    return F.when(c.rlike(PADDED_INTEGER_SHAPE), F.trim(c, F.lit(" \t\n\u000b\f\r")).try_cast("long"))
