"""Listing-date parsing with a fixed reference date instead of the clock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference day for relative dates such as "3 mo ago".
AS_OF = _dt.date(2024, 7, 1)
# Date given to listings whose date text is missing.
DEFAULT_LISTING_DATE = _dt.date(2025, 2, 19)
# Absolute formats, tried in this order; each must parse the whole text.
DATE_FORMATS = ("yyyy-MM-dd", "MMM d, yyyy", "M/d/yyyy", "d/M/yyyy")
# Shape each format needs; only matching texts are handed to the parser,
# which keeps failed parse attempts (and their exceptions) off the hot path.
_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
}


def absolute_date(c: Column) -> Column:
    """First of the absolute formats that parses the whole text, else null."""
    return F.coalesce(*[F.when(c.rlike(_SHAPES[f]), F.try_to_date(c, f)) for f in DATE_FORMATS])


def listing_date(c: Column, as_of: _dt.date = AS_OF) -> Column:
    """Date of a listing text.

    Text containing ``mo ago`` whose part before the first ``mo`` is an
    integer N (surrounding spaces allowed) is ``as_of`` minus N months, clamped
    to the month end; anything else goes through :func:`absolute_date`. An N
    that reaches back before the year 1 gives null.
    """
    before = F.substring_index(c, "mo", 1)
    is_relative = c.contains("mo ago") & before.rlike(r"^\s*[0-9]+\s*$")
    months = F.trim(before).try_cast("int")
    rel = F.when(months <= 12 * (as_of.year - 1), F.add_months(F.lit(as_of), -months))
    return F.when(is_relative, rel).otherwise(absolute_date(c))
