"""Numeric helpers: null-safe division, temperature categories, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when either side is null or the divisor is zero."""
    return F.try_divide(num, den)


def finite_number(c: Column) -> Column:
    """``c`` as a double; null for anything else, as text, NaN, an infinity, or a number with a type letter (``12d``)."""
    number = F.when(~c.cast("string").rlike(r"[0-9.]\s*[dDfF]\s*$"), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def temperature_bin(t: Column) -> Column:
    """Interval bins: (0, 20] cold, (20, 30] moderate, (30, 40] hot, else null."""
    return (F.when((t > 0) & (t <= 20), "cold")
             .when((t > 20) & (t <= 30), "moderate")
             .when((t > 30) & (t <= 40), "hot"))


def temperature_scale(t: Column) -> Column:
    """Open scale: below 15 cold, 15 to 30 inclusive moderate, above 30 hot."""
    return (F.when(t < 15, "cold")
             .when(t <= 30, "moderate")
             .when(t > 30, "hot"))


def decimal_text(x: Column, max_digits: int = 17) -> Column:
    """Shortest plain decimal text of a double with at least one fractional digit.

    28 gives ``28.0`` and 27.41 gives ``27.41``: the first scale k at which
    rounding leaves the value unchanged is the shortest exact form.
    """
    out = None
    for k in range(1, max_digits + 1):
        txt = F.round(x, k).cast(f"decimal(38,{k})").cast("string")
        cond = F.round(x, k) == x
        out = F.when(cond, txt) if out is None else out.when(cond, txt)
    return F.when(x.isNotNull(), out.otherwise(x.cast("string")))
