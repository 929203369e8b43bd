"""Text normalization and size parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space in the Unicode sense (tabs, newlines,
# no-break and other Unicode spaces), not only ASCII blanks as trim() does.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def norm(c: Column | str) -> Column:
    """Matching key: stripped of outer Unicode white space and lower-cased."""
    return F.lower(strip_unicode(c))


# Marker placed before each letter run that follows a non-letter, so that
# initcap (which starts words only after spaces) starts a word there too.
_RUN_MARK = "\ufdd0 "


def title_case(c: Column | str, strip: bool = True) -> Column:
    """Title-case every maximal run of letters; other characters stay as they are.

    ``initcap`` only starts a word after a space; here a letter run starts
    after any non-letter, so ``j.p. nagar`` becomes ``J.P. Nagar`` and ``1st``
    becomes ``1St``. A marker and a space are inserted before every letter run
    that follows another non-letter, ``initcap`` capitalizes, and the markers
    are removed again. All three steps are code-generated expressions.
    """
    base = strip_unicode(c) if strip else _col(c)
    marked = F.regexp_replace(base, r"(?<=[^\p{L} ])(?=\p{L})", _RUN_MARK)
    return F.regexp_replace(F.initcap(marked), _RUN_MARK, "")


def size_mid(c: Column | str) -> Column:
    """Mid-point of an area text: the mean of its first and last digit runs.

    One run gives its value, none gives null; commas are not understood, so
    ``1,200`` gives 100.5.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"([0-9]+)"), 1)
    first = F.try_element_at(runs, F.lit(1)).cast("double")
    last = F.try_element_at(runs, F.lit(-1)).cast("double")
    return F.when(F.size(runs) > 0, (first + last) / 2.0)


def size_num(c: Column | str) -> Column:
    """First number of an area text: digits with an optional decimal part."""
    txt = F.regexp_extract(_col(c), r"([0-9]+(\.[0-9]+)?)", 1)
    return F.when(txt != "", txt.cast("double"))
