"""Column expressions used throughout the library.

Every helper returns a ``pyspark.sql.Column`` built from built-in Spark SQL
functions, so it stays inside whole-stage code generation.
"""

from propwise.functions.text import norm, strip_unicode, title_case, size_mid, size_num
from propwise.functions.numbers import finite_number, safe_div, temperature_bin, temperature_scale, decimal_text
from propwise.functions.dates import listing_date, absolute_date, DEFAULT_LISTING_DATE, AS_OF

__all__ = [
    "norm", "strip_unicode", "title_case", "size_mid", "size_num",
    "finite_number", "safe_div", "temperature_bin", "temperature_scale", "decimal_text",
    "listing_date", "absolute_date", "DEFAULT_LISTING_DATE", "AS_OF",
    
]
