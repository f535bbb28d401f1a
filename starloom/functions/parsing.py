"""Strict parsing of the raw text fields of the feeds.

Spark's casts are lenient: they trim tabs and newlines, accept exponents
(``1e3``) and read ``2020-003-05`` as a date.  The warehouse accepts only the
forms below, so each parser first matches a pattern and then casts; anything
else becomes null, which the loaders turn into a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding ASCII spaces, optional sign, ASCII digits.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
# Plain decimal text: as above, with at most one decimal point and >= 1 digit.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
# Sale date text: four-digit year, one- or two-digit month and day, '-' between.
SALE_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
SALE_DATE_FORMAT = "yyyy-M-d"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long_text(c) -> Column:
    """64-bit integer text to bigint; null when the text is not integer text
    or out of range."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("bigint"))


def parse_int_text(c) -> Column:
    """32-bit integer text to int; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_decimal_text(c, precision: int = 27, scale: int = 15) -> Column:
    """Plain decimal text to an exact decimal; null for '', '$85.35', 'N/A'.
    Longer fractions are rounded to ``scale`` digits, halves away from zero."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def parse_sale_date(c) -> Column:
    """``yyyy-M-d`` text to a date; null when malformed or not a real day."""
    c = _col(c)
    return F.when(c.rlike(SALE_DATE_TEXT), F.try_to_date(c, SALE_DATE_FORMAT))
