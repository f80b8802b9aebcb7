"""Numbers from text, and what counts as a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
"""Text of a plain decimal number.  A cast alone would also take type suffixes
(``1.5d``) and hexadecimal numbers."""


def is_missing(col: Column) -> Column:
    """NULL or NaN.  NaN must be tested explicitly: Spark sorts it above every number."""
    return col.isNull() | F.isnan(col)


def finite_or_null(col: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities drop)."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(_INF)), col)


def text_to_double(col: Column) -> Column:
    """A double from text with surrounding spaces ignored; empty, NaN, n/a,
    other non-numeric or non-finite text gives NULL."""
    text = F.trim(col)
    return finite_or_null(F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))


def text_to_int(col: Column) -> Column:
    """An int from text with surrounding spaces ignored, NULL when it is not one."""
    return F.trim(col).try_cast("int")
