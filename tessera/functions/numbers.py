"""Strict number parsing for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer: optional sign, digits, nothing else (``\z`` so a trailing newline fails).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A base-10 decimal such as ``-12``, ``3.5`` or ``.5``.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def long_or_null(c: Column) -> Column:
    """``c`` as BIGINT when it is exactly a base-10 integer within range, else null.

    Spark's cast alone trims blanks and accepts other spellings, so the text is checked first.
    """
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def double_or_null(c: Column) -> Column:
    """``c`` as DOUBLE when it is a plain base-10 decimal, else null."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
