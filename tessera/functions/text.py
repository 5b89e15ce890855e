"""Tokenising text the way a plain single-character split does.

Splitting ``"a  b "`` on one space yields ``a``, ``""`` and ``b``: empty tokens from leading or
repeated separators are kept, trailing empty tokens are dropped, an empty line gives one empty
token and a line of only separators gives none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column, sep: str = " ") -> Column:
    """ARRAY<STRING> of the tokens of ``line`` split on the literal ``sep``."""
    quoted = re.escape(sep)
    # A single character is trimmed in linear time, also from very long runs.
    stripped = F.rtrim(line, F.lit(sep)) if len(sep) == 1 else F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    only_separators = (stripped == F.lit("")) & (line != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def first_token(line: Column, sep: str = " ") -> Column:
    """Text before the first ``sep`` (all of it when there is none; empty when it starts with one)."""
    return F.substring_index(line, sep, 1)


def word_tokens(value: Column) -> Column:
    """Search tokens: lower-cased runs of Unicode letters or digits."""
    return F.filter(
        F.split(F.lower(value), r"[^\p{L}\p{N}]+", -1), lambda t: t != F.lit("")
    )
