"""Column expressions built only from Spark built-ins, so they stay inside generated code."""

from tessera.functions.numbers import long_or_null
from tessera.functions.text import first_token, split_tokens
from tessera.functions.times import (
    format_utc,
    parse_time_formats,
    utc_date_of_millis,
    utc_hour_of_millis,
)

__all__ = [
    "first_token",
    "format_utc",
    "long_or_null",
    "parse_time_formats",
    "split_tokens",
    "utc_date_of_millis",
    "utc_hour_of_millis",
]
