"""Time parsing and formatting that does not depend on the session time zone.

Text times are read as UTC by appending an explicit ``+0000`` offset before parsing; dates and
hours of epoch milliseconds come from integer arithmetic on the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Accepted text layouts: Spark pattern and a regular expression the text must match in full.
TIME_FORMATS = {
    "compact": ("yyyyMMddHHmmss", r"^[0-9]{14}\z"),
    "iso": ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
}


def parse_utc(c: Column, layout: str) -> Column:
    """Parse text in one named layout as a UTC instant; null when it does not match or is not a
    real date-time (for example 30 February)."""
    pattern, shape = TIME_FORMATS[layout]
    parsed = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(pattern + "Z"))
    return F.when(c.rlike(shape), parsed)


def parse_epoch_millis_text(c: Column, digits: int = 13) -> Column:
    """An all-digit text of ``digits`` characters read as epoch milliseconds."""
    return F.when(c.rlike(rf"^[0-9]{{{digits}}}\z"), F.timestamp_millis(c.try_cast("bigint")))


def parse_time_formats(c: Column, layouts=("compact", "iso"), epoch_millis: bool = False) -> Column:
    """The first layout that parses ``c``, as a UTC TIMESTAMP; null if none does."""
    candidates = [parse_utc(c, name) for name in layouts]
    if epoch_millis:
        candidates.append(parse_epoch_millis_text(c))
    return F.coalesce(*candidates)


# Epoch milliseconds whose microseconds still fit in 64 bits (about +-292,000 years).
MAX_TIMESTAMP_MS = 9_223_372_036_854


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP; null outside the representable range instead of an
    overflow error, so one absurd value in a text field cannot fail a whole job."""
    return F.when(ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(ms))


def utc_date_of_millis(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value (null outside the timestamp range)."""
    in_range = ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
    return F.when(in_range, F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int")))


def utc_hour_of_millis(ms: Column) -> Column:
    """The UTC hour (0-23) of an epoch-millisecond value."""
    return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as the TIMESTAMP_NTZ of its UTC wall clock, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def format_utc(ts: Column, pattern: str) -> Column:
    """Render a TIMESTAMP in UTC with a Spark datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.to_date(utc_wall_clock(ts))


def add_whole_days(ts: Column, days: int) -> Column:
    """Move an instant by whole 24-hour days in 64-bit milliseconds (no calendar rules)."""
    return F.timestamp_millis(F.unix_millis(ts) + F.lit(days * MS_PER_DAY))


def today_stamp() -> str:
    """Today's UTC date as ``yyyyMMdd``: the default load date of a daily load."""
    import datetime as dt

    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d")
