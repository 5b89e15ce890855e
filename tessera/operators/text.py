"""Word and line counts, and the combined-format access log roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_tokens


def tokens(lines: DataFrame, line_col: str = "line", sep: str = " ", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token (``word``) of each line, with its 0-based position ``token_pos``."""
    return lines.select(*keep, F.posexplode(split_tokens(F.col(line_col), sep)).alias("token_pos", "word"))


def word_count(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """Occurrences of each word; case-sensitive, no cleaning.  Partial counts are combined per task
    before the shuffle, so a very frequent word costs one row per task."""
    return tokens(lines, line_col, sep).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sorted_word_count(lines: DataFrame, line_col: str = "line", sep: str = " ") -> DataFrame:
    """Word counts with their 1-based position, most frequent first, then by word in byte order.

    Positions come from a distributed numbering of the range-sorted counts, so no task has to
    hold every distinct word.
    """
    from tessera.operators.ordering import with_positions

    counts = word_count(lines, line_col, sep)
    ranked = with_positions(counts, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("pos", "word", "count")


def line_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often each distinct line occurs, compared exactly."""
    return lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("n"))


# Combined log format: address, ident, user, [time], "request", status, bytes, "referrer", "agent".
ACCESS_LOG_PATTERN = (
    r'^([0-9.]+) (\S+) (\S+) \[([^\] ]+ [+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"'
)


def access_log_rollup(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Requests and bytes per client address, user and request.

    Lines that do not match the pattern share one group with every key null and add no bytes; a
    ``-`` user is anonymous (null) and ``-`` bytes count as 0.
    """
    line = F.col(line_col)
    matched = line.rlike(ACCESS_LOG_PATTERN)

    def part(i: int):
        return F.when(matched, F.regexp_extract(line, ACCESS_LOG_PATTERN, i))

    user = part(3)
    size = part(7)
    parsed = lines.select(
        part(1).alias("ip"),
        F.when(user != "-", user).alias("user"),
        part(5).alias("request"),
        F.when(matched & (size != "-"), size.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("_bytes"),
    )
    return parsed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_bytes").cast("bigint").alias("bytes")
    )
