"""Text and log jobs over ``text_feed`` and ``access_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as T
from tessera.session import load_table


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "text_feed")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.word_count(feed(spark, tables_dir))


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.sorted_word_count(feed(spark, tables_dir))


def line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.line_frequency(feed(spark, tables_dir))


def access_log_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.access_log_rollup(load_table(spark, tables_dir, "access_lines"))


# Tokens of a line split on single spaces, trailing empty tokens dropped.
TOKENS_SQL = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ' '), ' ') END"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({TOKENS_SQL}) AS word FROM text_feed) GROUP BY word"""

SORTED_WORD_COUNT_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::BIGINT AS pos, word, count FROM ({WORD_COUNT_SQL})"""

LINE_FREQUENCY_SQL = "SELECT line, count(*) AS n FROM text_feed GROUP BY line"

ACCESS_LOG_ROLLUP_SQL = r"""
WITH m AS (
  SELECT regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([^\] ]+ [+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"',
    ['ip', 'ident', 'usr', 'tm', 'request', 'status', 'bytes', 'referrer', 'agent']) AS g,
    regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([^\] ]+ [+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"') AS ok
  FROM access_lines
)
SELECT CASE WHEN ok THEN g.ip END AS ip, CASE WHEN ok AND g.usr <> '-' THEN g.usr END AS "user",
  CASE WHEN ok THEN g.request END AS request, count(*) AS n,
  sum(CASE WHEN ok AND g.bytes <> '-' THEN try_cast(g.bytes AS BIGINT) ELSE 0 END)::BIGINT AS bytes
FROM m GROUP BY ALL"""
