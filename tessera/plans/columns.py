"""Column-function jobs over the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bus, columns as C
from tessera.operators.http import http_records
from tessera.session import load_table


def _trip_times(spark, tables_dir):
    return bus.trip_times(load_table(spark, tables_dir, "bus_trips"))


def stamp_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed text lines stamped with the load clock."""
    return C.stamp_clock(load_table(spark, tables_dir, "text_feed").select("line_id"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _trip_times(spark, tables_dir).where(F.col("begin_ts").isNotNull()).select("card_id", "begin_time", "begin_ts")
    return C.date_parts(t, "begin_ts")


def date_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _trip_times(spark, tables_dir).where(F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull())
    days = t.select("begin_time", F.col("begin_day").alias("start"),
                    F.to_date(F.expr("convert_timezone(current_timezone(), 'UTC', cast(end_ts as timestamp_ntz))")).alias("end"))
    return C.date_arithmetic(days, "start", "end")


def time_conversion(spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    t = load_table(spark, tables_dir, "bus_trips").select("card_id", "bus_id", "recv_time")
    return C.time_conversion(t, "recv_time", zone)


def string_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = http_records(load_table(spark, tables_dir, "http_feed"), "URL", "Domain").select("offset", "URL", "Domain")
    return C.string_columns(recs, "URL", "Domain")


def text_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = http_records(load_table(spark, tables_dir, "http_feed"), "URL", "Domain").select("offset", "URL", "Domain")
    return C.text_matching(recs, "URL", "Domain")


def math_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = load_table(spark, tables_dir, "labelled_points").select("point_id", "features")
    return C.math_columns(pts, F.get(F.col("features"), 0), F.get(F.col("features"), 3)).drop("features")


def bit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.bit_columns(load_table(spark, tables_dir, "bus_trips").select("bus_id", "line_id"), "line_id")


def conditional_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_table(spark, tables_dir, "bus_trips").select("card_id", "station_from", "station_to")
    return C.conditional_columns(t, "station_from", "station_to")


def collection_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.collection_columns(load_table(spark, tables_dir, "labelled_points"), "features", "point_id")


def json_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of each document read back by JSON path from its JSON rendering."""
    docs = load_table(spark, tables_dir, "doc_store").select("doc_id", F.to_json("fields").alias("json"))
    return C.json_path(docs, "json", {"name": "$.name", "age": "$.age", "title": "$.title"})


DATE_PARTS_SQL = """
WITH p AS (SELECT card_id, begin_time, coalesce(
  CASE WHEN regexp_full_match(begin_time, '[0-9]{14}') THEN try_strptime(begin_time, '%Y%m%d%H%M%S') END,
  CASE WHEN regexp_full_match(begin_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(begin_time, '%Y-%m-%d %H:%M:%S') END) AS t
  FROM bus_trips)
SELECT card_id, begin_time, t AS begin_ts, year(t)::INT AS year, quarter(t)::INT AS quarter, month(t)::INT AS month,
  day(t)::INT AS day, dayofyear(t)::INT AS day_of_year, weekofyear(t)::INT AS week, (dayofweek(t) + 1)::INT AS weekday,
  hour(t)::INT AS hour, minute(t)::INT AS minute, second(t)::INT AS second
FROM p WHERE t IS NOT NULL"""

BIT_COLUMNS_SQL = """
SELECT bus_id, line_id, bin(line_id::BIGINT) AS binary, upper(hex(line_id::BIGINT)) AS base16, upper(hex(line_id::BIGINT)) AS hex,
  unhex(hex(line_id::BIGINT)) AS unhex, (line_id::BIGINT << 3) AS shl3, (line_id::BIGINT >> 1) AS shr1,
  (((-line_id::BIGINT) >> 60) & 15) AS ushr60, ~(line_id::BIGINT) AS "not"
FROM bus_trips"""

JSON_PATH_SQL = """
SELECT doc_id, to_json(fields)::VARCHAR AS json, fields['name'] AS name, fields['age'] AS age, fields['title'] AS title
FROM doc_store"""

TIME_CONVERSION_SQL = """
SELECT card_id, bus_id, recv_time AT TIME ZONE 'UTC' AS recv_time, floor(epoch(recv_time))::BIGINT AS epoch_s,
  strftime(to_timestamp(floor(epoch(recv_time))::BIGINT) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS local_text,
  strftime(recv_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS utc_text,
  recv_time AT TIME ZONE 'Asia/Shanghai' AS zone_wall_clock,
  recv_time AT TIME ZONE 'UTC' AS back_to_utc,
  to_timestamp(floor(epoch(recv_time))::BIGINT) AT TIME ZONE 'UTC' AS from_epoch
FROM bus_trips"""

CONDITIONAL_COLUMNS_SQL = """
SELECT card_id, station_from, station_to,
  coalesce(station_to, station_from, 0) AS first_present,
  CASE WHEN station_from > station_to THEN 'boarding' WHEN station_from < station_to THEN 'alighting' ELSE 'same' END AS larger,
  CASE WHEN station_from IS NULL THEN -1 ELSE station_from END AS if_null,
  greatest(station_from, station_to) AS greatest, least(station_from, station_to) AS least,
  coalesce(isnan(CASE WHEN station_to <> 0 THEN station_from::DOUBLE / station_to END), false) AS ratio_is_nan,
  CASE WHEN station_to <> 0 THEN station_from::DOUBLE / station_to END AS ratio_or_zero,
  station_to IS NULL AS y_null, station_to IS NOT NULL AS y_present,
  -station_from AS negated, station_from IS NOT NULL AS x_present
FROM bus_trips"""
