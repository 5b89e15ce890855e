"""Column-function jobs and other jobs without reference SQL, checked through invariants."""

import datetime as dt
import math
import os
import re

from pyspark.sql import functions as F

from tessera.operators import columns as C
from tessera.plans import columns as plans
from tessera.plans import extensions, relational, storage


def test_string_columns_match_python(spark):
    df = spark.createDataFrame([("http://a.test/x/y?id=7", "a.test")], "u string, d string")
    r = C.string_columns(df, "u", "d").first()
    u, d = r.u, r.d
    assert r.first_code == ord(u[0]) and r.joined == f"{u}|{d}" and r.joined_ws == f"{u}/{d}"
    assert r.upper == u.upper() and r.reversed == d[::-1] and r.lpad == d.rjust(12, "*") and r.rpad == d.ljust(12, "*")
    assert r.origin == "http://a.test" and r.parts == u.split("/") and r.translated == "a_test"
    assert r.first_dot == u.index(".") + 1 and r.three_spaces == "   " and r.trim == d and r.repeated == "ababab"


def test_text_matching(spark):
    df = spark.createDataFrame([("http://img.a.test/p?id=42", "img.a.test")], "u string, d string")
    r = C.text_matching(df, "u", "d").first()
    assert r.host == "img.a.test" and r.digits_masked == "http://img.a.test/p?id=#" and r.has_id
    assert r.edit_distance == len("http://") + len("/p?id=42")


def test_math_columns_match_python(spark):
    df = spark.createDataFrame([(-2.5, 4.0)], "x double, y double")
    r = C.math_columns(df, F.col("x"), F.col("y")).first()
    assert (r.abs, r.ceil, r.floor, r.signum, r.square) == (2.5, -2, -3, -1.0, 6.25)
    assert math.isclose(r.hypot, math.hypot(-2.5, 4.0)) and math.isclose(r.cbrt, -(2.5 ** (1 / 3)))
    assert r.factorial == 2 and r.pmod7 == (-25) % 7 and math.isclose(r.atan2, math.atan2(4.0, -2.5))


def test_bit_and_conditional_columns(spark):
    df = spark.createDataFrame([(5, 3), (2, None), (None, 0)], "a int, b int")
    rows = C.conditional_columns(df, "a", "b").collect()
    assert [r.first_present for r in rows] == [3, 2, 0]
    assert [r.larger for r in rows] == ["boarding", "same", "same"]
    assert [r.if_null for r in rows] == [5, 2, -1]
    b = C.bit_columns(spark.createDataFrame([(10,)], "n int"), "n").first()
    assert (b.binary, b.hex, b.shl3, b.shr1, b["not"], b.ushr60) == ("1010", "A", 80, 5, -11, 15)


def test_time_conversion_and_date_arithmetic(spark):
    ts = dt.datetime(2025, 6, 1, 23, 30)
    r = C.time_conversion(spark.createDataFrame([(ts,)], "t timestamp"), "t", "Asia/Shanghai").first()
    assert r.utc_text == "2025-06-01 23:30:00" and r.zone_wall_clock == dt.datetime(2025, 6, 2, 7, 30)
    assert r.back_to_utc == ts and r.from_epoch == ts
    d = C.date_arithmetic(spark.createDataFrame([(dt.date(2025, 1, 31), dt.date(2025, 3, 1))], "s date, e date"), "s", "e").first()
    assert (d.days_between, d.plus_month, d.month_end, d.month_start) == (29, dt.date(2025, 2, 28), dt.date(2025, 1, 31), dt.date(2025, 1, 1))
    assert d.next_monday == dt.date(2025, 2, 3)


def test_stamp_clock_fixed_and_live(spark):
    df = spark.createDataFrame([(1,)], "id int")
    r = C.stamp_clock(df, "2025-06-01 10:00:00").first()
    assert r.load_epoch_s == 1748772000 and r.load_epoch_ms == 1748772000000 and r.load_date == dt.date(2025, 6, 1)
    live = C.stamp_clock(df).first()
    assert abs(live.load_epoch_s - dt.datetime.now(dt.timezone.utc).timestamp()) < 600


def test_collection_columns(spark):
    df = spark.createDataFrame([(1, [3.0, -1.0, 2.0])], "point_id long, features array<double>")
    r = C.collection_columns(df, "features", "point_id").first()
    assert r.first_two == [3.0, -1.0] and r.size == 3 and r.sorted == [-1.0, 2.0, 3.0] and r.any_positive
    assert r.summary.n == 3


def test_distinct_aggs_bounds(spark, sf001):
    got = relational.distinct_aggs(spark, sf001).collect()
    exact = {r.line_id: r.c for r in spark.read.parquet(os.path.join(sf001, "bus_trips.parquet"))
             .groupBy("line_id").agg(F.count_distinct("card_id").alias("c")).collect()}
    assert all(abs(r.approx_cards - exact[r.line_id]) <= 0.15 * max(exact[r.line_id], 1) for r in got)


def test_bucketed_table_groups_without_shuffle(spark, sf001):
    df = storage.bucketed_write(spark, sf001)
    assert df.count() > 0
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_flat_map_rows_parses_query_strings(spark, sf001):
    rows = extensions.flat_map_rows(spark, sf001).collect()
    assert rows and all(re.fullmatch(r"[^=&]*", r.key) for r in rows)


def test_row_level_date_parts_agree_with_python(spark, sf001):
    r = plans.date_parts(spark, sf001).first()
    t = r.begin_ts
    assert (r.year, r.month, r.day, r.hour, r.minute, r.second) == (t.year, t.month, t.day, t.hour, t.minute, t.second)
    assert r.weekday == (t.isoweekday() % 7) + 1
