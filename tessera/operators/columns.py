"""Column-function catalogues: one projection per family of Spark built-ins, applied to real
columns.  Nothing is reimplemented; these jobs show the built-ins on the project's data and give
each family one tested place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.times import format_utc, utc_wall_clock


def stamp_clock(df: DataFrame, now: str | None = None) -> DataFrame:
    """Add the current date, timestamp, epoch seconds and epoch milliseconds (``now`` fixes them)."""
    ts = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    return df.select(
        "*",
        F.to_date(utc_wall_clock(ts)).alias("load_date"),
        ts.alias("load_ts"),
        F.unix_seconds(ts).alias("load_epoch_s"),
        F.unix_millis(ts).alias("load_epoch_ms"),
    )


def date_parts(df: DataFrame, ts: str) -> DataFrame:
    """Calendar fields of a timestamp, read on its UTC wall clock."""
    t = utc_wall_clock(F.col(ts))
    return df.select(
        "*",
        F.year(t).alias("year"), F.quarter(t).alias("quarter"), F.month(t).alias("month"),
        F.dayofmonth(t).alias("day"), F.dayofyear(t).alias("day_of_year"), F.weekofyear(t).alias("week"),
        F.dayofweek(t).alias("weekday"), F.hour(t).alias("hour"), F.minute(t).alias("minute"),
        F.second(t).alias("second"),
    )


def date_arithmetic(df: DataFrame, start: str, end: str) -> DataFrame:
    """Calendar shifts and differences between two dates."""
    s, e = F.col(start), F.col(end)
    return df.select(
        "*",
        F.datediff(e, s).alias("days_between"),
        F.date_add(s, 7).alias("plus_week"),
        F.date_sub(s, 7).alias("minus_week"),
        F.add_months(s, 1).alias("plus_month"),
        F.last_day(s).alias("month_end"),
        F.next_day(s, "Mon").alias("next_monday"),
        F.months_between(e, s).alias("months_between"),
        F.trunc(s, "month").alias("month_start"),
        F.date_trunc("week", s.cast("timestamp")).alias("week_start"),
    )


def time_conversion(df: DataFrame, ts: str, zone: str) -> DataFrame:
    """Epoch and time-zone conversions of a timestamp."""
    t = F.col(ts)
    secs = F.unix_seconds(t)
    return df.select(
        "*",
        secs.alias("epoch_s"),
        F.from_unixtime(secs, "yyyy-MM-dd HH:mm:ss").alias("local_text"),
        format_utc(t, "yyyy-MM-dd HH:mm:ss").alias("utc_text"),
        F.from_utc_timestamp(t, zone).alias("zone_wall_clock"),
        F.to_utc_timestamp(F.from_utc_timestamp(t, zone), zone).alias("back_to_utc"),
        F.timestamp_seconds(secs).alias("from_epoch"),
    )


def string_columns(df: DataFrame, text: str, other: str) -> DataFrame:
    """Slicing, padding, case, search and formatting of a text column."""
    s, o = F.col(text), F.col(other)
    return df.select(
        "*",
        F.ascii(s).alias("first_code"),
        F.concat(s, F.lit("|"), o).alias("joined"),
        F.concat_ws("/", s, o).alias("joined_ws"),
        F.format_string("%s has %d chars", s, F.length(s)).alias("described"),
        F.format_number(F.length(s).cast("double") * 1000.5, 2).alias("length_formatted"),
        F.initcap(s).alias("initcap"),
        F.instr(s, ".").alias("first_dot"),
        F.locate("/", s, 8).alias("slash_after_scheme"),
        F.lower(s).alias("lower"), F.upper(s).alias("upper"),
        F.lpad(o, 12, "*").alias("lpad"), F.rpad(o, 12, "*").alias("rpad"),
        F.ltrim(F.concat(F.lit("  "), o)).alias("ltrim"), F.rtrim(F.concat(o, F.lit("  "))).alias("rtrim"),
        F.trim(F.concat(F.lit(" "), o, F.lit(" "))).alias("trim"),
        F.repeat(F.lit("ab"), 3).alias("repeated"),
        F.reverse(o).alias("reversed"),
        F.split(s, "/", -1).alias("parts"),
        F.substring(s, 1, 10).alias("prefix"),
        F.substring_index(s, "/", 3).alias("origin"),
        F.translate(o, ".", "_").alias("translated"),
        F.expr("space(3)").alias("three_spaces"),
    )


def text_matching(df: DataFrame, text: str, other: str) -> DataFrame:
    """Regular-expression extraction and replacement, edit distance and phonetic codes."""
    s, o = F.col(text), F.col(other)
    return df.select(
        "*",
        F.regexp_extract(s, r"^([a-z]+)://([^/?]+)", 2).alias("host"),
        F.regexp_replace(s, r"[0-9]+", "#").alias("digits_masked"),
        F.levenshtein(s, o).alias("edit_distance"),
        F.soundex(o).alias("soundex"),
        s.rlike(r"\?id=[0-9]+$").alias("has_id"),
    )


def math_columns(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Rounding, powers, logarithms and trigonometry of two numeric columns."""
    ax = F.abs(x)
    return df.select(
        "*",
        ax.alias("abs"), F.ceil(x).alias("ceil"), F.floor(x).alias("floor"), F.rint(x).alias("rint"),
        F.round(x, 2).alias("round2"), F.signum(x).alias("signum"),
        F.pmod(F.floor(x * 10), F.lit(7)).alias("pmod7"),
        F.factorial((F.floor(ax) % 10).cast("int")).alias("factorial"),
        F.pow(x, 2).alias("square"), F.sqrt(ax).alias("sqrt"), F.cbrt(x).alias("cbrt"), F.hypot(x, y).alias("hypot"),
        F.exp(x).alias("exp"), F.expm1(x).alias("expm1"), F.log(ax + 1).alias("ln"), F.log10(ax + 1).alias("log10"),
        F.log1p(ax).alias("log1p"), F.log2(ax + 1).alias("log2"),
        F.sin(x).alias("sin"), F.cos(x).alias("cos"), F.tan(x).alias("tan"),
        F.asin(F.sin(x)).alias("asin"), F.acos(F.cos(x)).alias("acos"), F.atan(x).alias("atan"),
        F.atan2(y, x).alias("atan2"), F.sinh(x).alias("sinh"), F.cosh(x).alias("cosh"), F.tanh(x).alias("tanh"),
        F.degrees(x).alias("degrees"), F.radians(x).alias("radians"),
    )


def bit_columns(df: DataFrame, n: str) -> DataFrame:
    """Radix conversion and bit shifts of an integer column."""
    c = F.col(n).cast("bigint")
    return df.select(
        "*",
        F.bin(c).alias("binary"), F.conv(c.cast("string"), 10, 16).alias("base16"), F.hex(c).alias("hex"),
        F.unhex(F.hex(c)).alias("unhex"), F.shiftleft(c, 3).alias("shl3"), F.shiftright(c, 1).alias("shr1"),
        F.shiftrightunsigned(F.negate(c), 60).alias("ushr60"), F.bitwise_not(c).alias("not"),
    )


def conditional_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Null, NaN and branch handling over two numeric columns."""
    x, y = F.col(a), F.col(b)
    ratio = F.try_divide(x.cast("double"), y.cast("double"))
    return df.select(
        "*",
        F.coalesce(y, x, F.lit(0)).alias("first_present"),
        F.when(x > y, "boarding").when(x < y, "alighting").otherwise("same").alias("larger"),
        F.expr(f"if({a} IS NULL, -1, {a})").alias("if_null"),
        F.greatest(x, y).alias("greatest"), F.least(x, y).alias("least"),
        F.isnan(ratio).alias("ratio_is_nan"), F.nanvl(ratio, F.lit(0.0)).alias("ratio_or_zero"),
        F.isnull(y).alias("y_null"), F.isnotnull(y).alias("y_present"),
        F.negate(x).alias("negated"), (~x.isNull()).alias("x_present"),
    )


def collection_columns(df: DataFrame, arr: str, key: str) -> DataFrame:
    """Build and inspect arrays and structs."""
    a = F.col(arr)
    return df.select(
        key,
        F.array(F.get(a, 0), F.get(a, 1)).alias("first_two"),
        F.struct(F.get(a, 0).alias("x0"), F.size(a).alias("n")).alias("summary"),
        F.array_contains(F.transform(a, lambda v: v > 0), True).alias("any_positive"),
        F.size(a).alias("size"),
        F.sort_array(a).alias("sorted"),
        F.sort_array(a, asc=False).alias("sorted_desc"),
    )


def json_path(df: DataFrame, json_col: str, paths: dict[str, str]) -> DataFrame:
    """Values extracted from a JSON text column by path."""
    return df.select("*", *[F.get_json_object(F.col(json_col), p).alias(name) for name, p in paths.items()])
