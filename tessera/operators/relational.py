"""Keyed-collection and relational operations on DataFrames.

These cover the pair-collection vocabulary (join by key, cogroup, subtract by key, group values,
first and last per key, whole-row subtract) with explicit null and order rules, since grouped
values, ``first`` and row subtraction are otherwise unordered or ambiguous.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_by_key(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Equi-join on ``on``; duplicate keys multiply.  SQL semantics (null never matches) unless
    ``null_safe``, where a null key matches a null key as object keys do."""
    if not null_safe:
        return left.join(right, on, how)
    l = left.select(*[F.col(c).alias(f"_l_{c}") if c in on else F.col(c) for c in left.columns])
    cond = reduce(lambda a, b: a & b, [F.col(f"_l_{c}").eqNullSafe(right[c]) for c in on])
    joined = l.join(right, cond, how)
    keys = [F.coalesce(F.col(f"_l_{c}"), right[c]).alias(c) for c in on]
    rest = [c for c in left.columns if c not in on] + [c for c in right.columns if c not in on]
    return joined.select(*keys, *rest)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str = "left_values", right_name: str = "right_values") -> DataFrame:
    """Every key of either side with the sorted values of both; a missing side is ``[]``.

    Both sides are tagged into one relation and grouped once: one shuffle, no join.  Values are
    wrapped in a struct so that nulls are kept.
    """
    l = left.select(F.col(key).alias("_k"), F.struct(F.col(left_value).alias("v")).alias("_l"),
                    F.lit(None).cast(f"struct<v:{dict(right.dtypes)[right_value]}>").alias("_r"))
    r = right.select(F.col(key).alias("_k"), F.lit(None).cast(f"struct<v:{dict(left.dtypes)[left_value]}>").alias("_l"),
                     F.struct(F.col(right_value).alias("v")).alias("_r"))
    both = l.unionByName(r)
    return both.groupBy(F.col("_k").alias(key)).agg(
        F.transform(F.sort_array(F.collect_list("_l")), lambda s: s["v"]).alias(left_name),
        F.transform(F.sort_array(F.collect_list("_r")), lambda s: s["v"]).alias(right_name),
    )


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Each key with the sorted list of its values, duplicates and nulls kept."""
    return df.groupBy(key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v")))), lambda s: s["v"]).alias(name)
    )


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` not found in ``b`` (compared null-safely on every column), keeping the other
    duplicates of ``a``: ``[1, 1, 2, 2] - [2] = [1, 1]``."""
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in a.columns])
    return a.join(b, cond, "left_anti")


def first_last_by_key(df: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """The first and last value of each key by ``order`` (the order columns must break ties)."""
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(key).agg(
        F.min_by(F.col(value), ordering).alias("first_value"),
        F.max_by(F.col(value), ordering).alias("last_value"),
        F.count(F.lit(1)).alias("n"),
    )


def key_by(lines: DataFrame, line_col: str, sep: str, index: int, key_name: str = "key") -> DataFrame:
    """Key each line by one of its separated fields, keeping the whole line as the value."""
    import re

    return lines.select(F.get(F.split(F.col(line_col), re.escape(sep), -1), index).alias(key_name),
                        F.col(line_col).alias("value"))


def format_records(df: DataFrame, cols: list[str], sep: str = ",", null_text: str = "") -> DataFrame:
    """Render rows as delimited text; nulls become ``null_text`` so no field silently vanishes."""
    return df.select(
        F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in cols]).alias("value")
    )


def conform(df: DataFrame, schema: str | object) -> DataFrame:
    """Bind columns by name to a declared schema: select, order and cast them; a value that does
    not convert becomes null instead of failing the job."""
    from pyspark.sql.types import StructType, _parse_datatype_string

    st = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in st.fields])


def top_k(df: DataFrame, col: str, k: int, largest: bool = True) -> DataFrame:
    """The ``k`` largest (or smallest) rows by a numeric column, duplicates kept; each task keeps
    only ``k`` candidates."""
    order = F.col(col).desc() if largest else F.col(col).asc()
    return df.where(F.col(col).isNotNull()).orderBy(order).limit(k)


def column_stats(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Sum, average, minimum, maximum and count of a column per group."""
    return df.groupBy(*keys).agg(
        F.sum(col).alias("sum"), F.avg(col).alias("avg"), F.min(col).alias("min"), F.max(col).alias("max"),
        F.count(col).alias("count"),
    )
