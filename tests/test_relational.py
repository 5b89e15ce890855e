"""Keyed pairs: joins, cogroup, subtract and per-key values on two small keyed tables."""

from tessera.operators import relational as R

A = [(1, 5), (2, 6), (3, 7), (1, 8)]
B = [(9, 5), (4, 6), (5, 7), (1, 8)]


def pairs(spark, rows, value):
    return spark.createDataFrame(rows, f"k int, {value} int")


def test_joins(spark):
    a, b = pairs(spark, A, "x"), pairs(spark, B, "y")
    inner = sorted(tuple(r) for r in R.join_by_key(a, b, ["k"]).collect())
    assert inner == [(1, 5, 8), (1, 8, 8)]
    left = sorted(tuple(r) for r in R.join_by_key(a, b, ["k"], "left").collect())
    assert left == [(1, 5, 8), (1, 8, 8), (2, 6, None), (3, 7, None)]
    right = sorted(tuple(r) for r in R.join_by_key(a, b, ["k"], "right").select("k", "x", "y").collect())
    assert right == [(1, 5, 8), (1, 8, 8), (4, None, 6), (5, None, 7), (9, None, 5)]
    anti = sorted(tuple(r) for r in a.join(b, "k", "left_anti").collect())
    assert anti == [(2, 6), (3, 7)]


def test_null_keys(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k int, x int")
    b = spark.createDataFrame([(None, 10), (2, 20)], "k int, y int")
    assert R.join_by_key(a, b, ["k"]).count() == 1
    got = sorted((tuple(r) for r in R.join_by_key(a, b, ["k"], null_safe=True).collect()), key=str)
    assert got == [(2, 2, 20), (None, 1, 10)]


def test_cogroup_missing_side_is_empty(spark):
    got = {r.k: (r.left_values, r.right_values) for r in R.cogroup(pairs(spark, A, "x"), pairs(spark, B, "y"), "k", "x", "y").collect()}
    assert got == {1: ([5, 8], [8]), 2: ([6], []), 3: ([7], []), 4: ([], [6]), 5: ([], [7]), 9: ([], [5])}


def test_subtract_keeps_other_duplicates(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (None,)], "v int")
    assert sorted(r.v for r in R.subtract_rows(a, b).collect()) == [1, 1]


def test_group_values_and_first_last(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, None, 2), (1, 5, 3), (2, 6, 1)], "k int, v int, t int")
    got = {r.k: r["values"] for r in R.group_values(df, "k", "v").collect()}
    assert got == {1: [None, 5, 5], 2: [6]}
    fl = {r.k: (r.first_value, r.last_value) for r in R.first_last_by_key(df.where("v is not null"), "k", "v", ["t"]).collect()}
    assert fl == {1: (5, 5), 2: (6, 6)}


def test_reduce_and_top_k(spark):
    df = pairs(spark, A, "x")
    assert {r.k: r.sum for r in R.column_stats(df, ["k"], "x").collect()} == {1: 13, 2: 6, 3: 7}
    nums = spark.createDataFrame([(v,) for v in [67865, 45648, 27246, 9, 45648, None]], "n int")
    assert [r.n for r in R.top_k(nums, "n", 3).collect()] == [67865, 45648, 45648]


def test_conform_and_format(spark):
    df = spark.createDataFrame([("00017499", "x", None)], "bus string, s string, n int")
    r = R.conform(df, "n INT, bus INT, s STRING").first()
    assert tuple(r) == (None, 17499, "x")
    assert R.format_records(df, ["bus", "s", "n"]).first().value == "00017499,x,"
