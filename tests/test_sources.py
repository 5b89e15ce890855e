"""File sources and sinks: round trips through text, delimited, JSON and merged Parquet folders."""

import os

from tessera.sources import files


def test_delimited_with_header_and_schema(spark, scratch):
    path = os.path.join(scratch, "people.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up rows for the test.
        f.write("name;age;job\nJorge;30;Developer\nBob;;Engineer\n")
    got = files.delimited(spark, path, sep=";", header=True, schema="name STRING, age INT, job STRING").collect()
    assert [tuple(r) for r in got] == [("Jorge", 30, "Developer"), ("Bob", None, "Engineer")]
    raw = files.delimited(spark, path, sep=";", header=False).collect()
    assert raw[0][0] == "name" and len(raw) == 3


def test_json_lines_absent_field_is_null(spark, scratch):
    path = os.path.join(scratch, "people.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"name":"Michael"}\n{"name":"Andy","age":30}\n')
    got = files.json_lines(spark, path, "name STRING, age BIGINT").collect()
    assert [tuple(r) for r in got] == [("Michael", None), ("Andy", 30)]


def test_merged_parquet_with_partition_discovery(spark, scratch):
    squares = spark.createDataFrame([(i, i * i) for i in range(1, 6)], "value int, square int")
    cubes = spark.createDataFrame([(i, i ** 3) for i in range(6, 11)], "value int, cube int")
    squares.write.parquet(os.path.join(scratch, "t", "key=1"))
    cubes.write.parquet(os.path.join(scratch, "t", "key=2"))
    merged = files.merged_parquet(spark, os.path.join(scratch, "t"))
    assert sorted(merged.columns) == ["cube", "key", "square", "value"]
    rows = {r.value: (r.square, r.cube, r.key) for r in merged.collect()}
    assert rows[2] == (4, None, 1) and rows[7] == (None, 343, 2)


def test_text_round_trip_keeps_carriage_returns(spark, scratch):
    df = spark.createDataFrame([("a\r",), ("",), ("b c",)], "line string")
    files.write_text(df, "line", os.path.join(scratch, "txt"))
    back = spark.read.option("lineSep", "\n").text(os.path.join(scratch, "txt")).collect()
    assert sorted(r.value for r in back) == ["", "a\r", "b c"]
    default = files.text_lines(spark, os.path.join(scratch, "txt")).collect()
    assert sorted(r.value for r in default) == ["", "a", "b c"]


def test_query_file_and_partitioned_write(spark, scratch):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (1, "z")], "k int, v string")
    files.write_parquet(df, os.path.join(scratch, "p"), partition_by=["k"])
    assert {"k=1", "k=2"} <= set(os.listdir(os.path.join(scratch, "p")))
    got = files.query_file(spark, "parquet", os.path.join(scratch, "p"), "k, v").groupBy("k").count()
    assert {r.k: r["count"] for r in got.collect()} == {1: 2, 2: 1}
