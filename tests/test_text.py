"""Tokenising and counting text."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import first_token, split_tokens, word_tokens
from tessera.operators import text as T


def java_like_split(line: str) -> list[str]:
    """Brute force: split on single spaces, then drop trailing empty tokens (an empty line keeps
    its one empty token)."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = [
    "", " ", "   ", "a", "a b", "a  b", " a", "a ", "a b  ", "\ta b\r", "x\r", "é 数据 ,", "a\n ",
    "spam spam", "  lead and trail  ",
]


@pytest.mark.parametrize("line", LINES)
def test_split_tokens_matches_single_space_split(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(split_tokens(F.col("line")).alias("t")).first().t
    assert got == java_like_split(line)


def test_split_tokens_null_line_gives_null(spark):
    got = spark.createDataFrame([(None,)], "line string").select(split_tokens(F.col("line")).alias("t")).first().t
    assert got is None


def test_word_count_against_brute_force(spark):
    rows = [(i, line) for i, line in enumerate(LINES * 3)]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {r.word: r["count"] for r in T.word_count(df).collect()}
    want = Counter(w for _, line in rows for w in java_like_split(line))
    assert got == dict(want)


def test_sorted_word_count_positions(spark):
    df = spark.createDataFrame([("b a a",), ("c b a",), ("",)], "line string")
    got = [(r.pos, r.word, r["count"]) for r in T.sorted_word_count(df).orderBy("pos").collect()]
    assert got == [(1, "a", 3), (2, "b", 2), (3, "", 1), (4, "c", 1)]


def test_line_frequency_exact(spark):
    df = spark.createDataFrame([("x",), ("x",), ("x ",), ("",), ("X",)], "line string")
    got = {r.line: r.n for r in T.line_frequency(df).collect()}
    assert got == {"x": 2, "x ": 1, "": 1, "X": 1}


def test_first_token(spark):
    df = spark.createDataFrame([("spam a",), (" spam",), ("",), ("solo",)], "line string")
    got = [r.k for r in df.select(first_token(F.col("line")).alias("k")).collect()]
    assert got == ["spam", "", "", "solo"]


def test_search_tokens_split_on_non_letters(spark):
    df = spark.createDataFrame([("Hello, World-42 数据!x",)], "v string")
    got = df.select(word_tokens(F.col("v")).alias("t")).first().t
    assert got == ["hello", "world", "42", "数据", "x"]


def test_access_log_rollup_groups(spark):
    # Made-up log lines for the test.
    lines = [
        '10.0.0.1 - - [01/Jun/2025:10:00:00 +0800] "GET / HTTP/1.1" 200 100 "-" "curl"',
        '10.0.0.1 - - [01/Jun/2025:10:00:01 +0800] "GET / HTTP/1.1" 200 - "-" "curl" extra',
        '10.0.0.2 - "bob" [01/Jun/2025:10:00:02 +0800] "POST /x HTTP/1.1" 201 50 "r" "a"',
        "2001:db8::1 - - [01/Jun/2025:10:00:03 +0800] \"GET / HTTP/1.1\" 200 7 \"-\" \"c\"",
        "truncated line",
        "",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {(r.ip, r.user, r.request): (r.n, r.bytes) for r in T.access_log_rollup(df).collect()}
    assert got == {
        ("10.0.0.1", None, "GET / HTTP/1.1"): (2, 100),
        ("10.0.0.2", '"bob"', "POST /x HTTP/1.1"): (1, 50),
        (None, None, None): (3, 0),
    }


def test_positions_are_consecutive_across_partitions(spark):
    from tessera.operators.ordering import with_positions

    df = spark.range(0, 5000).selectExpr("id", "cast(id % 97 as int) as k").repartition(13)
    got = with_positions(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    pos = sorted((r.pos, r.k, r.id) for r in got)
    assert [p for p, _, _ in pos] == list(range(1, 5001))
    assert [(k, i) for _, k, i in pos] == sorted(((r.k, r.id) for r in got), key=lambda t: (-t[0], t[1]))
