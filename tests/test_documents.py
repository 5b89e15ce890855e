"""Document jobs: search, content ids, JSON round trip and time normalisation."""

import datetime as dt
import hashlib
import json
import math

from tessera.operators import documents as D
from tessera.operators.search_index import SearchIndex, build_index

DOC_DDL = "doc_id string, index_name string, fields map<string,string>"


def docs(spark):
    # Made-up documents for the test.
    rows = [
        ("1", "people", {"name": " Wu Chen ", "age": "41", "checkintime": "20250601093000"}),
        ("2", "people", {"name": "李 chen", "age": "unknown", "checkintime": "2025-06-02 10:00:00"}),
        ("3", "people", {"name": None, "checkintime": "1748770200000"}),
        ("4", "notes", {"body": "Station-North river", "title": "Route"}),
        ("5", "notes", {}),
        ("6", "people", {"checkintime": "2025-13-01 00:00:00"}),
    ]
    return spark.createDataFrame(rows, DOC_DDL)


def test_search_field_and_prefix(spark):
    d = docs(spark)
    assert sorted(r.doc_id for r in D.search_field(d, "name", "CHEN").collect()) == ["1", "2"]
    assert sorted(r.doc_id for r in D.search_prefix_value(d, prefix="sta").collect()) == ["4"]
    assert sorted(r.doc_id for r in D.search_prefix_value(d, value="41").collect()) == ["1"]
    assert D.search_prefix_value(d, prefix="riv", value="41").count() == 0


def test_content_ids_are_sha256_of_sorted_json(spark):
    got = {r.doc_id: r.fields for r in D.content_addressed(docs(spark)).collect()}
    for fields in got.values():
        text = json.dumps(dict(sorted(fields.items())), separators=(",", ":"), ensure_ascii=False)
        assert hashlib.sha256(text.encode()).hexdigest() in got
    assert {"checkintime": "1748770200000"} in got.values()
    assert len(got) == 6


def test_checkin_times(spark):
    got = {r.doc_id: (r.checkin_ts, r.checkin_text, r.weekday) for r in D.checkin_times(docs(spark)).collect()}
    assert got["1"] == (dt.datetime(2025, 6, 1, 9, 30), "2025-06-01 09:30:00", 1)
    assert got["2"][1] == "2025-06-02 10:00:00"
    assert got["3"][0] == dt.datetime(2025, 6, 1, 9, 30)
    assert got["6"] == (None, None, None)


def test_json_round_trip(spark):
    got = {r.doc_id: r for r in D.json_round_trip(docs(spark)).collect()}
    assert got["1"].name_trim == "Wu Chen" and got["1"].age_num == 41
    assert got["2"].age_num is None
    assert json.loads(got["3"].json) == {"name": None, "checkintime": "1748770200000"}
    assert got["3"].age is None


def test_field_profile(spark):
    got = {(r.index_name, r.field): r for r in D.field_profile(docs(spark)).collect()}
    age = got[("people", "age")]
    assert (age.docs, age.numeric, age.num_min) == (2, 1, 41.0)
    name = got[("people", "name")]
    assert (name.docs, name.nulls, name.min_len) == (3, 1, 6)


def test_searches_read_only_the_index(spark, scratch):
    build_index(docs(spark), scratch)
    index = SearchIndex(spark, scratch)
    assert sorted(r.doc_id for r in index.field_term("name", "CHEN").collect()) == ["1", "2"]
    assert index.field_term("title", "chen").count() == 0
    assert [r.doc_id for r in index.prefix_value(prefix="Sta").collect()] == ["4"]
    assert [r.doc_id for r in index.prefix_value(value=" Wu Chen ").collect()] == ["1"]
    assert index.prefix_value(value="wu chen").count() == 0
    assert [r.doc_id for r in index.prefix_value("wu", "41").collect()] == ["1"]
    assert index.prefix_value().count() == 6
    plan = index.field_term("name", "chen")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(term,chen)" in plan and "fields" not in plan
    plan = index.prefix_value("sta")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(term,sta)" in plan and "fields" not in plan


def test_ranked_search(spark, scratch):
    rows = [("a", "x", {"t": "river river bank"}), ("b", "x", {"t": "River", "u": "station"}), ("c", "y", {"t": "bank", "u": None}), ("d", "y", {})]
    build_index(spark.createDataFrame(rows, DOC_DDL), scratch)
    index = SearchIndex(spark, scratch)
    got = {r.doc_id: r for r in index.ranked("Station, RIVER river").collect()}
    weigh = lambda n, f, size: math.log(1 + (3 - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * size / 2))
    assert math.isclose(got["a"].score, weigh(2, 2, 3)) and math.isclose(got["b"].score, weigh(2, 1, 2) + weigh(1, 1, 2))
    assert {k: (r.matched, r.position) for k, r in got.items()} == {"b": (2, 1), "a": (1, 2)}
    assert index.ranked(" - ").count() == 0
