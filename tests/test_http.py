"""HTTP record parsing, loading, cells round trip and sessions."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import http
from tessera.plans import http as plans
from tessera.schemas import HTTP_FIELDS, TOPIC_MESSAGE_SCHEMA

T0 = dt.datetime(2025, 6, 1, 8, 0, 0)


def record(begin="1748764800000", end="1748764801000", msisdn="13800000000", resp="0", **over):
    # Made-up traffic record for the test.
    fields = {name: f"v{i}" for i, name in enumerate(HTTP_FIELDS)}
    fields.update(BeginTime=begin, EndTime=end, MSISDN=msisdn, ResponseTime=resp, APIP="", UpPayLoad="10",
                  DownPayLoad="-", Domain="a.test")
    fields.update(over)
    return "\t".join(fields[n] for n in HTTP_FIELDS)


def messages(spark, values):
    rows = [("k", v, "t", 0, i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)


def test_parse_keeps_text_exact_and_rejects_bad_lines(spark):
    good = record()
    values = [
        good,
        good + "\r",
        record(begin="x17"),
        record()[:-3],
        good + "\textra",
        None,
        record(resp="99999999999999999999"),
        record(URL="  padded "),
        record(ClientType=""),
    ]
    parsed = http.parse_feed(messages(spark, values), "20250601")
    recs = parsed.records.collect()
    assert len(recs) == 4
    assert {r.URL for r in recs} == {"v15", "  padded "}
    assert all(r.APIP == "" and r.DownPayLoad == "-" for r in recs)
    assert {r.ClientType for r in recs} == {"v27", ""}
    reasons = sorted(r.reason for r in parsed.rejects.collect())
    assert reasons == ["BeginTime is not an integer", "ResponseTime is not an integer", "field count 28",
                       "field count 30", "null value"]


def test_duplicate_landing_counts_once(spark):
    v = record()
    rows = [("k", v, "t", 0, 7, T0), ("k", v, "t", 0, 7, T0), ("k", v, "t", 0, 8, T0)]
    df = spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)
    assert http.http_records(df).count() == 2


def test_copies_are_found_however_they_are_spelled(spark):
    # Made-up copies of one message, and others at its position that differ in a text field or the key.
    plain = record(begin="7", resp="-0")
    spelled = [plain, plain + "\r", record(begin="+007", resp="0"), record(begin="7", URL=" "), record(begin="7", URL="")]
    rows = [("k", v, "t", 0, 0, T0) for v in spelled] + [(None, plain, "t", 0, 0, T0), ("k", None, "t", 0, 0, T0), ("k", plain, "t", None, 0, None)]
    recs = http.http_records(spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA))
    assert sorted((r.BeginTime, r.ResponseTime, r.URL, r.key or "", r.partition is None) for r in recs.collect()) == [
        (7, 0, "", "k", False), (7, 0, " ", "k", False), (7, 0, "v15", "", False), (7, 0, "v15", "k", False), (7, 0, "v15", "k", True)
    ]
    assert recs.columns == [*http.MESSAGE_KEY, "key", "timestamp", *HTTP_FIELDS]
    moved = recs._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1].split("]")[0]
    assert len(moved.split(",")) == 6


def test_load_is_idempotent_and_pruned(spark, scratch):
    msgs = messages(spark, [record(), record(msisdn=""), "bad"])
    table, rtable = "t_http_once", "t_http_once_rejects"
    for _ in range(2):
        report = plans.load_http_log(spark, msgs, table, f"{scratch}/t", rtable, f"{scratch}/r", "20250601")
        assert report.rows_written == 2
    plans.load_http_log(spark, msgs, table, f"{scratch}/t", rtable, f"{scratch}/r", "20250602")
    assert spark.table(table).count() == 4
    assert spark.table(rtable).count() == 2
    daily = http.daily_rows(spark.table(table), "20250601")
    assert daily.count() == 2
    plan = daily._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(CREATE_DATE" in plan and "20250601" in plan


def test_cells_round_trip(spark):
    msgs = messages(spark, [record(), record(msisdn="", begin="1748764805000"), record(URL="")])
    recs = http.http_records(msgs)
    cells = http.to_cells(recs)
    assert cells.count() == 3 * 29
    back = http.from_cells(cells).drop("row_key")
    want = recs.select(*HTTP_FIELDS)
    assert sorted(back.collect()) == sorted(want.collect())
    keys = {r.row_key for r in cells.select("row_key").distinct().collect()}
    assert any(k.endswith("-20250601080005") for k in keys)


def test_sorted_cells_move_whole_records(spark):
    # Made-up messages: copies, another record at the same position, empty subscribers and times without a date.
    values = [record(msisdn=str(i % 7) if i % 3 else "", URL=f"u{i}") for i in range(60)]
    values += [record(begin="9223372036854775807", msisdn=""), None, "broken"]
    msgs = messages(spark, values)
    more = msgs.limit(9).unionByName(msgs.where("offset = 4").withColumn("value", F.lit(record(msisdn="4", URL="other"))))
    recs = http.http_records(msgs.unionByName(more))
    cells = http.sorted_cells(recs, 5)
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Expand") < plan.index("Repartition")
    rows = cells.withColumn("part", F.spark_partition_id()).collect()
    assert len({r.part for r in rows}) == 5
    order = [(r.part, r.row_key or "", r.family, r.qualifier) for r in rows]
    assert order == sorted(order)
    keys = [r.row_key for r in rows if r.row_key]
    assert keys == sorted(keys)
    plain = http.to_cells(recs).collect()
    assert len(plain) == 62 * 29 and sorted(map(str, plain)) == sorted(str(r).replace(f", part={r.part}", "") for r in rows)


def sessions_brute_force(events, gap=10_000):
    out = []
    by_id = {}
    for i, t in events:
        by_id.setdefault(i, []).append(t)
    for i, ts in by_id.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev >= gap:
                out.append((i, start, prev - start, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((i, start, prev - start, n))
    return sorted(out)


def test_sessions_cross_bucket_edges(spark):
    base = 1748764800000
    hour = 3_600_000
    times = [base + hour - 5_000, base + hour - 1, base + hour + 3_000, base + hour + 9_999,
             base + 2 * hour - 2_000, base + 2 * hour + 7_999, base + 3 * hour + 100_000,
             base + 3 * hour + 100_000, base + 5 * hour]
    events = [("17000000001", t) for t in times] + [("17000000002", base + 1), ("17000000002", base + 10_001)]
    values = [record(begin=str(t), msisdn=i) for i, t in events]
    recs = http.http_records(messages(spark, values))
    got = sorted(
        (r.id, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.durationMs, r.numEvents)
        for r in http.sessions(recs).collect()
    )
    assert got == sessions_brute_force(events)


def test_subscriber_sets(spark):
    d1, d2 = dt.datetime(2025, 6, 1, 1), dt.datetime(2025, 6, 2, 1)
    rows = [(k, "v", "t", 0, i, ts) for i, (k, ts) in enumerate(
        [("a", d1), ("a", d1), ("b", d1), ("b", d2), ("c", d2), (None, d1)])]
    df = spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)
    got = {(r.op, r.key): r.n for r in http.subscriber_day_sets(df, "2025-06-01", "2025-06-02").collect()}
    assert got == {
        ("union_all", "a"): 2, ("union_all", "b"): 2, ("union_all", "c"): 1,
        ("intersect", "b"): 1, ("subtract", "a"): 2, ("except", "a"): 1,
    }


def test_site_top_downloads_keeps_duplicates_without_padding(spark):
    rows = [("x.test", "5"), ("x.test", "9"), ("x.test", "9"), ("x.test", "1"), ("y.test", "-"), ("y.test", "3"),
            ("z.test", "")]
    df = spark.createDataFrame(rows, "Domain string, DownPayLoad string")
    got = {r.domain: r.top_values for r in http.site_top_downloads(df).collect()}
    assert got == {"x.test": [9, 9, 5], "y.test": [3]}


def test_field_functions_crc_matches_zlib(spark):
    import base64
    import hashlib
    import zlib

    msgs = messages(spark, [record(msisdn="数据13800", URL="http://é.test/?q=1", DestinationPort="443")])
    r = http.field_functions(http.http_records(msgs)).first()
    assert r.msisdn_crc == zlib.crc32("数据13800".encode())
    assert r.msisdn_md5 == hashlib.md5("数据13800".encode()).hexdigest()
    assert r.url_b64 == base64.b64encode("http://é.test/?q=1".encode()).decode()
    assert r.port_hex == "1BB"
    assert r.log_down is None


def test_sample_is_stable_and_uniform_per_key(spark):
    rows = [(k, "v", "t", 0, i, T0) for i, k in enumerate(["a"] * 50 + ["b", "c", "d", "e", None])]
    df = spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)
    s1 = [r.key for r in http.sample_subscribers(df, 3, 42).collect()]
    s2 = [r.key for r in http.sample_subscribers(df, 3, 42).collect()]
    assert s1 == s2 and len(s1) == 3 and len(set(s1)) == 3
    assert http.sample_subscribers(df, 10, 1).count() == 5


def test_approx_distinct_within_bounds(spark):
    values = [record(msisdn=f"1{n:010d}", begin=str(1748764800000 + n)) for n in range(3000)]
    recs = http.http_records(messages(spark, values))
    r = http.approx_distinct_subscribers(recs).first()
    assert r.requests == 3000
    assert abs(r.approx_subscribers - 3000) <= 0.15 * 3000


def test_extreme_times_do_not_fail_jobs(spark):
    huge = "9223372036854775807"
    values = [record(begin=huge, end="-9223372036854775808", resp=huge), record()]
    recs = http.http_records(messages(spark, values))
    usage = http.subscriber_daily_usage(recs).collect()
    assert sorted(r.requests for r in usage) == [1, 1]
    assert sum(r.day is None and r.first_begin is None for r in usage) == 1
    assert http.sessions(recs).count() == 2


def test_partition_profile_invariants(spark, sf001):
    import os

    feed = spark.read.parquet(os.path.join(sf001, "http_feed.parquet"))
    prof = http.partition_profile(feed, 5).collect()
    assert sum(r.rows for r in prof) == feed.count()
    assert all(0 <= r.partition_id < 5 for r in prof)
    spread = feed.repartition(5, "key").selectExpr("key", "spark_partition_id() AS p").distinct()
    assert spread.groupBy("key").count().where("count > 1").count() == 0


def test_row_provenance_invariants(spark, sf001):
    import os

    feed = spark.read.parquet(os.path.join(sf001, "http_feed.parquet")).select("offset")
    rows = http.row_provenance(feed, 7).collect()
    assert len({r.row_id for r in rows}) == len(rows)
    assert all(0.0 <= r.uniform < 1.0 for r in rows)
    assert all(r.source_file.endswith("http_feed.parquet") for r in rows)
    again = http.row_provenance(feed, 7).collect()
    assert [r.uniform for r in rows] == [r.uniform for r in again]


def test_approx_subscribers_within_tolerance_on_table(spark, sf001):
    import os

    from tessera.functions.times import utc_date_of_millis

    recs = http.http_records(spark.read.parquet(os.path.join(sf001, "http_feed.parquet")))
    approx = {(r.domain, r.day): r for r in http.approx_distinct_subscribers(recs).collect()}
    exact = recs.where(F.col("MSISDN") != "").groupBy(
        F.col("Domain").alias("domain"), utc_date_of_millis(F.col("BeginTime")).alias("day")
    ).agg(F.count_distinct("MSISDN").alias("n")).collect()
    assert exact
    for r in exact:
        assert abs(approx[(r.domain, r.day)].approx_subscribers - r.n) <= 0.15 * r.n


def test_row_with_other_qualifiers_only_is_kept(spark):
    cells = spark.createDataFrame(
        [("r1", "D", "Other", 1, "x"), ("r2", "D", "MSISDN", 1, "5"), ("r3", "M", "MSISDN", 1, "5")],
        "row_key string, family string, qualifier string, ts long, value string",
    )
    from tessera.operators import http

    assert {r.row_key: r.MSISDN for r in http.from_cells(cells).collect()} == {"r1": None, "r2": "5"}


def test_traffic_sums_large_integers_exactly_however_input_is_split(spark):
    values = [
        record(UpPayLoad="9007199254740992", DownPayLoad="1", Domain="b.test"),
        record(UpPayLoad="-", DownPayLoad="5"),
        record(UpPayLoad="12345678901234567890", DownPayLoad="5"),
        record(msisdn="139", UpPayLoad="x", DownPayLoad="5"),
        record(msisdn="137", UpPayLoad="-7", DownPayLoad="5"),
    ]
    recs = http.http_records(messages(spark, values))
    for parts in (1, 5):
        got = {r.msisdn: tuple(r)[1:] for r in plans.subscriber_traffic(recs.repartition(parts)).collect()}
        assert got == {
            "13800000000": (3, 9007199254740993, 9007199254740993, ["a.test", "b.test"]),
            "139": (1, 0, None, ["a.test"]),
            "137": (1, -2, -2, ["a.test"]),
        }


def test_states_of_a_key_meet_across_batches(spark):
    recs = http.http_records(messages(spark, [record(msisdn=str(i % 3), UpPayLoad="1", DownPayLoad=str(i)) for i in range(60)]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got = {r.msisdn: (r.requests, r.total_bytes) for r in plans.subscriber_traffic(recs.repartition(2)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {str(k): (20, sum(i + 1 for i in range(k, 60, 3))) for k in range(3)}
