"""Streams over several landed files, with a stop and restart between them."""

import datetime as dt
import os
import random

from tessera.plans.streams import append_cells, count_from_seeds, http_batch_writer, http_log_stream_ingest, ingest_http_stream, stream_blocklist
from tessera.schemas import HTTP_FIELDS, TEXT_LINE_SCHEMA, TOPIC_MESSAGE_SCHEMA
from tessera.streaming import sinks
from tessera.streaming import offsets as offset_intervals
from tessera.streaming.offsets import SEEN_SCHEMA
from tessera.streaming.sources import file_stream

T0 = dt.datetime(2025, 6, 1, 8, 0, 0)


def land(spark, folder, name, rows, schema):
    """Write one file of rows into a landing folder (files are read in landing order)."""
    tmp = f"{folder}_staging/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def text_rows(start_id, lines, seconds):
    return [(start_id + i, T0 + dt.timedelta(seconds=s), "spool-a", line) for i, (line, s) in enumerate(zip(lines, seconds))]


def test_seeded_counts_across_batches_and_restart(spark, scratch):
    intake = f"{scratch}/in"
    seeds = spark.createDataFrame([("hello", 1), ("never", 5), ("neg", -3)], "word string, seed_count long")
    land(spark, intake, "f1", text_rows(0, ["hello hello", "neg x"], [1, 2]), TEXT_LINE_SCHEMA)

    def run():
        return count_from_seeds(file_stream(spark, intake, TEXT_LINE_SCHEMA, max_files_per_trigger=1), seeds, scratch)

    run()
    land(spark, intake, "f2", text_rows(10, ["x hello neg"], [3]), TEXT_LINE_SCHEMA)
    run()
    got = sorted((r.line_id, r.token_pos, r.word, r.total) for r in run().collect())
    assert got == [(0, 0, "hello", 2), (0, 1, "hello", 3), (1, 0, "neg", -2), (1, 1, "x", 1),
                   (10, 0, "x", 2), (10, 1, "hello", 4), (10, 2, "neg", -1)]


def http_value(begin, msisdn):
    # Made-up traffic record for the test.
    f = {n: "" for n in HTTP_FIELDS}
    f.update(BeginTime=str(begin), EndTime=str(begin + 5), MSISDN=msisdn, ResponseTime="0", Domain="a.test")
    return "\t".join(f[n] for n in HTTP_FIELDS)


def test_http_ingest_stream_restart_no_loss_no_duplicates(spark, scratch):
    intake = f"{scratch}/feed"
    b = 1748764800000
    first = [("k", http_value(b, "1"), "t", 0, 1, T0), ("k", http_value(b + 1, "1"), "t", 0, 2, T0),
             ("k", "broken", "t", 0, 3, T0)]
    second = [("k", http_value(b + 1, "1"), "t", 0, 2, T0), ("k", http_value(b + 2, "2"), "t", 1, 1, T0 + dt.timedelta(seconds=9))]
    land(spark, intake, "f1", first, TOPIC_MESSAGE_SCHEMA)

    def run():
        s = file_stream(spark, intake, TOPIC_MESSAGE_SCHEMA, max_files_per_trigger=1)
        return ingest_http_stream(s, f"{scratch}/http", "20250601")

    run()
    land(spark, intake, "f2", second, TOPIC_MESSAGE_SCHEMA)
    run()
    # Copies and one gap in the offsets, which a later batch fills.
    land(spark, intake, "f3", first + [("k", http_value(b + 5, "3"), "t", 0, 5, T0)], TOPIC_MESSAGE_SCHEMA)
    land(spark, intake, "f4", [("k", http_value(b + 4, "3"), "t", 0, 4, T0)] * 2 + second, TOPIC_MESSAGE_SCHEMA)
    counts = run()
    table = spark.read.parquet(f"{scratch}/http/records")
    assert sorted((r.BeginTime, r.MSISDN) for r in table.collect()) == [
        (b, "1"), (b + 1, "1"), (b + 2, "2"), (b + 4, "3"), (b + 5, "3")]
    assert spark.read.parquet(f"{scratch}/http/rejects").count() == 1
    assert sorted((r.batch, r.input_rows, r.rows, r.rejects) for r in counts.collect()) == [
        (0, 3, 2, 1), (1, 2, 1, 0), (2, 4, 1, 0), (3, 4, 1, 0)]
    seen = sinks.latest_snapshot(sinks.read_batches(spark, f"{scratch}/http/seen", SEEN_SCHEMA))
    assert sorted(tuple(r) for r in seen.collect()) == [("t", 0, 1, 5), ("t", 1, 1, 1)]


def test_a_repeated_batch_replaces_its_own_rows(spark, scratch):
    b = 1748764800000
    write = http_batch_writer(scratch, "20250601")
    batches = [[("k", http_value(b + i, "1"), "t", 0, i, T0) for i in offsets] for offsets in ([1, 2], [2, 3, 9])]
    for number in (0, 0, 1, 1):
        write(spark.createDataFrame(batches[number], TOPIC_MESSAGE_SCHEMA), number)
    assert sorted(r.BeginTime - b for r in spark.read.parquet(f"{scratch}/records").collect()) == [1, 2, 3, 9]


def test_http_ingest_reads_a_table_in_several_files(spark, scratch):
    b = 1748764800000
    for part, numbers in (("part-0", [1, 2]), ("part-1", [2, 3])):
        rows = [("k", http_value(b + i, "1"), "t", 0, i, T0) for i in numbers]
        land(spark, f"{scratch}/http_feed.parquet", part, rows, TOPIC_MESSAGE_SCHEMA)
    assert sorted(r.BeginTime - b for r in http_log_stream_ingest(spark, scratch).collect()) == [1, 2, 3]


def test_http_ingest_of_an_empty_feed_writes_nothing(spark, scratch):
    land(spark, f"{scratch}/http_feed.parquet", "part-0", [], TOPIC_MESSAGE_SCHEMA)
    assert http_log_stream_ingest(spark, scratch).collect() == []
    assert ingest_http_stream(file_stream(spark, f"{scratch}/http_feed.parquet", TOPIC_MESSAGE_SCHEMA), f"{scratch}/http").collect() == []
    assert not os.path.exists(f"{scratch}/http/records")


def test_offset_intervals_equal_a_plain_set(spark, monkeypatch):
    monkeypatch.setattr(offset_intervals, "BLOCK", 4)
    rng = random.Random(5)
    seen, known = spark.createDataFrame([], SEEN_SCHEMA), set()
    for _ in range(4):
        keys = [(rng.choice("tu"), rng.randrange(2), rng.randrange(40)) for _ in range(25)]
        messages = spark.createDataFrame(keys, "topic string, partition int, offset long")
        new = offset_intervals.unseen(messages, seen)
        assert sorted(tuple(r) for r in new.collect()) == sorted(set(keys) - known)
        known |= set(keys)
        rows = [tuple(r) for r in offset_intervals.with_offsets(seen, new).collect()]
        held = [(t, p, o) for t, p, low, high in rows for o in range(low, high + 1)]
        assert sorted(held) == sorted(known)
        assert len(rows) == sum((t, p, o - 1) not in known for t, p, o in known)
        seen = spark.createDataFrame(rows, SEEN_SCHEMA)


def test_blocklist_stream_reads_tables_in_several_files(spark, scratch):
    land(spark, f"{scratch}/text_feed.parquet", "part-0", text_rows(0, ["spam a", "b spam"], [1, 2]), TEXT_LINE_SCHEMA)
    land(spark, f"{scratch}/text_feed.parquet", "part-1", text_rows(10, ["c", "prize x"], [3, 4]), TEXT_LINE_SCHEMA)
    for part, word in (("part-0", "spam"), ("part-1", "prize")):
        land(spark, f"{scratch}/blocklist.parquet", part, [(word, True)], "word string, blocked boolean")
    assert sorted(r.line for r in stream_blocklist(spark, scratch).collect()) == ["b spam", "c"]


def test_blocklist_stream_reads_a_file_beside_partitioned_tables(spark, scratch):
    land(spark, scratch, "text_feed", text_rows(0, ["spam a", "b spam"], [1, 2]), TEXT_LINE_SCHEMA)
    land(spark, scratch, "blocklist", [("spam", True)], "word string, blocked boolean")
    spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(f"{scratch}/visits.parquet")
    assert [r.line for r in stream_blocklist(spark, scratch).collect()] == ["b spam"]


def test_tagged_intakes_by_line_and_whole_file(spark, scratch):
    from tessera.streaming.sources import tagged_text_streams

    for tag, lines in {"a": ["x\r", "", "y z"], "b": ["only"]}.items():
        spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.option("lineSep", "\n").text(
            f"{scratch}/{tag}")
    intakes = {"a": f"{scratch}/a", "b": f"{scratch}/b"}
    out = f"{scratch}/lines"
    sinks.drain(sinks.start(tagged_text_streams(spark, intakes), f"{scratch}/ck1", fmt="parquet", path=out))
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(
        [("a", "x\r"), ("a", ""), ("a", "y z"), ("b", "only")])
    whole = f"{scratch}/whole"
    sinks.drain(sinks.start(tagged_text_streams(spark, intakes, whole_file=True), f"{scratch}/ck2", fmt="parquet", path=whole))
    got = {r.key: r.value for r in spark.read.parquet(whole).collect()}
    assert got == {"a": "x\r\n\ny z\n", "b": "only\n"}


def test_decode_binary_payloads(spark):
    from tessera.operators.http import decode_messages

    raw = spark.createDataFrame([(bytearray("数据".encode()), None, "t", 0, 1, T0)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    r = decode_messages(raw).first()
    assert (r.key, r.value, r.offset) == ("数据", None, 1)


def test_cell_append_restart_without_duplicates(spark, scratch):
    intake = f"{scratch}/in"
    land(spark, intake, "f1", text_rows(0, ["r1,D,q,v1", "bad"], [1, 2]), TEXT_LINE_SCHEMA)

    def run():
        return append_cells(file_stream(spark, intake, TEXT_LINE_SCHEMA, max_files_per_trigger=1), scratch)

    run()
    land(spark, intake, "f2", text_rows(10, ["r2,D,q,a,b", "", ",x,y,z"], [3, 4, 5]), TEXT_LINE_SCHEMA)
    run()
    assert sorted((r.batch, r.cells, r.invalid) for r in run().collect()) == [(0, 1, 1), (1, 1, 2)]
    got = sorted((r.row_key, r.value) for r in spark.read.parquet(f"{scratch}/cells").collect())
    assert got == [("r1", "v1"), ("r2", "a,b")]


def test_cell_append_reads_a_file_beside_partitioned_tables(spark, scratch):
    land(spark, scratch, "lines", text_rows(0, ["r1,D,q,v1", "bad"], [1, 2]), TEXT_LINE_SCHEMA)
    spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(f"{scratch}/visits.parquet")
    append_cells(file_stream(spark, f"{scratch}/lines.parquet", TEXT_LINE_SCHEMA), f"{scratch}/table")
    assert [(r.row_key, r.value) for r in spark.read.parquet(f"{scratch}/table/cells").collect()] == [("r1", "v1")]
