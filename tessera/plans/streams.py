"""Streaming jobs run over landed tables.

Each job reads its table as a file stream, runs with saved progress under a fresh folder of the
shared work folder, drains what has landed (``availableNow``) and returns the settled result.
The same operators run continuously with a processing-time trigger.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import HTTP_RECORD_SCHEMA
from tessera.operators.http import MESSAGE_KEY, decode_messages, is_valid_record, parsed_fields, reject_reason
from tessera.sources.topic_log import topic_log_stream
from tessera.streaming import jobs, offsets, sessions, sinks
from tessera.streaming.sources import file_stream
from tessera.session import load_table, new_run_dir

log = logging.getLogger(__name__)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """A landed table as a stream; a micro-batch takes files of about ``batch_bytes``, so that a long
    backlog is saved step by step."""
    schema = load_table(spark, tables_dir, name).schema
    return file_stream(spark, table_path(tables_dir, name), schema, options={"maxBytesPerTrigger": str(batch_bytes)})


def _snapshot(spark: SparkSession, stream: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Run a complete-mode aggregate and return its last snapshot."""
    base = new_run_dir(spark, name)
    out = f"{base}/snapshots"
    q = sinks.start(stream, f"{base}/checkpoint", output_mode="complete", foreach_batch=sinks.snapshot_writer(out))
    sinks.drain(q)
    return sinks.latest_snapshot(sinks.read_batches(spark, out, schema))


def _updates(spark: SparkSession, stream: DataFrame, name: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregate and return each key's latest row."""
    base = new_run_dir(spark, name)
    out = f"{base}/updates"
    q = sinks.start(stream, f"{base}/checkpoint", output_mode="update", foreach_batch=sinks.batch_folder_writer(out))
    sinks.drain(q)
    return sinks.latest_per_key(sinks.read_batches(spark, out, schema), keys)


def _rankings(spark: SparkSession, counts: DataFrame, name: str, rank, groups: list[str], member: str) -> DataFrame:
    """Rank the counts of a stream batch by batch and return each group's first places."""
    base = new_run_dir(spark, name)
    writer = sinks.ranking_writer(f"{base}/ranks", rank, groups, member)
    sinks.drain(sinks.start(counts, f"{base}/checkpoint", output_mode="update", foreach_batch=writer))
    schema = rank(spark.createDataFrame([], counts.schema)).schema
    return sinks.latest_rankings(sinks.read_batches(spark, f"{base}/ranks", schema), groups)


WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
BATCH_COUNT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)
WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def stream_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, jobs.running_counts(table_stream(spark, tables_dir, "text_feed")),
                     "stream_running_counts", WORD_COUNT_SCHEMA)


def _per_batch(spark: SparkSession, tables_dir: str, name: str, transform) -> DataFrame:
    base = new_run_dir(spark, name)
    out = f"{base}/batches"
    stream = table_stream(spark, tables_dir, "text_feed")
    q = sinks.start(stream, f"{base}/checkpoint", foreach_batch=sinks.batch_folder_writer(out, transform))
    sinks.drain(q)
    return sinks.read_batches(spark, out, BATCH_COUNT_SCHEMA).drop(sinks.BATCH_COL)


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "stream_batch_counts", jobs.batch_word_counts)


def stream_batch_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "stream_batch_sql", jobs.batch_word_counts_sql)


WORD_TOTAL_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("start", T.LongType())])
NUMBERED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("token_pos", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("total", T.LongType()),
])


def count_from_seeds(lines: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """Number every token of a stream by its word's running total, which starts at the word's seed.

    The totals after each batch are stored with it, so a restart goes on from them, and a batch that is
    repeated starts from those of the batch before.  Returns all numbered tokens so far.
    """
    replace_totals = sinks.snapshot_writer(f"{folder}/totals", keep=2)
    seeded = seeds.select("word", F.col("seed_count").alias("start"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = sinks.read_batches(spark, f"{folder}/totals", WORD_TOTAL_SCHEMA).where(F.col(sinks.BATCH_COL) < batch_id)
        known = sinks.latest_snapshot(stored)
        starts = known.unionByName(seeded.join(known, "word", "left_anti"))
        sinks.batch_folder_writer(f"{folder}/numbered")(jobs.numbered_words(batch, starts), batch_id)
        reached = spark.read.parquet(f"{folder}/numbered/{sinks.BATCH_COL}={batch_id}").groupBy("word").agg(F.max("total").alias("start"))
        replace_totals(reached.unionByName(known.join(reached, "word", "left_anti")), batch_id)

    sinks.drain(sinks.start(lines, f"{folder}/checkpoint", foreach_batch=write))
    return sinks.read_batches(lines.sparkSession, f"{folder}/numbered", NUMBERED_SCHEMA).drop(sinks.BATCH_COL)


def stream_seeded_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = table_stream(spark, tables_dir, "text_feed")
    return count_from_seeds(lines, load_table(spark, tables_dir, "word_seeds"), new_run_dir(spark, "stream_seeded_counts"))


def stream_sliding_counts(spark: SparkSession, tables_dir: str, size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    counts = jobs.windowed_counts(table_stream(spark, tables_dir, "text_feed"), "arrived", size, slide)
    return _updates(spark, counts, "stream_sliding_counts", WINDOW_COUNT_SCHEMA, ["window_start", "word"])


def stream_tumbling_counts(spark: SparkSession, tables_dir: str, size: str = "60 seconds", watermark: str | None = None) -> DataFrame:
    counts = jobs.windowed_counts(table_stream(spark, tables_dir, "text_feed"), "arrived", size, None, watermark)
    return _updates(spark, counts, "stream_tumbling_counts", WINDOW_COUNT_SCHEMA, ["window_start", "word"])


def stream_window_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    counts = jobs.windowed_counts(table_stream(spark, tables_dir, "text_feed"), "arrived", "12 seconds", "6 seconds")
    return _rankings(spark, counts, "stream_window_top_k", lambda c: jobs.top_k_per_window(c, k), ["window_start"], "word")


def stream_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocklist = load_table(spark, tables_dir, "blocklist")
    passed = jobs.drop_blocked_lines(table_stream(spark, tables_dir, "text_feed"), blocklist)
    base = new_run_dir(spark, "stream_blocklist")
    sinks.drain(sinks.start(passed, f"{base}/checkpoint", fmt="parquet", path=f"{base}/out"))
    return spark.read.parquet(f"{base}/out").select("line_id", "arrived", "source", "line")


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("dropped", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    blocked = load_table(spark, tables_dir, "blocklist").where(F.col("blocked") == F.lit(True)).select("word").distinct()
    base = new_run_dir(spark, "stream_drop_audit")
    out = f"{base}/audit"
    stream = table_stream(spark, tables_dir, "text_feed")
    q = sinks.start(stream, f"{base}/checkpoint", foreach_batch=sinks.batch_folder_writer(out, jobs.audit_batch(blocked)))
    sinks.drain(q)
    return jobs.audit_totals(sinks.read_batches(spark, out, AUDIT_SCHEMA))


def snapshot_export_writer(table: str):
    """After each batch, write the whole running-count snapshot with its batch id and save time
    into the batch's own partition of a relational table; a replayed batch replaces exactly its
    own partition and every other snapshot stays."""
    from tessera.sources import tables

    def write(batch: DataFrame, batch_id: int) -> None:
        snap = batch.select("word", F.col("count").alias("countValues"), jobs.save_time().alias("saveTime"))
        tables.replace_partition(snap, table, {"batch_id": str(batch_id)}, row_count=False)

    return write


def stream_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tessera.sources import tables

    base = new_run_dir(spark, "stream_snapshot_export")
    table = "word_snapshots_" + base.rsplit("-", 1)[-1]
    tables.ensure_table(
        spark, table, [("word", "string"), ("countValues", "bigint"), ("saveTime", "timestamp"), ("batch_id", "bigint")],
        f"{base}/table", ["batch_id"],
    )
    counts = jobs.running_counts(table_stream(spark, tables_dir, "text_feed"))
    q = sinks.start(counts, f"{base}/checkpoint", output_mode="complete", foreach_batch=snapshot_export_writer(table))
    sinks.drain(q)
    spark.sql(f"REFRESH TABLE {table}")
    snaps = spark.table(table)
    last = snaps.agg(F.max("batch_id").alias("_last"))
    return snaps.join(F.broadcast(last), F.col("batch_id") == F.col("_last")).select(
        "batch_id", "word", "countValues", "saveTime"
    )


WINDOW_STATS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("tokens", T.LongType()),
        T.StructField("max_len", T.IntegerType()),
    ]
)


def stream_window_reduce(spark: SparkSession, tables_dir: str, size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    stats = jobs.window_line_stats(table_stream(spark, tables_dir, "text_feed"), "arrived", size, slide)
    return _updates(spark, stats, "stream_window_reduce", WINDOW_STATS_SCHEMA, ["window_start", "source"])


def stream_bus_top3(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    counts = jobs.bus_hour_counts(table_stream(spark, tables_dir, "bus_trips"))
    return _rankings(spark, counts, "stream_bus_top3", lambda c: jobs.busiest_buses(c, n), ["window_start", "hour"], "bus_id")


BATCH_ROWS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("input_rows", "rows", "rejects")])


def http_batch_writer(folder: str, load_date: str):
    """A ``foreachBatch`` function that adds the messages not seen before to the tables in ``folder``.

    ``records`` holds typed records by ``CREATE_DATE`` and batch, ``rejects`` the bad messages with a reason,
    ``batches`` the row counts of every batch, and ``seen`` the offsets seen after a batch.  A batch that is
    repeated reads the offsets of the batch before it and replaces its own rows.
    """
    replace_seen = sinks.snapshot_writer(f"{folder}/seen", keep=2)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        stored = sinks.read_batches(spark, f"{folder}/seen", offsets.SEEN_SCHEMA)
        seen = sinks.latest_snapshot(stored.where(F.col(sinks.BATCH_COL) < batch_id))
        arrived = Observation()
        good = is_valid_record(F.col("value"))
        fresh = offsets.unseen(batch.observe(arrived, F.count(F.lit(1)).alias("n")), seen).withColumn("_good", good).persist()
        try:
            rows, rejects = fresh.agg(F.count_if("_good"), F.count_if(~F.col("_good"))).first()
            number = F.lit(batch_id).cast("bigint").alias(sinks.BATCH_COL)
            records = fresh.where("_good").select(*parsed_fields(F.col("value")), F.lit(load_date).alias("CREATE_DATE"), number)
            bad = fresh.where(~F.col("_good")).select(*MESSAGE_KEY, "value", reject_reason(F.col("value")).alias("reason"), number)
            for table, name, parts in ((records, "records", ["CREATE_DATE"]), (bad, "rejects", [])):
                writer = table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                writer.partitionBy(*parts, sinks.BATCH_COL).parquet(f"{folder}/{name}")
            counts = spark.createDataFrame([(arrived.get["n"], rows, rejects)], BATCH_ROWS_SCHEMA)
            sinks.batch_folder_writer(f"{folder}/batches")(counts, batch_id)
            replace_seen(offsets.with_offsets(seen, fresh), batch_id)
            log.info("http ingest batch %s: %s records, %s rejects", batch_id, rows, rejects)
        finally:
            fresh.unpersist()

    return write


def ingest_http_stream(
    messages: DataFrame, folder: str, load_date: str | None = None, available_now: bool = True,
    processing_time: str = "10 seconds", timeout_s: float | None = None,
) -> DataFrame:
    """Continuously parse landed messages into the tables of :func:`http_batch_writer` under ``folder``.

    Stops and restarts neither lose nor repeat messages, however late a copy lands; empty batches write
    nothing.  Returns the row counts of all batches so far.  ``load_date`` defaults to the UTC date the stream starts.
    """
    from tessera.functions.times import today_stamp

    query = sinks.start(messages, f"{folder}/checkpoint", foreach_batch=http_batch_writer(folder, load_date or today_stamp()),
                        available_now=available_now, processing_time=processing_time)
    if available_now:
        sinks.drain(query, timeout_s)
    return sinks.read_batches(messages.sparkSession, f"{folder}/batches", BATCH_ROWS_SCHEMA)


CELL_ROWS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("cells", "invalid")])


def append_cells(lines: DataFrame, folder: str) -> DataFrame:
    """Add a stream's ``row,family,qualifier,value`` lines to the cell table ``cells`` in ``folder``.

    Returns the number of cells and of invalid lines in each batch so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        cells = jobs.cell_lines(batch).observe(seen, F.count_if("valid").alias("cells"), F.count_if(~F.col("valid")).alias("invalid"))
        sinks.batch_folder_writer(f"{folder}/cells")(cells.where("valid").drop("valid"), batch_id)
        counts = (seen.get["cells"], seen.get["invalid"])
        log.info("cell batch %s: %s cells, %s invalid lines", batch_id, *counts)
        sinks.batch_folder_writer(f"{folder}/batches")(batch.sparkSession.createDataFrame([counts], CELL_ROWS_SCHEMA), batch_id)

    sinks.drain(sinks.start(lines, f"{folder}/checkpoint", foreach_batch=write))
    return sinks.read_batches(lines.sparkSession, f"{folder}/batches", CELL_ROWS_SCHEMA)


def http_log_stream_ingest(spark: SparkSession, tables_dir: str, load_date: str = "20250615") -> DataFrame:
    base = new_run_dir(spark, "http_log_stream_ingest")
    ingest_http_stream(table_stream(spark, tables_dir, "http_feed"), base, load_date)
    schema = T.StructType(list(HTTP_RECORD_SCHEMA.fields) + [T.StructField("CREATE_DATE", T.StringType())])
    return sinks.read_batches(spark, f"{base}/records", schema).where(F.col("CREATE_DATE") == load_date).drop(sinks.BATCH_COL)


SESSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("durationMs", T.LongType()),
        T.StructField("numEvents", T.IntegerType()),
        T.StructField("expired", T.BooleanType()),
    ]
)


def decode_topic(
    spark: SparkSession, log: str, out: str, checkpoint: str, subscribe: str | None = None, subscribe_pattern: str | None = None,
    start: dict[tuple[str, int], int] | None = None,
) -> DataFrame:
    """Write the messages of a topic log as text into the folder ``out``, up to the log's present end.

    The position reached in each topic partition is saved under ``checkpoint`` after its output is
    written, and the next call goes on from there.  ``start`` names first offsets for the first call.
    """
    messages = topic_log_stream(spark, log, subscribe, subscribe_pattern, start)
    sinks.drain(sinks.start(decode_messages(messages), checkpoint, fmt="parquet", path=out))
    return spark.read.parquet(out)


def report_sessions(spark: SparkSession, log: str, out: str, checkpoint: str) -> DataFrame:
    """Write the reports on sessions of a topic log's HTTP messages into the folder ``out``, up to the
    log's present end, and return all reports so far with those that would follow if no more came."""
    messages = decode_messages(topic_log_stream(spark, log))
    sinks.drain(sinks.start(sessions.session_updates(messages), checkpoint, fmt="parquet", path=out))
    written = spark.read.schema(sessions.UPDATE_SCHEMA).parquet(out)
    return written.unionByName(sessions.last_updates(spark, checkpoint))


def http_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = jobs.http_sessions(table_stream(spark, tables_dir, "http_feed"))
    return _snapshot(spark, sessions, "http_sessions", SESSION_SCHEMA)



_TOKENS = """CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ' '), ' ') END"""

STREAM_RUNNING_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM text_feed) GROUP BY word"""

# The landed table is smaller than a micro-batch may be, so the stream reads it in a single one (batch 0).
STREAM_BATCH_COUNTS_SQL = f"""
SELECT 0::BIGINT AS batch_id, word, count(*) AS count FROM (SELECT unnest({_TOKENS}) AS word FROM text_feed) GROUP BY word"""

STREAM_SEEDED_COUNTS_SQL = f"""
WITH t AS (SELECT line_id, arrived, {_TOKENS} AS toks FROM text_feed),
o AS (SELECT line_id, arrived, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS token_pos FROM t)
SELECT o.line_id, o.token_pos::INT AS token_pos, o.word,
  (coalesce(s.seed_count, 0) + row_number() OVER (PARTITION BY o.word ORDER BY o.arrived, o.line_id, o.token_pos))::BIGINT AS total
FROM o LEFT JOIN word_seeds s ON s.word = o.word"""


def _window_counts_sql(size_s: int, slide_s: int) -> str:
    n = size_s // slide_s
    return f"""
WITH t AS (SELECT epoch_ms(arrived) AS ms, unnest({_TOKENS}) AS word FROM text_feed),
w AS (SELECT (ms // {slide_s * 1000} - k) * {slide_s * 1000} AS ws, word FROM t, range(0, {n}) r(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size_s * 1000}) * 1000) AS window_end,
  word, count(*) AS count FROM w GROUP BY ALL"""


STREAM_SLIDING_COUNTS_SQL = _window_counts_sql(60, 10)
STREAM_TUMBLING_COUNTS_SQL = _window_counts_sql(60, 60)
STREAM_WINDOW_TOP_K_SQL = f"""
SELECT window_start, window_end, rank::INT AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word ASC) AS rank
  FROM ({_window_counts_sql(12, 6)})) WHERE rank <= 3"""

STREAM_BLOCKLIST_SQL = """
SELECT line_id, arrived AT TIME ZONE 'UTC' AS arrived, source, line FROM text_feed
WHERE split_part(line, ' ', 1) NOT IN (SELECT word FROM blocklist WHERE blocked)"""

STREAM_DROP_AUDIT_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS}) AS word FROM text_feed),
b AS (SELECT word, word IN (SELECT word FROM blocklist WHERE blocked) AS blocked FROM t)
SELECT word, count(*) AS count, NULL::BIGINT AS dropped FROM b WHERE NOT blocked GROUP BY word
UNION ALL SELECT NULL, NULL, count(*) FILTER (WHERE blocked) FROM b"""

STREAM_WINDOW_REDUCE_SQL = f"""
WITH t AS (SELECT epoch_ms(arrived) AS ms, source, len({_TOKENS}) AS tokens, length(line) AS len FROM text_feed),
w AS (SELECT (ms // 10000 - k) * 10000 AS ws, s AS source, tokens, len FROM t, range(0, 6) r(k), unnest([source, NULL]) u(s))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end, source,
  count(*) AS lines, sum(tokens)::BIGINT AS tokens, max(len)::INT AS max_len
FROM w GROUP BY ALL"""

STREAM_BUS_TOP3_SQL = """
WITH t AS (SELECT epoch_ms(recv_time) AS ms, bus_id, substr(begin_time, 1, 10) AS hour FROM bus_trips),
w AS (SELECT (ms // 10000 - k) * 10000 AS ws, bus_id, hour FROM t, range(0, 6) r(k)),
c AS (SELECT ws, hour, bus_id, count(*) AS trips FROM w GROUP BY ALL)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end, hour, bus_id, trips,
  rank::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY ws, hour ORDER BY trips DESC, bus_id ASC) AS rank FROM c) WHERE rank <= 3"""
