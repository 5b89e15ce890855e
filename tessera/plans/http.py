"""HTTP traffic jobs over the landed feed table ``http_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import long_or_null
from tessera.operators import extensions, http
from tessera.schemas import HTTP_FIELDS, HTTP_RECORD_SCHEMA
from tessera.session import load_table, new_run_dir, session_tag
from tessera.sources import tables

DEFAULT_LOAD_DATE = "20250615"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "http_feed")


def http_feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages with key and value as text and their topic position and arrival time."""
    return http.decode_messages(feed(spark, tables_dir))


def _table_names(spark: SparkSession) -> tuple[str, str, str, str]:
    """A fresh table pair (records, quarantine) for one run."""
    base = new_run_dir(spark, "http_log")
    run = base.rsplit("-", 1)[-1]
    return f"http_log_{run}", f"{base}/records", f"http_log_rejects_{run}", f"{base}/rejects"


def load_http_log(
    spark: SparkSession, messages: DataFrame, table: str, location: str, rejects_table: str,
    rejects_location: str, load_date: str | None = None,
) -> tables.LoadReport:
    """Parse a batch of landed messages into the date-partitioned record table and quarantine the
    rest.  The load replaces its own ``CREATE_DATE`` partition (today's UTC date unless given), so
    a re-run adds nothing."""
    from tessera.functions.times import today_stamp

    load_date = load_date or today_stamp()
    parsed = http.parse_feed(messages, load_date)
    record_cols = [(f.name, f.dataType.simpleString()) for f in HTTP_RECORD_SCHEMA.fields] + [("CREATE_DATE", "string")]
    tables.ensure_table(spark, table, record_cols, location, ["CREATE_DATE"])
    reject_cols = [("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("value", "string"),
                   ("reason", "string"), ("load_date", "string")]
    tables.ensure_table(spark, rejects_table, reject_cols, rejects_location, ["load_date"])
    report = tables.replace_partition(parsed.records.drop("CREATE_DATE"), table, {"CREATE_DATE": load_date})
    tables.replace_partition(parsed.rejects, rejects_table, {"load_date": load_date}, row_count=False)
    return report


def http_log_ingest(spark: SparkSession, tables_dir: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """Typed 29-field records of one load date, as written to the partitioned table."""
    table, location, rtable, rlocation = _table_names(spark)
    load_http_log(spark, feed(spark, tables_dir), table, location, rtable, rlocation, load_date)
    return spark.table(table).where(F.col("CREATE_DATE") == load_date)


def http_log_daily(spark: SparkSession, tables_dir: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """One load day's records with time, subscriber and source address present; only that day's
    partition is read."""
    table, location, rtable, rlocation = _table_names(spark)
    load_http_log(spark, feed(spark, tables_dir), table, location, rtable, rlocation, load_date)
    return http.daily_rows(spark.table(table), load_date)


def records(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    return http.http_records(feed(spark, tables_dir), *fields)


def http_subscriber_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return http.subscriber_daily_usage(records(spark, tables_dir, "MSISDN", "BeginTime", "UpPayLoad", "DownPayLoad"))


def http_site_top_downloads(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return http.site_top_downloads(records(spark, tables_dir, "Domain", "DownPayLoad"), n)


def http_sessions_batch(spark: SparkSession, tables_dir: str, gap_ms: int = 10_000) -> DataFrame:
    """Sessions computed in one batch job (the streaming job must agree with it)."""
    return http.sessions(records(spark, tables_dir, "MSISDN", "BeginTime"), gap_ms)


def http_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP records as salted-key cells, written sorted by cell for the cell store."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = new_run_dir(spark, "http_to_cells")
    http.sorted_cells(records(spark, tables_dir), parts).write.parquet(out)
    return spark.read.parquet(out)


def http_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return http.from_cells(load_table(spark, tables_dir, "cell_store"))


def salted_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return http.salted_row_keys(feed(spark, tables_dir))


def approx_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return http.approx_distinct_subscribers(records(spark, tables_dir, "Domain", "MSISDN", "BeginTime"))


def sample_subscribers(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return http.sample_subscribers(feed(spark, tables_dir), n, seed)


def udaf_average(spark: SparkSession, tables_dir: str, salts: int | None = None) -> DataFrame:
    """Mean request duration per site through an aggregate registered for SQL.

    A grouped pandas aggregate has no partial step, so the SQL calls it on (site, salt) groups and
    recombines the exact mean from the per-group means weighted by their counts; a busy site is
    spread over ``salts`` groups (by default as many as shuffle partitions, which a cluster sizes
    to its data).
    """
    if salts is None:
        salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    extensions.register_average(spark, "avg_duration_ms")
    view = f"http_durations_{session_tag(tables_dir)}"
    records(spark, tables_dir, "Domain", "BeginTime", "EndTime").select(
        "Domain",
        F.try_subtract(F.col("EndTime"), F.col("BeginTime")).alias("duration_ms"),
        F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(salts)).alias("salt"),
    ).createOrReplaceTempView(view)
    return spark.sql(
        f"""WITH means AS (
              SELECT Domain, salt, avg_duration_ms(duration_ms) AS m FROM {view} GROUP BY Domain, salt),
            counts AS (
              SELECT Domain, salt, count(duration_ms) AS n FROM {view} GROUP BY Domain, salt)
            SELECT Domain AS domain, try_divide(sum(m * n), sum(n)) AS avg_ms
            FROM means JOIN counts USING (Domain, salt) GROUP BY Domain"""
    )


#: Byte sums are kept in two halves of 32 bits, so that no sum can wrap.
TRAFFIC_STATE = "requests bigint, high bigint, low bigint, max_bytes bigint, sites array<string>"
TRAFFIC_RESULT = "requests bigint, total_bytes bigint, max_bytes bigint, sites array<string>"
#: Largest record so far while there is none.  A null would turn the whole column into floats.
NO_RECORD = -(2**63)


def _merge_sites(sites):
    return sorted(set(sites), key=lambda s: s.encode("utf-8"))


def _traffic_partial(rows):
    """Per subscriber in one batch: requests, byte sums and maximum, distinct sites."""
    out = rows.assign(high=rows["total"] // 2**32, low=rows["total"] % 2**32).groupby("msisdn", sort=False).agg(
        requests=("total", "size"), high=("high", "sum"), low=("low", "sum"), max_bytes=("largest", "max")
    )
    sites = rows.dropna(subset=["Domain"]).groupby("msisdn", sort=False)["Domain"].agg(_merge_sites)
    out = out.join(sites.rename("sites")).reset_index()
    out["sites"] = out["sites"].map(lambda v: v if isinstance(v, list) else [])
    return out


def _traffic_final(states):
    """Merge the partial states of every subscriber present."""
    out = states.groupby("msisdn", sort=False).agg(
        requests=("requests", "sum"), high=("high", "sum"), low=("low", "sum"), max_bytes=("max_bytes", "max"),
        sites=("sites", lambda lists: _merge_sites(s for sites in lists for s in sites)),
    ).reset_index()
    out["max_bytes"] = out["max_bytes"].astype("Int64").mask(out["max_bytes"] == NO_RECORD)
    high, low = out["high"] + out["low"] // 2**32, out["low"] % 2**32
    fits = high.between(-(2**31), 2**31 - 1)
    out["total_bytes"] = (high.where(fits, 0) * 2**32 + low).astype("Int64").where(fits)
    return out.drop(columns=["high", "low"])


def mergeable_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subscriber traffic summary from a user aggregator with mergeable partial states."""
    return subscriber_traffic(records(spark, tables_dir, "MSISDN", "UpPayLoad", "DownPayLoad", "Domain"))


def subscriber_traffic(recs: DataFrame) -> DataFrame:
    """Requests, bytes and sites per subscriber.  A record whose payloads are not both integers in
    the range of BIGINT adds no bytes.  A total beyond that range is null."""
    size = F.try_add(long_or_null(F.col("UpPayLoad")), long_or_null(F.col("DownPayLoad")))
    rows = recs.where(F.col("MSISDN") != "").select(
        F.col("MSISDN").alias("msisdn"), F.coalesce(size, F.lit(0)).alias("total"),
        F.coalesce(size, F.lit(NO_RECORD)).alias("largest"), "Domain",
    )
    return extensions.mergeable_aggregate(rows, ["msisdn"], _traffic_partial, _traffic_final, TRAFFIC_STATE, TRAFFIC_RESULT)


def http_field_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return http.field_functions(records(spark, tables_dir, "MSISDN", "URL", "Domain", "DestinationPort", "DownPayLoad"))


def subscriber_day_sets(spark: SparkSession, tables_dir: str, day_a: str = "2025-06-01", day_b: str = "2025-06-02") -> DataFrame:
    return http.subscriber_day_sets(feed(spark, tables_dir), day_a, day_b)


def feed_partition_profile(spark: SparkSession, tables_dir: str, partitions: int = 8) -> DataFrame:
    return http.partition_profile(feed(spark, tables_dir), partitions)


def row_provenance(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    return http.row_provenance(feed(spark, tables_dir).select("topic", "partition", "offset"), seed)


# Valid records once per message, in DuckDB: the reference for the record-based jobs below.
_VALID_RECORDS_SQL = """
WITH msgs AS (
  SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM http_feed
), cut AS (
  SELECT *, string_split(CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END, chr(9)) AS f
  FROM msgs WHERE value IS NOT NULL
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS bt,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS et,
    CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN try_cast(f[29] AS BIGINT) END AS rt
  FROM cut WHERE len(f) = 29
), rec AS (
  SELECT topic, "partition", "offset", key, "timestamp", bt AS BeginTime, et AS EndTime,
    f[3] AS MSISDN, f[4] AS SourceIP, f[5] AS SourcePort, f[6] AS APIP, f[7] AS APMAC, f[8] AS ACIP,
    f[9] AS ACMAC, f[10] AS RequestType, f[11] AS DestinationIP, f[12] AS DestinationPort,
    f[13] AS Service, f[14] AS ServiceType1, f[15] AS ServiceType2, f[16] AS URL, f[17] AS Domain,
    f[18] AS SiteName, f[19] AS SiteType1, f[20] AS SiteType2, f[21] AS ICP, f[22] AS UpPackNum,
    f[23] AS DownPackNum, f[24] AS UpPayLoad, f[25] AS DownPayLoad, f[26] AS HttpStatus, f[27] AS UA,
    f[28] AS ClientType, rt AS ResponseTime
  FROM typed WHERE bt IS NOT NULL AND et IS NOT NULL AND rt IS NOT NULL
)"""

_INT = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN try_cast({0} AS BIGINT) END"

HTTP_LOG_INGEST_SQL = _VALID_RECORDS_SQL + f"""
SELECT {", ".join(HTTP_FIELDS)}, '{DEFAULT_LOAD_DATE}' AS CREATE_DATE FROM rec"""

HTTP_LOG_DAILY_SQL = _VALID_RECORDS_SQL + f"""
SELECT BeginTime, EndTime, MSISDN, SourceIP, SiteName, '{DEFAULT_LOAD_DATE}' AS create_date FROM rec
WHERE BeginTime IS NOT NULL AND EndTime IS NOT NULL AND MSISDN IS NOT NULL AND SourceIP IS NOT NULL"""

HTTP_SUBSCRIBER_DAILY_USAGE_SQL = _VALID_RECORDS_SQL + f"""
SELECT MSISDN AS msisdn, CAST(to_timestamp(floor(BeginTime / 1000)) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS requests,
  coalesce(sum({_INT.format("UpPayLoad")}), 0)::BIGINT AS up_bytes,
  coalesce(sum({_INT.format("DownPayLoad")}), 0)::BIGINT AS down_bytes,
  make_timestamp(min(BeginTime) * 1000) AS first_begin,
  make_timestamp(max(BeginTime) * 1000) AS last_begin
FROM rec WHERE MSISDN <> '' GROUP BY ALL"""

HTTP_SITE_TOP_DOWNLOADS_SQL = _VALID_RECORDS_SQL + f""", v AS (
  SELECT Domain, {_INT.format("DownPayLoad")} AS x FROM rec
)
SELECT Domain AS domain, list(x ORDER BY x DESC)[1:3] AS top_values FROM v WHERE x IS NOT NULL GROUP BY Domain"""

HTTP_SESSIONS_SQL = _VALID_RECORDS_SQL + """, ev AS (
  SELECT MSISDN AS id, BeginTime AS t FROM rec WHERE MSISDN <> ''
), flagged AS (
  SELECT id, t, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t) < 10000 THEN 0 ELSE 1 END AS new FROM ev
), numbered AS (
  SELECT id, t, sum(new) OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT id, make_timestamp(min(t) * 1000) AS session_start, (max(t) - min(t))::BIGINT AS "durationMs",
  count(*)::INT AS "numEvents", true AS expired
FROM numbered GROUP BY id, sid"""

HTTP_SESSION_UPDATES_SQL = _VALID_RECORDS_SQL + """, ev AS (
  SELECT MSISDN AS id, epoch_us("timestamp") AS t FROM rec WHERE MSISDN <> ''
), flagged AS (
  SELECT id, t, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t) < 10000000 THEN 0 ELSE 1 END AS new FROM ev
), numbered AS (
  SELECT id, t, sum(new) OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
), parts AS (
  SELECT id, sid, t // 10000000 AS part, max(t) AS last, count(*) AS n FROM numbered GROUP BY ALL
), whole AS (SELECT id, sid, min(t) AS first, max(t) AS last, count(*) AS n FROM numbered GROUP BY ALL)
SELECT id, make_timestamp(first) AS session_start, make_timestamp((part + 1) * 10000000) AS reported_at,
  ((p.last - first) // 1000)::BIGINT AS "durationMs",
  (sum(p.n) OVER (PARTITION BY id, sid ORDER BY part ROWS UNBOUNDED PRECEDING))::INT AS "numEvents", false AS expired
FROM parts p JOIN whole USING (id, sid)
UNION ALL
SELECT id, make_timestamp(first), make_timestamp(last + 10000000), ((last - first) // 1000)::BIGINT, n::INT, true FROM whole"""

SALTED_ROW_KEYS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM http_feed WHERE value IS NOT NULL)
SELECT topic, "partition", "offset",
  md5(concat_ws(':', topic, "partition"::VARCHAR, "offset"::VARCHAR))[1:8] || '-' ||
  coalesce(key, concat_ws(':', topic, "partition"::VARCHAR, "offset"::VARCHAR)) AS row_key
FROM m"""

HTTP_TO_CELLS_SQL = _VALID_RECORDS_SQL + """, keyed AS (
  SELECT md5(concat_ws(':', topic, "partition"::VARCHAR, "offset"::VARCHAR))[1:8] || '-' ||
    CASE WHEN MSISDN <> '' THEN MSISDN ELSE strftime(make_timestamp(BeginTime * 1000), '%Y%m%d%H%M%S') END AS row_key,
    epoch_ms("timestamp") AS ts, * FROM rec
)
SELECT row_key, 'D' AS family, qualifier, ts, value FROM (
  UNPIVOT (SELECT row_key, ts, """ + ", ".join(f"{c}::VARCHAR AS {c}" for c in HTTP_FIELDS) + """ FROM keyed)
  ON """ + ", ".join(HTTP_FIELDS) + """ INTO NAME qualifier VALUE value
)"""

HTTP_FROM_CELLS_SQL = """
WITH cur AS (
  SELECT row_key, qualifier, arg_max(value, (ts, value)) AS value FROM cell_store
  WHERE family = 'D' GROUP BY row_key, qualifier
)
SELECT row_key, """ + ", ".join(
    (f"CASE WHEN regexp_full_match(max(value) FILTER (WHERE qualifier = '{c}'), '[+-]?[0-9]+') "
     f"THEN try_cast(max(value) FILTER (WHERE qualifier = '{c}') AS BIGINT) END AS {c}")
    if c in ("BeginTime", "EndTime", "ResponseTime")
    else f"max(value) FILTER (WHERE qualifier = '{c}') AS {c}"
    for c in HTTP_FIELDS
) + """
FROM cur GROUP BY row_key"""

UDAF_AVERAGE_SQL = _VALID_RECORDS_SQL + """
SELECT Domain AS domain, avg(EndTime - BeginTime)::DOUBLE AS avg_ms FROM rec GROUP BY Domain"""

MERGEABLE_AGGREGATE_SQL = _VALID_RECORDS_SQL + f""", b AS (
  SELECT MSISDN, Domain, {_INT.format("UpPayLoad")} + {_INT.format("DownPayLoad")} AS s FROM rec WHERE MSISDN <> ''
)
SELECT MSISDN AS msisdn, count(*) AS requests, coalesce(sum(s), 0)::BIGINT AS total_bytes, max(s)::BIGINT AS max_bytes,
  list_sort(list(DISTINCT Domain) FILTER (WHERE Domain IS NOT NULL)) AS sites
FROM b GROUP BY MSISDN"""

SUBSCRIBER_DAY_SETS_SQL = """
WITH a AS (SELECT key FROM http_feed WHERE key IS NOT NULL AND CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) = DATE '2025-06-01'),
b AS (SELECT key FROM http_feed WHERE key IS NOT NULL AND CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) = DATE '2025-06-02')
SELECT 'union_all' AS op, key, count(*) AS n FROM (SELECT key FROM a UNION ALL SELECT key FROM b) GROUP BY key
UNION ALL SELECT 'intersect', key, 1 FROM (SELECT key FROM a INTERSECT SELECT key FROM b)
UNION ALL SELECT 'subtract', key, count(*) FROM a WHERE key NOT IN (SELECT key FROM b) GROUP BY key
UNION ALL SELECT 'except', key, 1 FROM (SELECT key FROM a EXCEPT SELECT key FROM b)"""

SAMPLE_SUBSCRIBERS_SQL = """
SELECT key FROM (SELECT DISTINCT key FROM http_feed WHERE key IS NOT NULL)
ORDER BY md5('42:' || key), key LIMIT 10"""

HTTP_FEED_DECODE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM http_feed"""
