"""Keyed joins, aggregates, orderings and per-key collections over the project tables.

Keyed pairs: the mutation batch keyed by row (``cell_ops``: row_key -> op_id) and the stored rows
(``cell_store``: row_key -> number of cells).  Ops may name rows the store lacks and most stored
rows are named by no op, so both sides have unmatched keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.operators.ordering import with_positions
from tessera.operators.text import tokens
from tessera.session import load_table

TRIP_ORDER = ["begin_time", "recv_time", "line_id", "bus_id", "station_from", "station_to", "end_time"]


def ops_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cell_ops").select("row_key", "op_id")


def stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cell_store").groupBy("row_key").agg(F.count(F.lit(1)).alias("cells"))


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ops of rows the store holds, with the row's cell count."""
    return R.join_by_key(ops_by_row(spark, tables_dir), stored_rows(spark, tables_dir), ["row_key"], "inner")


def left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every op, with the row's cell count or null for unknown rows."""
    return R.join_by_key(ops_by_row(spark, tables_dir), stored_rows(spark, tables_dir), ["row_key"], "left")


def right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row, with the ops naming it (null when none does)."""
    return R.join_by_key(ops_by_row(spark, tables_dir), stored_rows(spark, tables_dir), ["row_key"], "right")


def anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ops naming rows the store does not hold."""
    return ops_by_row(spark, tables_dir).join(stored_rows(spark, tables_dir), "row_key", "left_anti")


def broadcast_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream tokens with their seed counts; the seed table is broadcast after a size check."""
    toks = tokens(load_table(spark, tables_dir, "text_feed"), keep=("line_id",))
    return toks.join(load_table(spark, tables_dir, "word_seeds"), "word")


def global_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table totals of the trips: rows and the sums of boarding and alighting stations."""
    t = load_table(spark, tables_dir, "bus_trips")
    return t.agg(F.count(F.lit(1)).alias("trips"), F.sum("station_from").alias("sum_from"),
                 F.sum("station_to").alias("sum_to"))


def reduce_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations travelled per bus, summed with a map-side partial step."""
    t = load_table(spark, tables_dir, "bus_trips")
    return t.groupBy("bus_id").agg(F.sum(F.abs(F.col("station_to") - F.col("station_from"))).alias("stops"))


def count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ops per kind and family; a null family is its own group."""
    return load_table(spark, tables_dir, "cell_ops").groupBy("op", "family").count()


def group_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row with the sorted qualifiers of all its cell versions."""
    cells = load_table(spark, tables_dir, "cell_store")
    return R.group_values(cells, "row_key", "qualifier", "qualifiers")


def first_last_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's first and last boarded line, in boarding order with every column breaking ties."""
    t = load_table(spark, tables_dir, "bus_trips").where(F.col("card_id").isNotNull())
    return R.first_last_by_key(t, "card_id", "line_id", TRIP_ORDER)


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "bus_trips").distinct()


def distinct_aggs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: approximate distinct cards, the sum of distinct boarding stations, mean boarding station."""
    t = load_table(spark, tables_dir, "bus_trips")
    return t.groupBy("line_id").agg(
        F.approx_count_distinct("card_id", 0.02).alias("approx_cards"),
        F.sum_distinct("station_from").alias("sum_distinct_from"),
        F.mean("station_from").alias("mean_from"),
    )


def group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.column_stats(load_table(spark, tables_dir, "bus_trips"), ["line_id"], "station_to")


def sort_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream lines in arrival order with their position."""
    lines = load_table(spark, tables_dir, "text_feed")
    return with_positions(lines, [F.col("arrived").asc(), F.col("line_id").asc()]).select("pos", "line_id", "arrived")


def secondary_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in ascending order of line, then boarding station (the rest of the row breaks ties)."""
    t = load_table(spark, tables_dir, "bus_trips")
    order = ["line_id", "station_from", "card_id", "begin_time", "end_time", "station_to", "bus_id", "recv_time"]
    return with_positions(t, [F.col(c).asc_nulls_first() for c in order]).select("pos", "line_id", "station_from", "card_id")


def take(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stream lines by arrival (the limit is the point of this job)."""
    lines = load_table(spark, tables_dir, "text_feed")
    return lines.orderBy("arrived", "line_id").limit(n).select("line_id", "arrived", "line")


def top_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest download payloads over all valid HTTP records, duplicates kept."""
    from tessera.functions.numbers import long_or_null
    from tessera.operators.http import http_records

    recs = http_records(load_table(spark, tables_dir, "http_feed"))
    vals = recs.select(long_or_null(F.col("DownPayLoad")).alias("down"))
    return R.top_k(vals, "down", k)


def key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access log lines keyed by their first field, the client address."""
    return R.key_by(load_table(spark, tables_dir, "access_lines"), "line", " ", 0)


def flat_map_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product document's comma-separated tags, one row per tag, keyed by document."""
    docs = load_table(spark, tables_dir, "doc_store")
    tags = F.try_element_at(F.col("fields"), F.lit("tags"))
    return docs.where(tags.isNotNull()).select("doc_id", F.explode(F.split(tags, ",", -1)).alias("tag"))


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips rendered as comma-separated text, nulls as empty fields."""
    t = load_table(spark, tables_dir, "bus_trips")
    return R.format_records(t, ["card_id", "line_id", "begin_time", "end_time", "station_from", "station_to", "bus_id"])


CONFORMED_TRIP = "card_id STRING, line_id BIGINT, begin_time STRING, station_from STRING, bus_id INT"


def conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips bound by name to a declared layout; bus ids read as numbers where they are numeric."""
    return R.conform(load_table(spark, tables_dir, "bus_trips"), CONFORMED_TRIP)


_OPS = "SELECT row_key, op_id FROM cell_ops"
_ROWS = "SELECT row_key, count(*) AS cells FROM cell_store GROUP BY row_key"
INNER_JOIN_SQL = f"SELECT o.row_key, o.op_id, r.cells FROM ({_OPS}) o JOIN ({_ROWS}) r USING (row_key)"
LEFT_JOIN_SQL = f"SELECT o.row_key, o.op_id, r.cells FROM ({_OPS}) o LEFT JOIN ({_ROWS}) r USING (row_key)"
RIGHT_JOIN_SQL = f"SELECT r.row_key, o.op_id, r.cells FROM ({_OPS}) o RIGHT JOIN ({_ROWS}) r USING (row_key)"
ANTI_JOIN_SQL = f"SELECT row_key, op_id FROM ({_OPS}) o WHERE row_key NOT IN (SELECT row_key FROM cell_store)"
BROADCAST_JOIN_SQL = """
WITH t AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_feed),
o AS (SELECT line_id, unnest(toks) AS word, (generate_subscripts(toks, 1) - 1)::INT AS token_pos FROM t)
SELECT o.word, o.line_id, o.token_pos, s.seed_count FROM o JOIN word_seeds s USING (word)"""
GLOBAL_REDUCE_SQL = "SELECT count(*) AS trips, sum(station_from) AS sum_from, sum(station_to) AS sum_to FROM bus_trips"
REDUCE_BY_KEY_SQL = "SELECT bus_id, sum(abs(station_to - station_from)) AS stops FROM bus_trips GROUP BY bus_id"
COUNT_BY_SQL = "SELECT op, family, count(*) AS count FROM cell_ops GROUP BY op, family"
GROUP_VALUES_SQL = "SELECT row_key, list_sort(list(qualifier)) AS qualifiers FROM cell_store GROUP BY row_key"
FIRST_LAST_BY_KEY_SQL = """
SELECT card_id,
  arg_min(line_id, (begin_time, recv_time, line_id, bus_id, station_from, station_to, end_time)) AS first_value,
  arg_max(line_id, (begin_time, recv_time, line_id, bus_id, station_from, station_to, end_time)) AS last_value,
  count(*) AS n
FROM bus_trips WHERE card_id IS NOT NULL GROUP BY card_id"""
DISTINCT_ROWS_SQL = ("SELECT DISTINCT card_id, line_id, begin_time, end_time, station_from, station_to, bus_id, "
                     "recv_time AT TIME ZONE 'UTC' AS recv_time FROM bus_trips")
GROUP_STATS_SQL = """
SELECT line_id, sum(station_to) AS sum, avg(station_to) AS avg, min(station_to) AS min, max(station_to) AS max,
  count(station_to) AS count FROM bus_trips GROUP BY line_id"""
SORT_BY_SQL = """
SELECT row_number() OVER (ORDER BY arrived, line_id)::BIGINT AS pos, line_id, arrived AT TIME ZONE 'UTC' AS arrived FROM text_feed"""
SECONDARY_SORT_SQL = """
SELECT row_number() OVER (ORDER BY line_id NULLS FIRST, station_from NULLS FIRST, card_id NULLS FIRST, begin_time NULLS FIRST,
  end_time NULLS FIRST, station_to NULLS FIRST, bus_id NULLS FIRST, recv_time NULLS FIRST)::BIGINT AS pos,
  line_id, station_from, card_id FROM bus_trips"""
TAKE_SQL = "SELECT line_id, arrived AT TIME ZONE 'UTC' AS arrived, line FROM text_feed ORDER BY arrived, line_id LIMIT 10"
KEY_BY_SQL = "SELECT string_split(line, ' ')[1] AS key, line AS value FROM access_lines"
FLAT_MAP_VALUES_SQL = """
SELECT doc_id, unnest(string_split(fields['tags'], ',')) AS tag FROM doc_store WHERE fields['tags'] IS NOT NULL"""
FORMAT_RECORDS_SQL = """
SELECT concat_ws(',', coalesce(card_id, ''), coalesce(line_id::VARCHAR, ''), coalesce(begin_time, ''),
  coalesce(end_time, ''), coalesce(station_from::VARCHAR, ''), coalesce(station_to::VARCHAR, ''), coalesce(bus_id, '')) AS value
FROM bus_trips"""
CONFORM_SQL = """
SELECT card_id, line_id::BIGINT AS line_id, begin_time, station_from::VARCHAR AS station_from, try_cast(bus_id AS INT) AS bus_id
FROM bus_trips"""


def _top_k_sql() -> str:
    from tessera.plans.http import _VALID_RECORDS_SQL

    return _VALID_RECORDS_SQL + """
SELECT down FROM (SELECT CASE WHEN regexp_full_match(DownPayLoad, '[+-]?[0-9]+') THEN try_cast(DownPayLoad AS BIGINT) END AS down
  FROM rec) WHERE down IS NOT NULL ORDER BY down DESC LIMIT 5"""


TOP_K_SQL = _top_k_sql()


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over views: trips are a view of this session; the per-bus trip counts computed by SQL
    over it are published as a global view, which a second session reads and ranks."""
    import uuid

    tag = uuid.uuid4().hex[:12]
    load_table(spark, tables_dir, "bus_trips").createOrReplaceTempView(f"trips_{tag}")
    spark.sql(
        f"SELECT bus_id, min(line_id) AS line_id, count(*) AS trips FROM trips_{tag} GROUP BY bus_id"
    ).createOrReplaceGlobalTempView(f"bus_trip_counts_{tag}")
    other = spark.newSession()
    return other.sql(
        f"""SELECT bus_id, line_id, trips,
                   dense_rank() OVER (PARTITION BY line_id ORDER BY trips DESC) AS line_rank
            FROM global_temp.bus_trip_counts_{tag}"""
    )


SQL_OVER_VIEWS_SQL = """
SELECT bus_id, min(line_id) AS line_id, count(*) AS trips,
  dense_rank() OVER (PARTITION BY min(line_id) ORDER BY count(*) DESC)::INT AS line_rank
FROM bus_trips GROUP BY bus_id"""
