"""Bus trip jobs over the ``bus_trips`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bus
from tessera.session import load_table, new_run_dir
from tessera.sources import tables


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "bus_trips")


def dated_trips(valid: DataFrame) -> DataFrame:
    """Trips with ``day``, the digits of their boarding day, or ``unknown`` where it has no eight."""
    day = F.substring(F.regexp_replace("beginTime", "[^0-9]", ""), 1, 8)
    return valid.withColumn("day", F.when(F.length(day) == 8, day).otherwise("unknown"))


def load_trips(spark: SparkSession, raw: DataFrame, table: str, location: str, rejects_location: str) -> tables.LoadReport:
    """Validate trips and append the new ones to the trips table (declared column types,
    partitioned by boarding day); invalid rows go to a quarantine with their reason.

    Appending only rows the table does not hold yet makes a re-run append nothing; the comparison
    reads only the days present in the batch.
    """
    checked = bus.check_trips(raw)
    cols = [(dst, t) for dst, _, t in bus.TRIPS_TABLE_COLUMNS] + [("day", "STRING")]
    tables.ensure_table(spark, table, cols, location, ["day"])
    report = tables.append_new_rows(dated_trips(checked.valid), table, "day")
    checked.rejects.write.mode("overwrite").parquet(rejects_location)
    return report


def bus_trip_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = new_run_dir(spark, "bus_trips")
    table = "bus_trips_" + base.rsplit("-", 1)[-1]
    load_trips(spark, trips(spark, tables_dir), table, f"{base}/table", f"{base}/rejects")
    return spark.table(table).select(*[dst for dst, _, _ in bus.TRIPS_TABLE_COLUMNS])


def bus_card_lookup(spark: SparkSession, tables_dir: str, card: str | None = None) -> DataFrame:
    """All trips of one card; the equality reaches the Parquet scan as a pushed filter.  Without a
    card argument the smallest card id in the table is looked up."""
    t = trips(spark, tables_dir)
    if card is None:
        card = t.where(F.col("card_id").isNotNull()).agg(F.min("card_id")).first()[0]
    return bus.card_trips(t, card)


def busy_bus_latest(spark: SparkSession, tables_dir: str, min_trips: int = 100) -> DataFrame:
    return bus.busy_bus_latest(trips(spark, tables_dir), min_trips)


def bus_trip_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus.trip_times(trips(spark, tables_dir))


def bus_line_stats(spark: SparkSession, tables_dir: str, min_trips: int = 10) -> DataFrame:
    return bus.line_hour_stats(trips(spark, tables_dir), min_trips)


def card_trip_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus.trip_chain(trips(spark, tables_dir))


def line_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus.line_ranking(trips(spark, tables_dir))


def card_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus.latest_per_card_time(trips(spark, tables_dir))


def card_trip_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus.card_cogroup(trips(spark, tables_dir))


def bus_peak_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus.peak_riders(trips(spark, tables_dir))


def bus_journeys(spark: SparkSession, tables_dir: str, max_wait_minutes: int = 30) -> DataFrame:
    return bus.journeys(trips(spark, tables_dir), max_wait_minutes)


BUS_TRIP_LOAD_SQL = """
SELECT card_id AS "cardID", line_id AS "lineID", begin_time AS "beginTime", end_time AS "endTime",
  station_from AS "stationFrom", station_to AS "stationTo", bus_id AS "busID"
FROM (SELECT DISTINCT * FROM bus_trips)
WHERE card_id IS NOT NULL AND regexp_full_match(begin_time, '[0-9]{14}')
  AND try_strptime(begin_time, '%Y%m%d%H%M%S') IS NOT NULL"""

BUS_CARD_LOOKUP_SQL = """
SELECT card_id, line_id, begin_time, end_time, station_from, station_to, bus_id, recv_time AT TIME ZONE 'UTC' AS recv_time
FROM bus_trips WHERE card_id = (SELECT min(card_id) FROM bus_trips)"""

BUSY_BUS_LATEST_SQL = """
SELECT max(begin_time) AS maxbegin, max(end_time) AS maxend FROM bus_trips
WHERE bus_id IN (SELECT bus_id FROM bus_trips GROUP BY bus_id HAVING count(*) > 100)"""

_PARSE = """coalesce(
  CASE WHEN regexp_full_match({0}, '[0-9]{{14}}') THEN try_strptime({0}, '%Y%m%d%H%M%S') END,
  CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END)"""

BUS_TRIP_TIMES_SQL = f"""
WITH p AS (SELECT card_id, bus_id, begin_time, {_PARSE.format("begin_time")} AS b, {_PARSE.format("end_time")} AS e FROM bus_trips)
SELECT card_id, bus_id, begin_time, b AS begin_ts, e AS end_ts,
  trunc((epoch_ms(e) - epoch_ms(b)) / 60000)::BIGINT AS ride_minutes,
  CAST(b AS DATE) AS begin_day, hour(b)::INT AS begin_hour
FROM p"""

BUS_LINE_STATS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bus_trips WHERE regexp_full_match(begin_time, '[0-9]{14}'))
SELECT line_id, substr(begin_time, 9, 2) AS hour, count(*) AS trips, count(DISTINCT card_id) AS cards,
  count(DISTINCT bus_id) AS buses, avg(abs(station_to - station_from)) AS avg_stops,
  min(station_from) AS min_from, max(station_from) AS max_from
FROM t GROUP BY ALL HAVING count(*) >= 10"""

CARD_TRIP_CHAIN_SQL = """
WITH t AS (SELECT DISTINCT * FROM bus_trips WHERE card_id IS NOT NULL AND regexp_full_match(begin_time, '[0-9]{14}')),
c AS (
  SELECT card_id, begin_time, line_id, bus_id, station_from, station_to,
    row_number() OVER w AS pos, lag(line_id) OVER w AS prev_line, lag(station_to) OVER w AS prev_to,
    lead(line_id) OVER w AS next_line, lead(station_from) OVER w AS next_from
  FROM t WINDOW w AS (PARTITION BY card_id ORDER BY begin_time NULLS FIRST, line_id NULLS FIRST, bus_id NULLS FIRST,
    station_from NULLS FIRST, station_to NULLS FIRST, end_time NULLS FIRST, recv_time NULLS FIRST)
)
SELECT card_id, begin_time, line_id, bus_id, station_from, pos::INT AS pos, prev_line, prev_to, next_line, next_from,
  coalesce(prev_to = station_from, false) AS transfer
FROM c"""

LINE_RANKING_SQL = """
WITH t AS (SELECT DISTINCT * FROM bus_trips WHERE regexp_full_match(begin_time, '[0-9]{14}')),
d AS (SELECT substr(begin_time, 1, 8) AS day, line_id, count(*) AS trips FROM t GROUP BY ALL)
SELECT day, line_id, trips,
  rank() OVER (PARTITION BY day ORDER BY trips DESC)::INT AS rnk,
  dense_rank() OVER (PARTITION BY day ORDER BY trips DESC)::INT AS dense_rnk,
  percent_rank() OVER (PARTITION BY day ORDER BY trips DESC) AS pct_rank,
  cume_dist() OVER (PARTITION BY day ORDER BY trips DESC) AS cume,
  ntile(4) OVER (PARTITION BY day ORDER BY trips DESC, line_id ASC)::INT AS quartile
FROM d"""

CARD_DEDUP_LATEST_SQL = """
SELECT card_id, line_id, begin_time, end_time, station_from, station_to, bus_id, recv_time AT TIME ZONE 'UTC' AS recv_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id, begin_time ORDER BY recv_time DESC,
    line_id ASC NULLS FIRST, bus_id ASC NULLS FIRST, station_from ASC NULLS FIRST,
    station_to ASC NULLS FIRST, end_time ASC NULLS FIRST) AS r
  FROM bus_trips WHERE card_id IS NOT NULL
) WHERE r = 1"""

CARD_TRIP_COGROUP_SQL = """
WITH l AS (SELECT card_id, list_sort(list(line_id)) AS lines FROM bus_trips WHERE card_id IS NOT NULL GROUP BY card_id),
r AS (SELECT card_id, list_sort(list(station_to)) AS stations FROM bus_trips
      WHERE card_id IS NOT NULL AND station_to IS NOT NULL GROUP BY card_id)
SELECT coalesce(l.card_id, r.card_id) AS card_id, coalesce(l.lines, []::INT[]) AS lines,
  coalesce(r.stations, []::INT[]) AS stations
FROM l FULL OUTER JOIN r ON l.card_id = r.card_id"""

_TIME = """CASE WHEN regexp_full_match({0}, '[0-9]{{14}}') THEN try_strptime({0}, '%Y%m%d%H%M%S')
  WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"""

BUS_PEAK_RIDERS_SQL = f"""
WITH r AS (
  SELECT bus_id, {_TIME.format("begin_time")} AS b, {_TIME.format("end_time")} AS e FROM (SELECT DISTINCT * FROM bus_trips)
), ok AS (SELECT * FROM r WHERE e > b), t AS (SELECT bus_id, b, count(*) AS n FROM ok GROUP BY ALL
), loads AS (
  SELECT t.bus_id, t.b, any_value(t.n) AS n, count(*) AS riders
  FROM t JOIN ok ON t.bus_id IS NOT DISTINCT FROM ok.bus_id AND ok.b <= t.b AND t.b < ok.e GROUP BY t.bus_id, t.b)
SELECT bus_id, CAST(b AS DATE) AS day, sum(n)::BIGINT AS boardings, max(riders) AS peak_riders,
  first(b ORDER BY riders DESC, b) AS peak_at
FROM loads GROUP BY ALL"""

BUS_JOURNEYS_SQL = f"""
WITH r AS (
  SELECT *, {_TIME.format("begin_time")} AS b, {_TIME.format("end_time")} AS e
  FROM (SELECT DISTINCT * EXCLUDE (recv_time) FROM bus_trips WHERE card_id IS NOT NULL)
), t AS (SELECT card_id, station_from, station_to, b, greatest(b, e) AS e FROM r WHERE b IS NOT NULL
), n AS (
  SELECT *, coalesce(b > max(e) OVER (PARTITION BY card_id ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE, true) AS new FROM t
), j AS (SELECT *, sum(new::INT) OVER (PARTITION BY card_id ORDER BY b, e, new DESC ROWS UNBOUNDED PRECEDING) AS no FROM n
), w AS (SELECT *, min(b) OVER (PARTITION BY card_id, no) AS s, max(e) OVER (PARTITION BY card_id, no) AS f FROM j)
SELECT card_id, s AS start_ts, f AS end_ts, min(station_from) FILTER (b = s) AS origin, min(station_to) FILTER (e = f) AS destination, count(*) AS trips
FROM w GROUP BY card_id, no, s, f"""
