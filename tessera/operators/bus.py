"""Bus card swipes: validation, time normalisation, statistics, ranking and trip chains.

Boarding times arrive as ``yyyyMMddHHmmss`` text; some are ``yyyy-MM-dd HH:mm:ss`` or cut short.
Bus ids stay zero-padded text so no numeric cast can fail on them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.times import parse_time_formats, parse_utc, utc_date

COMPACT_TIME = r"^[0-9]{14}\z"

# Column names of the relational trips table.
TRIPS_TABLE_COLUMNS = [
    ("cardID", "card_id", "STRING"),
    ("lineID", "line_id", "INT"),
    ("beginTime", "begin_time", "STRING"),
    ("endTime", "end_time", "STRING"),
    ("stationFrom", "station_from", "INT"),
    ("stationTo", "station_to", "INT"),
    ("busID", "bus_id", "STRING"),
]


@dataclass
class CheckedTrips:
    valid: DataFrame
    rejects: DataFrame


def check_trips(trips: DataFrame) -> CheckedTrips:
    """Valid trips (card present, begin time a real compact date-time) in the trips-table layout,
    exact repeats once; the rest with a reason."""
    reason = (
        F.when(F.col("card_id").isNull(), F.lit("card_id is null"))
        .when(F.col("begin_time").isNull(), F.lit("begin_time is null"))
        .when(parse_utc(F.col("begin_time"), "compact").isNull(), F.lit("begin_time is not yyyyMMddHHmmss"))
    )
    tagged = trips.withColumn("reason", reason)
    valid = (
        tagged.where(F.col("reason").isNull())
        .distinct()
        .select(*[F.col(src).alias(dst) for dst, src, _ in TRIPS_TABLE_COLUMNS])
    )
    rejects = tagged.where(F.col("reason").isNotNull())
    return CheckedTrips(valid, rejects)


def card_trips(trips: DataFrame, card: str) -> DataFrame:
    """Every trip of one card, compared exactly; a plain equality the scan can push down."""
    return trips.where(F.col("card_id") == F.lit(card))


def busy_bus_latest(trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Latest begin and end time over the trips of buses with more than ``min_trips`` trips.

    One aggregate per bus gives its count and latest times; the global one over the busy buses
    always returns exactly one row.  Trips without a bus belong to none.
    """
    buses = trips.where(F.col("bus_id").isNotNull()).groupBy("bus_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max("begin_time").alias("_begin"), F.max("end_time").alias("_end")
    )
    return buses.where(F.col("_n") > min_trips).agg(F.max("_begin").alias("maxbegin"), F.max("_end").alias("maxend"))


def trip_times(trips: DataFrame) -> DataFrame:
    """Boarding and alighting times as UTC timestamps, ride minutes, boarding day and hour."""
    begin = parse_time_formats(F.col("begin_time"))
    end = parse_time_formats(F.col("end_time"))
    with_ts = trips.select("card_id", "bus_id", "begin_time", begin.alias("begin_ts"), end.alias("end_ts"))
    begin_ms = F.unix_millis(F.col("begin_ts"))
    ride_ms = F.unix_millis(F.col("end_ts")) - begin_ms
    return with_ts.select(
        "card_id",
        "bus_id",
        "begin_time",
        "begin_ts",
        "end_ts",
        F.when(ride_ms >= 0, F.floor(ride_ms / 60000)).otherwise(F.ceil(ride_ms / 60000)).cast("bigint").alias("ride_minutes"),
        F.date_from_unix_date(F.floor(begin_ms / 86_400_000).cast("int")).alias("begin_day"),
        F.pmod(F.floor(begin_ms / 3_600_000), F.lit(24)).cast("int").alias("begin_hour"),
    )


def peak_riders(trips: DataFrame) -> DataFrame:
    """The most riders on board each bus at a boarding time of each UTC day, and when that was first.

    Each different trip is one rider, on board from the boarding time until just before the alighting
    time, also past midnight.  Riders are netted per bus and second before the running sum.
    """
    begin, end = parse_time_formats(F.col("begin_time")), parse_time_formats(F.col("end_time"))
    rides = trips.distinct().select("bus_id", begin.alias("begin"), end.alias("end")).where("end > begin")
    on = F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("boards"))
    off = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("boards"))
    moments = rides.select("bus_id", F.inline(F.array(on, off))).groupBy("bus_id", "at").agg(
        F.sum("change").alias("change"), F.sum("boards").alias("boards")
    )
    so_far = Window.partitionBy("bus_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    loads = moments.withColumn("load", F.sum("change").over(so_far)).where("boards > 0")
    return loads.groupBy("bus_id", utc_date(F.col("at")).alias("day")).agg(
        F.sum("boards").alias("boardings"), F.max("load").alias("peak_riders"),
        F.max_by("at", F.struct(F.col("load"), -F.unix_micros("at"))).alias("peak_at"),
    )


def _chained(rides: DataFrame, wait: Column, *keys: str) -> DataFrame:
    """Rides of equal ``keys`` as one where each begins at most ``wait`` after all earlier ones ended."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("start") > reached + wait).cast("int"), F.lit(1))
    numbered = rides.withColumn("_new", starts).withColumn("_no", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips")
    ).drop("_no")


def journeys(trips: DataFrame, max_wait_minutes: int = 30) -> DataFrame:
    """Each card's trips joined into journeys: a trip that begins soon enough after the earlier ones ended continues them.

    A trip without a later end ends when it begins; where several trips begin or end a journey, the
    smallest station counts.  Trips are chained within each day first, and the much fewer results across
    days, so that a card with very many trips is not sorted in one task.
    """
    begin, end = parse_time_formats(F.col("begin_time")), parse_time_formats(F.col("end_time"))
    once = trips.where(F.col("card_id").isNotNull()).drop("recv_time").distinct()
    timed = once.withColumn("start", begin).where(F.col("start").isNotNull()).withColumn("end", F.greatest("start", end))
    first = F.struct("start", F.col("station_from").isNull().alias("unknown"), F.col("station_from").alias("station"))
    last = F.struct("end", F.col("station_to").isNotNull().alias("known"), (-F.col("station_to").cast("bigint")).alias("station"))
    rides = timed.select("card_id", utc_date(F.col("start")).alias("day"), "start", "end", first.alias("first"), last.alias("last"), F.lit(1).alias("trips"))
    wait = F.make_dt_interval(mins=F.lit(max_wait_minutes))
    return _chained(_chained(rides, wait, "card_id", "day"), wait, "card_id").select(
        "card_id", F.col("start").alias("start_ts"), F.col("end").alias("end_ts"), F.col("first.station").alias("origin"),
        (-F.col("last.station")).cast("int").alias("destination"), "trips",
    )


def compact_trips(trips: DataFrame) -> DataFrame:
    """Distinct trips whose begin time has exactly 14 digits."""
    return trips.where(F.col("begin_time").rlike(COMPACT_TIME)).distinct()


def line_hour_stats(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Trips, cards, buses, average stops travelled and station range per line and boarding hour,
    for groups with at least ``min_trips`` trips."""
    t = compact_trips(trips)
    stops = F.abs(F.col("station_to") - F.col("station_from"))
    return (
        t.groupBy("line_id", F.substring("begin_time", 9, 2).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_distinct("card_id").alias("cards"),
            F.count_distinct("bus_id").alias("buses"),
            F.avg(stops).alias("avg_stops"),
            F.min("station_from").alias("min_from"),
            F.max("station_from").alias("max_from"),
        )
        .where(F.col("trips") >= min_trips)
    )


TRIP_ORDER = ["begin_time", "line_id", "bus_id", "station_from", "station_to", "end_time", "recv_time"]


def trip_chain(trips: DataFrame) -> DataFrame:
    """Each card's trips in time order with the neighbouring trips' line and stations.

    A very busy card must not put its whole history in one task, so trips are numbered and linked
    within (card, boarding day) first.  A small summary per (card, day) (its trip count and its
    first and last trip) then gives each day its position offset and the neighbours across day
    edges; that summary has one row per card-day, far fewer than trips.
    """
    t = compact_trips(trips.where(F.col("card_id").isNotNull())).withColumn("_day", F.substring("begin_time", 1, 8))
    order = F.struct(*[F.col(c) for c in TRIP_ORDER])
    w = Window.partitionBy("card_id", "_day").orderBy(*TRIP_ORDER)
    local = t.select(
        "card_id", "_day", "begin_time", "line_id", "bus_id", "station_from",
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("card_id", "_day")).alias("_n"),
        F.lag("line_id").over(w).alias("_prev_line"),
        F.lag("station_to").over(w).alias("_prev_to"),
        F.lead("line_id").over(w).alias("_next_line"),
        F.lead("station_from").over(w).alias("_next_from"),
    )
    days = t.groupBy("card_id", "_day").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min_by(F.struct("line_id", "station_from"), order).alias("_first"),
        F.max_by(F.struct("line_id", "station_to"), order).alias("_last"),
    )
    wd = Window.partitionBy("card_id").orderBy("_day")
    edges = days.select(
        "card_id", "_day",
        F.coalesce(F.sum("_cnt").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(wd).alias("_day_before"),
        F.lead("_first").over(wd).alias("_day_after"),
    )
    joined = local.join(edges, ["card_id", "_day"])
    first_of_day = F.col("_i") == 1
    last_of_day = F.col("_i") == F.col("_n")
    chained = joined.select(
        "card_id", "begin_time", "line_id", "bus_id", "station_from",
        (F.col("_offset") + F.col("_i")).cast("int").alias("pos"),
        F.when(first_of_day, F.col("_day_before.line_id")).otherwise(F.col("_prev_line")).alias("prev_line"),
        F.when(first_of_day, F.col("_day_before.station_to")).otherwise(F.col("_prev_to")).alias("prev_to"),
        F.when(last_of_day, F.col("_day_after.line_id")).otherwise(F.col("_next_line")).alias("next_line"),
        F.when(last_of_day, F.col("_day_after.station_from")).otherwise(F.col("_next_from")).alias("next_from"),
    )
    return chained.withColumn("transfer", F.coalesce(F.col("prev_to") == F.col("station_from"), F.lit(False)))


def line_ranking(trips: DataFrame) -> DataFrame:
    """Lines ranked by trips within each day with every ranking function."""
    t = compact_trips(trips)
    per_line = t.groupBy(F.substring("begin_time", 1, 8).alias("day"), "line_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("day").orderBy(F.col("trips").desc())
    wt = Window.partitionBy("day").orderBy(F.col("trips").desc(), F.col("line_id").asc())
    return per_line.select(
        "day",
        "line_id",
        "trips",
        F.rank().over(w).alias("rnk"),
        F.dense_rank().over(w).alias("dense_rnk"),
        F.percent_rank().over(w).alias("pct_rank"),
        F.cume_dist().over(w).alias("cume"),
        F.ntile(4).over(wt).alias("quartile"),
    )


def latest_per_card_time(trips: DataFrame) -> DataFrame:
    """One trip per card and boarding time: the one that arrived last, ties broken by the
    remaining columns ascending with nulls first."""
    t = trips.where(F.col("card_id").isNotNull())
    w = Window.partitionBy("card_id", "begin_time").orderBy(
        F.col("recv_time").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("line_id", "bus_id", "station_from", "station_to", "end_time")],
    )
    return t.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def card_cogroup(trips: DataFrame) -> DataFrame:
    """For each card, its boarding lines and alighting stations side by side, sorted with repeats;
    a missing side is an empty list.  Both lists come from one aggregate, which skips nulls."""
    return trips.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.sort_array(F.collect_list("line_id")).alias("lines"),
        F.sort_array(F.collect_list("station_to")).alias("stations"),
    )
