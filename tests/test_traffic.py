"""Traffic reports, typed lines and riders on board, on small hand-made inputs."""

import datetime as dt

from pyspark.sql import types as T

from tessera.operators import bus, http
from tessera.plans.http import subscriber_traffic
from tessera.schemas import BUS_TRIP_SCHEMA, HTTP_FIELDS, TOPIC_MESSAGE_SCHEMA

DAY_MS = 86_400_000
START = 20_000 * DAY_MS


def message(offset, begin, arrived=None, partition=0, **fields):
    """A made-up message with one record; ``begin`` and ``arrived`` count milliseconds from a fixed day."""
    values = {name: "" for name in HTTP_FIELDS} | {"BeginTime": START + begin, "EndTime": START + begin, "ResponseTime": 0} | fields
    at = dt.datetime.fromtimestamp((START + (begin if arrived is None else arrived)) / 1000, dt.timezone.utc)
    return None, "\t".join(str(v) for v in values.values()), "t", partition, offset, at


def feed(spark, rows):
    return spark.createDataFrame(rows, TOPIC_MESSAGE_SCHEMA)


def test_riders_leave_before_others_board(spark):
    def trip(bus_id, begin, end, card):
        return card, 1, f"202506{begin}00", f"202506{end}00", 1, 2, bus_id, None

    rows = [trip("01", "010800", "010900", "a"), trip("01", "010800", "010900", "a"), trip("01", "010830", "020100", None),
            trip("01", "010900", "010910", "b"), trip("01", "020030", "020040", "c"), trip("02", "010900", "010900", "d")]
    got = [tuple(r) for r in bus.peak_riders(spark.createDataFrame(rows, BUS_TRIP_SCHEMA)).orderBy("day").collect()]
    assert [(g[0], g[1].day, g[2], g[3], g[4].astimezone(dt.timezone.utc).strftime("%d%H%M")) for g in got] == [
        ("01", 1, 3, 2, "010830"), ("01", 2, 1, 2, "020030")
    ]


def test_absurd_values_stop_no_job_and_never_wrap(spark):
    big = str(2**62 + 5)
    rows = [message(i, i, MSISDN="x", UpPayLoad=big, DownPayLoad="0", Domain="a") for i in range(3)]
    rows += [message(5, 5, MSISDN="y", UpPayLoad=str(2**62), DownPayLoad="1", Domain="b"),
             message(6, 6, MSISDN="y", UpPayLoad=str(-(2**62)), DownPayLoad="2", Domain="b")]
    records = http.http_records(feed(spark, rows))
    usage = {r.msisdn: (r.requests, r.up_bytes, r.down_bytes) for r in http.subscriber_daily_usage(records).collect()}
    assert usage == {"x": (3, None, 0), "y": (2, 0, 3)}
    totals = {r.msisdn: (r.requests, r.total_bytes, r.max_bytes) for r in subscriber_traffic(records).collect()}
    assert totals == {"x": (3, None, 2**62 + 5), "y": (2, 3, 2**62 + 1)}
    ends = [message(i, 0, MSISDN="z", BeginTime=t) for i, t in enumerate([-(2**63), 2**63 - 1, 2**63 - 2])]
    sessions = http.sessions(http.http_records(feed(spark, ends))).collect()
    assert sorted((r.durationMs, r.numEvents) for r in sessions) == [(0, 1), (1, 2)]
