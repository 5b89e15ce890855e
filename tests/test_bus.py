"""Trip validation, idempotent loading and time normalisation."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.operators import bus
from tessera.plans import bus as plans
from tessera.schemas import BUS_TRIP_SCHEMA
from tessera.sources import tables

T0 = dt.datetime(2025, 6, 1, 8, 0)


def trips(spark, rows):
    # Made-up card swipes for the test.
    return spark.createDataFrame([(*r, T0) for r in rows], BUS_TRIP_SCHEMA)


ROWS = [
    ("a" * 32, 1, "20250601073000", "20250601080000", 1, 5, "00000101"),
    ("a" * 32, 1, "20250601073000", "20250601080000", 1, 5, "00000101"),
    ("b" * 32, 2, "20250602090000", None, 3, None, "00000202"),
    (None, 3, "20250601073000", None, 1, 2, "00000303"),
    ("c" * 32, 4, "202506010730", None, 1, 2, "00000404"),
    ("d" * 32, 5, "20250230120000", None, 1, 2, "00000505"),
    ("e" * 32, 6, "2025-06-01 07:30:00", "2025-06-01 07:45:59", 1, 2, "00000606"),
]


def test_check_trips_keeps_valid_once_and_explains_rejects(spark):
    checked = bus.check_trips(trips(spark, ROWS))
    assert sorted(r.cardID[0] for r in checked.valid.collect()) == ["a", "b"]
    assert sorted(r.reason for r in checked.rejects.collect()) == [
        "begin_time is not yyyyMMddHHmmss", "begin_time is not yyyyMMddHHmmss", "begin_time is not yyyyMMddHHmmss",
        "card_id is null",
    ]
    assert {r.busID for r in checked.valid.collect()} == {"00000101", "00000202"}


def test_load_appends_only_new_rows(spark, scratch):
    table = "trips_once_" + scratch.rsplit("-", 1)[-1].replace("-", "_")
    first = plans.load_trips(spark, trips(spark, ROWS), table, f"{scratch}/t", f"{scratch}/r1")
    again = plans.load_trips(spark, trips(spark, ROWS), table, f"{scratch}/t", f"{scratch}/r2")
    more = ROWS[:1] + [("f" * 32, 7, "20250603100000", None, 2, 3, "00000707")]
    third = plans.load_trips(spark, trips(spark, more), table, f"{scratch}/t", f"{scratch}/r3")
    assert (first.rows_written, again.rows_written, third.rows_written) == (2, 0, 1)
    assert spark.table(table).count() == 3
    assert dict(spark.table(table).dtypes)["lineID"] == "int"


def test_trip_times(spark):
    got = {r.card_id[0]: r for r in bus.trip_times(trips(spark, ROWS)).where(F.col("card_id").isNotNull()).collect()}
    assert got["a"].ride_minutes == 30 and got["a"].begin_day == dt.date(2025, 6, 1) and got["a"].begin_hour == 7
    assert got["e"].ride_minutes == 15 and got["e"].begin_ts == dt.datetime(2025, 6, 1, 7, 30)
    assert got["c"].begin_ts is None and got["d"].begin_ts is None and got["b"].ride_minutes is None


def test_reattached_table_sees_earlier_rows(spark, scratch):
    table = "trips_again_" + scratch.rsplit("-", 1)[-1].replace("-", "_")
    plans.load_trips(spark, trips(spark, ROWS), table, f"{scratch}/t", f"{scratch}/r1")
    spark.sql(f"DROP TABLE {table}")
    assert os.path.isdir(f"{scratch}/t")
    again = plans.load_trips(spark, trips(spark, ROWS), table, f"{scratch}/t", f"{scratch}/r2")
    assert again.rows_written == 0
    assert spark.table(table).count() == 2


def test_a_load_reads_only_the_days_it_touches(spark, scratch):
    table = "trips_days_" + scratch.rsplit("-", 1)[-1]
    plans.load_trips(spark, trips(spark, ROWS), table, f"{scratch}/t", f"{scratch}/r1")
    later = trips(spark, [("f" * 32, 7, "20250603100000", None, 2, 3, "00000707")])
    batch = plans.dated_trips(bus.check_trips(later).valid)
    plan = tables.stored_partitions(batch, table, "day")._jdf.queryExecution().executedPlan().toString()
    assert "20250603" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_changing_buses_stays_one_journey(spark):
    # Made-up card swipes for the test: the second ends after the third, the last one has no end.
    card = "a" * 32
    rows = [(card, 1, "20250601230000", "20250601235000", 1, 5, "1"), (card, 2, "20250601235500", "20250602013000", 6, 7, "2"),
            (card, 3, "20250602001000", "20250602002000", 8, 9, "3"), (card, 4, "20250602020000", "20250602020000", 3, None, "4"),
            (card, 5, "20250602023001", None, 2, 4, "5"), (None, 6, "20250602023001", None, 2, 4, "5"), (card, 7, "x", None, 2, 4, "5")]
    got = sorted(tuple(r)[1:] for r in bus.journeys(trips(spark, rows + rows[:2])).collect())
    at = lambda *t: dt.datetime(2025, 6, *t)
    assert got == [(at(1, 23), at(2, 2), 1, None, 4), (at(2, 2, 30, 1), at(2, 2, 30, 1), 2, 4, 1)]
