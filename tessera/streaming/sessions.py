"""Sessions reported while they are open, and once more when they end.

Events are counted by arrival time, in order of arrival.  Two events of a subscriber within one
ten-second interval always belong to the same session, so the tasks that read the messages first
combine them to one row per subscriber and interval.  Spark's keyed state then holds one open session
per subscriber, with a timer for its next report.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.operators.http import is_valid_record, parsed_fields
from tessera.schemas import HTTP_FIELDS

#: Length of a reporting interval, and the silence that ends a session, in microseconds.
GAP_US = 10_000_000
#: Messages of one instant may be spread over two batches.
ORDER_SLACK = "1 second"

UPDATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("durationMs", T.LongType()),
    T.StructField("numEvents", T.IntegerType()),
    T.StructField("expired", T.BooleanType()),
])
#: Python functions count times in microseconds.
_REPORT = "id string, session_start long, reported_at long, durationMs long, numEvents int, expired boolean"
_STATE = "first long, last long, events long, reported boolean"


def _interval_end(us: int) -> int:
    return (us // GAP_US + 1) * GAP_US


class _Session:
    """The open session of one subscriber and the reports that it has given."""

    def __init__(self, subscriber: str, held: tuple | None):
        self.subscriber, self.held, self.rows = subscriber, held, []

    def _report(self, at: int, expired: bool) -> None:
        first, last, events, _ = self.held
        self.rows.append((self.subscriber, first, at, (last - first) // 1000, events, expired))

    def pass_time(self, now: int) -> None:
        """Give the reports that are due when no event before ``now`` can follow."""
        if self.held and not self.held[3] and now >= _interval_end(self.held[1]):
            self._report(_interval_end(self.held[1]), False)
            self.held = (*self.held[:3], True)
        if self.held and now >= self.held[1] + GAP_US:
            self._report(self.held[1] + GAP_US, True)
            self.held = None

    def add(self, first: int, last: int, events: int) -> None:
        """Count the events of one interval."""
        if self.held and _interval_end(first) == _interval_end(self.held[1]):
            self.held = (min(first, self.held[0]), max(last, self.held[1]), events + self.held[2], False)
            return
        self.pass_time(first)
        if self.held:
            # The interval of the last event is over, though the session goes on.
            self.held = (self.held[0], last, events + self.held[2], False)
        else:
            self.held = (first, last, events, False)

    def next_report(self) -> int:
        return self.held[1] + GAP_US if self.held[3] else _interval_end(self.held[1])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=UPDATE_SCHEMA.names)


def _by_interval(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, int]]:
    """First time, last time and number of the events of each interval, in order of time.

    Most subscribers have few rows, and grouping so few in pandas would take longer than all the rest.
    """
    parts = zip(*([batch[c].to_numpy() for c in ("first", "last", "events")] for batch in batches))
    first, last, events = (np.concatenate(p) for p in parts)
    order = np.argsort(first)
    first, last, events = first[order], last[order], events[order]
    _, starts = np.unique(first // GAP_US, return_index=True)
    whole = first[starts], np.maximum.reduceat(last, starts), np.add.reduceat(events, starts)
    return zip(*(w.tolist() for w in whole))


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    session = _Session(key[0], tuple(state.get) if state.exists else None)
    if not state.hasTimedOut:
        for first, last, events in _by_interval(batches):
            session.add(first, last, events)
    now = state.getCurrentWatermarkMs()
    session.pass_time(now * 1000)
    if session.held:
        state.update(session.held)
        state.setTimeoutTimestamp(max(-(-session.next_report() // 1000), now + 1))
    elif state.exists:
        state.remove()
    if session.rows:
        yield _frame(session.rows)


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Events as one row per subscriber and interval of a batch."""
    for events in batches:
        groups = events.groupby(["id", events["us"] // GAP_US], sort=False)
        yield groups.agg(first=("us", "min"), last=("us", "max"), events=("us", "size")).droplevel(1).reset_index()


def _with_times(reports: DataFrame) -> DataFrame:
    times = [F.timestamp_micros(c).alias(c) for c in ("session_start", "reported_at")]
    return reports.select("id", *times, "durationMs", "numEvents", "expired")


def session_updates(messages: DataFrame) -> DataFrame:
    """The reports on each subscriber's sessions as a stream, from valid HTTP messages.

    Per session and epoch-aligned interval of ten seconds with any of its events there is one report at the
    interval's end, and one more, ``expired``, ten seconds after the last event.  Each message must arrive
    once, as from a topic, and later batches must not hold earlier messages.  Reports still due when the
    input ends: :func:`last_updates`.
    """
    subscriber = next(c for name, c in zip(HTTP_FIELDS, parsed_fields(F.col("value"))) if name == "MSISDN")
    events = messages.where(is_valid_record(F.col("value"))).select(subscriber.alias("id"), F.unix_micros("timestamp").alias("us"))
    parts = events.where(F.col("id") != "").mapInPandas(_combined, "id string, first long, last long, events long")
    parts = parts.withColumn("at", F.timestamp_micros("last")).withWatermark("at", ORDER_SLACK)
    return _with_times(
        parts.groupBy("id").applyInPandasWithState(_update, _REPORT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )


def last_updates(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The reports still due on sessions that were open when the stream stopped, as if time went on
    without events.  They are read from the saved state, which stays as it is for a restart."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    own = operators.where(F.col("operatorName").contains("WithState")).first()
    held = spark.read.format("statestore").option("operatorId", own["operatorId"]).load(checkpoint)

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for open_ in batches:
            rows = []
            for subscriber, first, last, events, reported in open_.itertuples(index=False, name=None):
                session = _Session(subscriber, (first, last, events, reported))
                session.pass_time(last + 2 * GAP_US)
                rows += session.rows
            yield _frame(rows)

    return _with_times(held.select("key.id", "value.groupState.*").mapInPandas(close, _REPORT))
