"""A topic log read as a live topic, with restarts, and the sessions reported from it."""

import datetime as dt
import random

import pandas as pd
import pytest

from tessera.plans.streams import decode_topic, report_sessions
from tessera.schemas import HTTP_FIELDS, TOPIC_MESSAGE_SCHEMA
from tessera.sources import topic_log
from tessera.streaming import sessions

START = dt.datetime(2025, 6, 1, 8, 0, 0)


def messages(spark, rows):
    """Rows of (topic, partition, offset, value, seconds after the start)."""
    made = [("k", value, topic, part, offset, START + dt.timedelta(seconds=at)) for topic, part, offset, value, at in rows]
    return spark.createDataFrame(made, TOPIC_MESSAGE_SCHEMA)


def record(subscriber):
    # Made-up traffic record for the test.
    values = dict.fromkeys(HTTP_FIELDS, "") | {"BeginTime": "1", "EndTime": "1", "ResponseTime": "0", "MSISDN": subscriber}
    return "\t".join(values.values())


def test_restarts_go_on_from_the_saved_positions(spark, scratch, monkeypatch):
    monkeypatch.setattr(topic_log, "FILE_OFFSETS", 4)
    monkeypatch.setattr(topic_log, "TASK_OFFSETS", 3)
    log = f"{scratch}/log"

    def run(name="a", **options):
        out = decode_topic(spark, log, f"{scratch}/out-{name}", f"{scratch}/ck-{name}", **options)
        return sorted((r.topic, r.partition, r.offset, r.value) for r in out.collect())

    first = [("a/b", 0, i, f"v{i}", i) for i in range(3, 12)] + [("a/b", 1, 0, None, 0), ("other", 0, 7, "", 0)]
    topic_log.append_to_log(messages(spark, first + first[:4]), log)
    want = sorted(r[:4] for r in first)
    key = lambda rows: sorted(rows, key=str)
    assert key(run()) == key(want)
    assert key(run()) == key(want)
    # A partition that is new, one that goes on after a gap, and a copy that lands late.
    more = [("a/b", 0, 20, "late", 30), ("a/b", 2, 5, "new", 31)]
    topic_log.append_to_log(messages(spark, more + first[:1]), log)
    both = want + [r[:4] for r in more]
    assert key(run(start={("a/b", 0): 0})) == key(both)
    assert key(run()) == key(both)
    begun = run("b", subscribe="a/b", start={("a/b", 0): 11, ("a/b", 1): 1})
    assert begun == [("a/b", 0, 11, "v11"), ("a/b", 0, 20, "late"), ("a/b", 2, 5, "new")]
    assert run("c", subscribe_pattern="oth.*") == [("other", 0, 7, "")]


def plain_reports(events):
    """Reports by the rules: per ten-second interval of a session, and ten seconds after its last event."""
    out = []
    for who in {w for w, _ in events}:
        times = sorted(t for w, t in events if w == who)
        cuts = [0] + [i for i in range(1, len(times)) if times[i] - times[i - 1] >= 10] + [len(times)]
        for a, b in zip(cuts, cuts[1:]):
            session = times[a:b]
            for end in sorted({t // 10 * 10 + 10 for t in session}):
                seen = [t for t in session if t < end]
                out.append((who, session[0], end, int((seen[-1] - session[0]) * 1000), len(seen), False))
            out.append((who, session[0], session[-1] + 10, int((session[-1] - session[0]) * 1000), len(session), True))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_session_reports_over_two_restarts(spark, scratch, seed):
    rng = random.Random(seed)
    at = sorted(rng.choice([rng.randrange(120), rng.randrange(480) / 4]) for _ in range(60)) + [119.75, 119.75]
    events = [(rng.choice("xyz"), t) for t in at] + [("x", 129.5), ("y", 129.75)]
    rows = [("t", i % 2, i // 2, record(who), t) for i, (who, t) in enumerate(events)]
    rows += [("t", 5, 0, "broken", 3), ("t", 5, 1, record(""), 4)]
    # The second stop lies between two messages of one instant.
    for low, high in ((0, 30), (30, 61), (61, len(rows))):
        topic_log.append_to_log(messages(spark, rows[low:high] + rows[low : low + 3]), f"{scratch}/log")
        out = report_sessions(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck")
    seconds = lambda t: (t - START).total_seconds()
    got = sorted((r.id, seconds(r.session_start), seconds(r.reported_at), r.durationMs, r.numEvents, r.expired) for r in out.collect())
    assert got == plain_reports(events)


def test_events_of_one_interval_are_combined_over_batches():
    ten = sessions.GAP_US
    parts = [(ten, ten + 5, 2), (-1, -1, 1), (3 * ten, 3 * ten, 1), (ten + 2, 2 * ten - 1, 4), (ten, ten, 1), (0, 0, 1)]
    frames = [pd.DataFrame(p, columns=["first", "last", "events"]) for p in (parts[:4], parts[4:])]
    whole = [(-1, -1, 1), (0, 0, 1), (ten, 2 * ten - 1, 7), (3 * ten, 3 * ten, 1)]
    assert list(sessions._by_interval(iter(frames))) == whole


def test_messages_without_value_time_or_subscriber_are_in_no_session(spark, scratch):
    rows = [("k", record("x"), "t", 0, 0, START), (None, record("x"), "t", 0, 1, START), ("k", None, "t", 0, 2, START)]
    rows += [("k", record("x"), "t", 0, 3, None), ("k", record("y"), "t", 0, 4, None), ("k", record(""), "t", 0, 5, START)]
    topic_log.append_to_log(spark.createDataFrame(rows + rows[:2], TOPIC_MESSAGE_SCHEMA), f"{scratch}/log")
    out = report_sessions(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck")
    assert sorted((r.id, r.numEvents, r.expired) for r in out.collect()) == [("x", 2, False), ("x", 2, True)]
