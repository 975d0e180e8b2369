"""Merging arrivals into the event store: replays add nothing, retried batches count once."""

# Every event below is made up for the tests.

from __future__ import annotations

import datetime as dt

from ledgerline.streaming.attempts import committed_attempts
from ledgerline.streaming.event_stream import EventStoreMerger

SCHEMA = "event_key string, publisher_id int, seq long, clock_ms long, arrived_at timestamp"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _batch(spark, rows):
    return spark.createDataFrame(
        [(f"EV-{p}-{s}", p, s, c, T0 + dt.timedelta(seconds=a)) for p, s, c, a in rows], SCHEMA
    )


def test_replays_add_nothing_and_retries_count_once(spark, tmp_path):
    merger = EventStoreMerger(str(tmp_path / "merged"))
    first = [(1, 1, 1000, 0), (1, 2, 1000, 1), (2, 1, 999, 2), (1, 2, 1000, 3)]  # last row: a duplicate
    merger(_batch(spark, first), 0)
    before = {r.event_key: r.event_id for r in merger.read_store(spark).collect()}
    assert len(before) == 3

    # A replay of every stored event, plus two new events that arrive later.
    second = [(p, s, c, a + 100) for p, s, c, a in first] + [(1, 3, 1000, 200), (2, 2, 998, 201)]
    merger(_batch(spark, second), 1)
    merger(_batch(spark, second), 1)  # the same batch again, as after a crash before its commit
    after = {r.event_key: r for r in merger.read_store(spark).collect()}
    assert len(after) == 5
    assert {k: after[k].event_id for k in before} == before
    by_id = sorted(after.values(), key=lambda r: r.event_id)
    assert [r.position for r in by_id] == [1, 2, 3, 4, 5]
    # New events continue each publisher's clock: counter 2 after two events at 1000 ms.
    assert (after["EV-1-3"].hlc_ms, after["EV-1-3"].counter) == (1000, 2)
    assert (after["EV-2-2"].hlc_ms, after["EV-2-2"].counter) == (999, 1)


def test_late_events_change_their_day_only(spark, tmp_path):
    merger, day = EventStoreMerger(str(tmp_path / "merged")), 86_400_000
    # The clock of publisher 1 goes back by a day, so its later events keep the first one's time.
    merger(_batch(spark, [(1, 1, 2 * day - 1, 0), (2, 1, 5 * day, 1)] + [(1, s, day, s) for s in range(2, 5)]), 0)
    files = {r.day: r.path for r in merger._index(spark, committed_attempts(spark, merger.root)).collect()}
    merger(_batch(spark, [(1, 3, day, 90), (3, 1, day + 5, 91), (3, 2, day + 4, 92)]), 1)
    now = {r.day: r.path for r in merger._index(spark, committed_attempts(spark, merger.root)[-1:]).collect()}
    assert len(files) == len(now) == 2 and [files[d] == now[d] for d in sorted(now)] == [False, True]
    rows = merger.read_store(spark).orderBy("position").collect()
    assert [r.event_id for r in rows] == sorted(r.event_id for r in rows) and len(rows) == 7
    merger(_batch(spark, [(1, 3, day, 95)]).limit(0), 2)
    assert merger.read_store(spark).count() == 7


def test_stream_stamping_equals_the_loop_across_chunks_and_carried_clocks(spark):
    import random

    from ledgerline.streaming.event_stream import stamp_from_state

    rng = random.Random(3)
    rows, clock = [], {1: 5000, 2: 100}
    for i in range(400):
        pub = 1 if rng.random() < 0.7 else 2  # publisher 1 sends most of the batch
        clock[pub] = max(0, clock[pub] + rng.choice([0, 0, 1, -2, 3]))
        rows.append((f"EV-{i}", pub, i, clock[pub], T0 + dt.timedelta(milliseconds=i)))
    events = spark.createDataFrame(rows, "event_key string, publisher_id int, seq long, clock_ms long, first_arrived_at timestamp")
    carried = {1: 5003 * 65536 + 7}  # publisher 1 continues from an earlier batch; 2 starts fresh
    clocks = spark.createDataFrame(list(carried.items()), "publisher_id int, last_h long")
    got = {r.event_key: (r.hlc_ms, r.counter) for r in stamp_from_state(events, clocks, span=8).collect()}
    last, want = dict(carried), {}
    for key, pub, _, c, _ in rows:
        h = max(c * 65536, last[pub] + 1) if pub in last else c * 65536
        last[pub] = h
        want[key] = (h >> 16, h & 0xFFFF)
    assert got == want
