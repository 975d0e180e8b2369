"""HLC stamping, event IDs and global positions."""

# Every name, account, file and value built inside these tests is made up for the tests.

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from ledgerline.functions import event_ids as E
from ledgerline.operators import hlc as H
from ledgerline.operators.sequence import with_position
from ledgerline.plans import events


def _loop(rows):
    """The sequential rule, one event at a time."""
    out, last = {}, {}
    for pub, seq, clock in sorted(rows):
        if pub not in last:
            h, c = clock, 0
        else:
            ph, pc = last[pub]
            if clock > ph:
                h, c = clock, 0
            else:
                h, c = ph, pc + 1
                if c == 65536:
                    h, c = h + 1, 0
        last[pub] = (h, c)
        out[(pub, seq)] = (h, c)
    return out


def _stamp(spark, rows, span):
    df = spark.createDataFrame(
        [(p, s, c, f"EV-{p}-{s}", None) for p, s, c in rows],
        "publisher_id int, seq long, clock_ms long, event_key string, arrived_at timestamp",
    )
    d = H.distinct_events(df, span=span)
    return {(r.publisher_id, r.seq): (r.hlc_ms, r.counter) for r in H.assign_hlc(d).collect()}


def test_hlc_equals_the_sequential_loop_across_chunks(spark):
    rng = random.Random(7)
    rows, clock = [], {0: 1000, 1: 5000, 2: 9000}
    for seq in range(1, 3000):
        pub = 0 if rng.random() < 0.6 else rng.choice([1, 2])  # publisher 0 is hot
        step = rng.choice([0, 0, 1, 2, -3, 5])
        clock[pub] = max(0, clock[pub] + step)
        rows.append((pub, seq * 3, clock[pub]))
    assert _stamp(spark, rows, span=64) == _loop(rows)


def test_counter_overflow_carries_into_the_millisecond(spark):
    rows = [(1, s, 100) for s in range(70000)]
    got = _stamp(spark, rows, span=4096)
    assert got == _loop(rows)
    assert got[(1, 65536)] == (101, 0)


def test_clock_skew_sample(spark):
    rows = [(1, i, c) for i, c in enumerate([100, 105, 103, 105, 106])]
    assert [v for _, v in sorted(_stamp(spark, rows, 2).items())] == [(100, 0), (105, 0), (105, 1), (105, 2), (106, 0)]


def test_order_over_three_publishers(spark):
    t = 1_650_000_000_000
    # Made-up events: (publisher, seq, clock, expected counter, expected position).  Publisher 5's clock
    # steps back once, so its second event shares the first one's time.
    events = [(300, 1, t + 40, 0, 5), (5, 2, t + 10, 1, 3), (41, 1, t + 20, 0, 2), (5, 1, t + 20, 0, 1), (41, 2, t + 21, 0, 4)]
    df = spark.createDataFrame(
        [(p, s, c, f"K{p}-{s}", None) for p, s, c, _, _ in events],
        "publisher_id int, seq long, clock_ms long, event_key string, arrived_at timestamp",
    )
    stamped = with_position(H.stamp(df), ["event_id"])
    got = {(r.publisher_id, r.seq): (r.counter, r.position) for r in stamped.collect()}
    assert got == {(p, s): (n, at) for p, s, _, n, at in events}


def test_ids_decode_back_and_replays_keep_their_id(spark, sf01):
    ids = events.stamped_events(spark, sf01)
    parts = E.decode_event_id(F.col("event_id"))
    again = E.event_id_from_parts(parts["hlc_ms"], parts["counter"], parts["publisher_id"], parts["tie_breaker"])
    bad = ids.where((again != F.col("event_id")) | (parts["hlc_ms"] != F.col("hlc_ms")) | (F.col("hlc_ms") < F.col("clock_ms")))
    assert bad.count() == 0
    assert ids.count() == ids.select("event_id").distinct().count()


def test_position_is_dense_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = with_position(df, ["k"]).collect()
    assert sorted((r.k, r.position) for r in out) == [(k, k + 1) for k in range(5000)]


def test_day_bounds_cover_the_day():
    import datetime as dt

    lo, hi = E.day_bounds(dt.date(2024, 3, 1))
    assert lo == "018DF74F8400-0000-0000-000000000000" and hi.endswith("-FFFF-FFFF-FFFFFFFFFFFF")
    assert int(hi[:12], 16) - int(lo[:12], 16) == 86_399_999


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5)), min_size=1, max_size=120),
    st.sampled_from([1, 2, 3, 8, 64]),
)
def test_hlc_scan_equals_loop_for_any_clocks(spark, steps, span):
    clock, rows = {0: 10_000, 1: 10_000, 2: 50}, []
    for seq, (pub, step) in enumerate(steps):
        clock[pub] = max(0, clock[pub] + step)
        rows.append((pub, seq, clock[pub]))
    assert _stamp(spark, rows, span) == _loop(rows)
