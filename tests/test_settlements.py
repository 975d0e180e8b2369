"""Settlement matching, fail probabilities and cash reconciliation against plain definitions."""

# Every event and feed row below is made up for the tests.

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerline.operators import reconciliation, settlements
from ledgerline.plans import feeds, trades

EVENTS = (
    "event_key string, event_type string, clock_ms long, arrived_at timestamp, account string, alias_a string, side string,"
    " quantity double, currency string, payload string"
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Rows of (key, type, clock, account, alias)."""
    return spark.createDataFrame(
        [(k, t, c, T0, acc, alias, "B", 1.0, "EUR", '{"broker": "X"}') for k, t, c, acc, alias in rows], EVENTS
    )


def test_matching_equals_a_queue_per_group(spark):
    draw = random.Random(4)
    kinds = ["SETTLE_INSTR", " settle_instr", "SETTLE_CONF", "FAIL", "NEW"]
    rows = [
        (f"E{i:04}", draw.choice(kinds), draw.randrange(200), draw.choice(["A", "A", "A", "B", None]), draw.choice(["L", "L ", "M"]))
        for i in range(500)
    ]
    waiting, expected = defaultdict(deque), set()
    order = {"SETTLE_INSTR": 0, "FAIL": 1, "SETTLE_CONF": 1}
    for key, kind, clock, account, alias in sorted(rows, key=lambda r: (r[2], order.get(r[1].strip().upper(), 2), r[0])):
        kind, group = kind.strip().upper(), (account, alias.strip())
        if kind == "SETTLE_INSTR":
            waiting[group if account else key].append(key)
        elif kind != "NEW":
            found = waiting[group].popleft() if account and waiting[group] else None
            expected.add((found, key, "unexpected" if found is None else "failed" if kind == "FAIL" else "settled"))
    expected |= {(key, None, "open") for queue in waiting.values() for key in queue}
    copies = events(spark, rows + rows[:50])
    for span in (7, 1 << 16):
        found = settlements.match_settlements(copies, span=span)
        assert sorted(map(str, found.select("instruction", "outcome", "status").collect())) == sorted(
            str(r) for r in spark.createDataFrame(list(expected), "instruction string, outcome string, status string").collect()
        )


def test_probabilities_beat_a_constant_share(spark, data_root):
    scored = trades.settlement_fail_scores(spark, os.path.join(data_root, "sf0.1")).toPandas()
    known = spark.read.parquet(os.path.join(data_root, "sf0.1", "trade_events.parquet"))
    past = settlements.settlement_events(known, []).where((F.col("at") < trades.LEARN_BEFORE) & (F.col("kind") != "SETTLE_INSTR"))
    share = past.select(F.avg((F.col("kind") == "FAIL").cast("double"))).first()[0]
    loss = lambda p: -(scored.failed * p.map(math.log) + (1 - scored.failed) * (1 - p).map(math.log)).mean()
    assert scored.event_key.is_unique and scored.fail_probability.between(0, 1).all()
    assert loss(scored.fail_probability) <= 1.02 * loss(scored.fail_probability * 0 + share)


def test_an_account_that_always_fails_stands_out(spark):
    draw = random.Random(6)
    rows = []
    for i in range(3000):
        account = draw.choice(["BAD", None, *[f"A{n}" for n in range(8)]])
        rows.append((f"E{i}", "FAIL" if account == "BAD" else "SETTLE_CONF", i, account, f"L{draw.randrange(300)}"))
    at = dt.datetime.fromtimestamp(2.5, dt.timezone.utc)
    scored = settlements.fail_probabilities(events(spark, rows), at).toPandas()
    assert len(scored) == 500
    assert scored[scored.failed].fail_probability.min() > scored[~scored.failed].fail_probability.max()
    early = settlements.fail_probabilities(events(spark, rows[:5]), T0 - dt.timedelta(days=36500))
    assert {r.fail_probability for r in early.collect()} == {0.5}


def test_balances_are_exact(spark, sf01):
    tables = feeds.feed_tables(spark, sf01)
    clean = feeds.FD.clean_rows(feeds.run_feeds(tables).rows)
    names = {r.source: r.expected_columns for r in tables.sources.collect()}
    moved = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for source, *fields in {(r.source, *[f.strip(" \t\r\n\f\v") for f in r.fields]) for r in clean.collect()}:
        row = dict(zip(names[source], fields))
        if source == "cash":
            moved[row["account"], row["currency"], row["value_date"]][1] += Decimal(row["amount"])
        elif source.startswith("trades"):
            worth = Decimal(row["quantity"]) * Decimal(row["price"]) * (1 if row["side"] == "S" else -1)
            moved[row["account"], row["currency"], row["settle_date"] or row["trade_date"]][0] += worth
    expected, totals, cent = set(), defaultdict(lambda: [Decimal(0), Decimal(0)]), Decimal("0.01")
    for account, currency, day in sorted(moved):
        total = totals[account, currency]
        total[:] = [a + b for a, b in zip(total, moved[account, currency, day])]
        ours, theirs = (t.quantize(cent, ROUND_HALF_UP) for t in total)
        expected.add((account, currency, day, ours, theirs, theirs - ours, "matched" if ours == theirs else "break"))
    found = trades.cash_reconciliation(spark, sf01).withColumn("balance_date", F.col("balance_date").cast("string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_a_file_delivered_again_changes_no_balance(spark):
    sources = spark.createDataFrame(
        [("trades_us", ["account", "side", "quantity", "price", "currency", "trade_date", "settle_date"]), ("cash", ["account", "amount", "currency", "value_date"])],
        "source string, expected_columns array<string>",
    )
    rows = [
        ("trades_us", ["A", "S", "3", "0.335", "EUR", "2024-01-02", ""]), ("trades_us", [" A", "S", "3", "0.335 ", "EUR", "2024-01-02", ""]),
        ("trades_us", ["A", "B", "1", "1.005", "EUR", "2024-01-02", "2024-01-04"]), ("cash", ["A", "1.01", "EUR", "2024-01-03"]),
    ]
    clean = spark.createDataFrame(rows, "source string, fields array<string>")
    found = reconciliation.reconcile(reconciliation.cash_movements(clean, sources)).orderBy("balance_date")
    assert [tuple(map(str, r))[2:] for r in found.collect()] == [
        ("2024-01-02", "1.01", "0.00", "-1.01", "break"), ("2024-01-03", "1.01", "1.01", "0.00", "matched"),
        ("2024-01-04", "0.00", "1.01", "1.01", "break"),
    ]
