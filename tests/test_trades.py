"""Clean trade events and the lookups of their aliases."""

# Every event and instrument below is made up for the tests.

from __future__ import annotations

import datetime as dt
import re

from ledgerline.operators import refdata, trades
from ledgerline.plans import events, trades as jobs
from ledgerline.sources.keyed import load_keyed, write_keyed

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LINES = [("E1", "A1", "B1", "L1"), ("E1", "A1", "B2", "L2"), ("E2", "A1", None, "L3"), ("E2", "A2", "B3", "L3"), (None, "A3", "B4", "L4")]


def lines(spark):
    rows = [(*row, "X" + (row[0] or ""), None, None, "S", i) for i, row in enumerate(LINES)]
    return spark.createDataFrame(
        rows, "entity_id string, alias_a string, alias_b string, line_id string, isin string, cusip string, sedol string,"
        " sheet string, row_no long",
    )


def test_line_pointers_list_all_lines_of_an_alias(spark, tmp_path):
    pointers = refdata.line_pointers(lines(spark))
    found = {r.pointer_key: (r.record_keys, r.line_count) for r in pointers.collect()}
    assert found == {
        "alias_a:A1": (["ent:E1:tl:L1", "ent:E1:tl:L2", "ent:E2:tl:L3"], 3), "alias_a:A2": (["ent:E2:tl:L3"], 1),
        "alias_b:B1": (["ent:E1:tl:L1"], 1), "alias_b:B2": (["ent:E1:tl:L2"], 1), "alias_b:B3": (["ent:E2:tl:L3"], 1),
    }
    path = str(tmp_path / "pointers")
    write_keyed(pointers, "pointer_key", path, buckets=16)
    keys = spark.createDataFrame([("alias_b:B2",), ("alias_b:B2",), ("alias_b:none",), (None,)], "pointer_key string")
    loaded = load_keyed(spark, path, keys, "pointer_key", buckets=16)
    assert [r.record_keys for r in loaded.collect()] == [["ent:E1:tl:L2"]]
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#", plan)


def test_events_are_normalised_and_never_multiplied(spark):
    rows = [
        ("e1", " new ", "A1", " usd", '{"venue": "V", "broker": 5}'), ("e2", "Fail", "A2 ", "", '["venue"]'),
        ("e3", None, "  ", None, '{"venue": "V"'), ("e4", "NEW", "a2", "EUR", '{"venue": null}'),
    ]
    stamped = spark.createDataFrame(rows, "event_key string, event_type string, alias_a string, currency string, payload string")
    stamped = stamped.selectExpr(
        "*", "event_key AS event_id", "1L AS hlc_ms", "' acc' AS account", "'B' AS side", "1D AS quantity", "2D AS price",
        "DATE'2024-01-01' AS trade_date",
    )
    records, pointers = refdata.canonical_records(lines(spark)), refdata.reverse_index(lines(spark))
    found = trades.unify_events(stamped, pointers, records)
    picked = ["event_key", "event_type", "account", "currency", "venue", "broker", "alias_a", "alias_status", "entity_id", "isin"]
    assert sorted(map(tuple, found.select(picked).collect())) == [
        ("e1", "NEW", "acc", "USD", "V", "5", "A1", "ambiguous", None, None),
        ("e2", "FAIL", "acc", None, None, None, "A2", "resolved", "E2", "XE2"),
        ("e3", None, "acc", None, None, None, None, "missing", None, None),
        ("e4", "NEW", "acc", "EUR", None, None, "a2", "unknown", None, None),
    ]


def test_quality_counts_each_event_once(spark):
    day = 86_400_000
    rows = [("e1", 5, None, 0), ("e1", 5, "A2", 1), ("e2", 6, "A1", 0), ("e3", 7, " ", 0), ("e4", day, "zz", 0)]
    copies = spark.createDataFrame(
        [(k, c, a, T0 + dt.timedelta(seconds=s)) for k, c, a, s in rows], "event_key string, clock_ms long, alias_a string, arrived_at timestamp"
    )
    found = trades.alias_quality(copies, refdata.reverse_index(lines(spark))).orderBy("day").collect()
    third = 1 / 3
    assert [tuple(r)[1:] for r in found] == [(3, 1, 0, 1, 1, third, 0, third), (1, 0, 1, 0, 0, 0, 1, 0)]


def test_unified_table_agrees_with_the_lookup_jobs(spark, sf01):
    unified = jobs.unified_trade_events(spark, sf01).toPandas()
    assert unified.event_key.is_unique and len(unified) == events.event_id_encode(spark, sf01).count()
    quality = jobs.alias_resolution_quality(spark, sf01).toPandas()
    assert unified.alias_status.value_counts().to_dict() == {
        k: v for k, v in quality[["missing", "unknown", "ambiguous", "resolved"]].sum().to_dict().items() if v
    }
    assert (unified.entity_id.notna() == (unified.alias_status == "resolved")).all()
