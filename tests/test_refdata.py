"""Reference data roll-ups and lookups on the sample sheet, and the salted join."""

# Every name, account, file and value built inside these tests is made up for the tests.

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import refdata as R
from ledgerline.operators.joins import hot_keys, salted_join

COLS = "sheet string, row_no long, entity_id string, isin string, cusip string, sedol string, alias_b string, alias_a string, market_key string, market string, market_code string, market_id string, line_id string, currency string"

# A made-up sheet in the people-friendly layout: blank cells repeat the value above.
SHEET = [
    ("LIGHTHOUSE", "XX0042", None, "7KQ", "LHT.N", "lht-no", "LHT.N_NO", "Norway", "NO", "OSL", "north-1", " NOK"),
    (None, None, None, None, "LHT.J", "lht-jp", "LHT.J_JP", "Japan", "JP", "TKS", "east-1", "JPY"),
    ("", None, None, None, None, "", None, None, None, None, "east-2", " JPY"),
    (None, None, None, None, None, None, None, None, None, None, "east-3", "USD"),
    ("WINDMILL", "XX0077", "W99", "8ZP", "WML", "wml-nl", "WML_NL", "Netherlands", "NL", "AMS", "low-1", "EUR"),
]


def _sheet(spark):
    return spark.createDataFrame([("s1", i + 1, *r) for i, r in enumerate(SHEET)], COLS)


def test_sheet_rolls_up(spark):
    lines = R.trading_lines(R.filled_sheet(_sheet(spark)))
    records = {r.entity_id: r for r in R.canonical_records(lines).collect()}
    assert set(records) == {"LIGHTHOUSE", "WINDMILL"}
    assert list(records["LIGHTHOUSE"].sedols) == ["7KQ"] and list(records["LIGHTHOUSE"].alias_a_ids) == ["lht-jp", "lht-no"]
    maps = {r.entity_id: r for r in R.listing_maps(lines).collect()}
    assert set(maps["LIGHTHOUSE"].alias_b_map) == {"LHT.N", "LHT.J"}
    assert list(maps["LIGHTHOUSE"].alias_a_map["lht-jp"].line_ids) == ["east-1", "east-2", "east-3"]
    assert maps["LIGHTHOUSE"].alias_a_map["lht-no"].currency == "NOK"
    assert R.reverse_index(lines).count() == 6


def test_enrich_resolves_one_to_many(spark):
    lines = R.trading_lines(R.filled_sheet(_sheet(spark)))
    events = spark.createDataFrame([("e1", " lht-jp "), ("e2", "zz"), ("e3", None)], "event_key string, alias_a string")
    got = sorted((r.event_key, r.line_id) for r in R.enrich_with_lines(events, lines).collect())
    assert got == [("e1", "east-1"), ("e1", "east-2"), ("e1", "east-3"), ("e2", None), ("e3", None)]


def test_fill_down_never_crosses_sheets(spark):
    rows = [("s1", 1, "E1"), ("s1", 2, None), ("s2", 1, None), ("s2", 2, "E2"), ("s2", 3, " ")]
    df = spark.createDataFrame([(s, n, e) + (None,) * 11 for s, n, e in rows], COLS)
    got = {(r.sheet, r.row_no): r.entity_id for r in R.filled_sheet(df).collect()}
    assert got == {("s1", 1): "E1", ("s1", 2): "E1", ("s2", 1): None, ("s2", 2): "E2", ("s2", 3): "E2"}


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    big = spark.range(0, 20000).select(
        F.col("id").alias("event"), F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 3 == 1, F.lit(None)).otherwise((F.col("id") % 50).cast("string")).alias("k")
    )
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("7", 3), ("missing", 4)], "k string, v int")
    salted = salted_join(big, small, ["k"], "left", rows_per_task=1000)
    plain = big.join(small, ["k"], "left")
    def norm(df):
        return sorted(map(tuple, df.select("event", "k", "v").collect()), key=repr)

    assert norm(salted) == norm(plain)


def test_salts_grow_with_the_rows_of_a_key(spark):
    def salts(rows):
        return {r.k: r["_salts"] for r in hot_keys(spark.range(rows).select((F.col("id") % 2).alias("k")), ["k"], 100, 8).collect()}

    assert salts(100) == {} and salts(1000) == {0: 5, 1: 5} and salts(10000) == {0: 50, 1: 50}


def test_exports_carry_the_records_and_maps(spark, sf01):
    import json

    from ledgerline.plans import refdata as P

    def plain(v):
        if hasattr(v, "asDict"):
            v = v.asDict(recursive=False)
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return v

    records = {r.entity_id: r for r in P.canonical_record(spark, sf01).collect()}
    maps = {r.entity_id: r for r in P.listing_maps(spark, sf01).collect()}
    docs = {r.entity_id: json.loads(r.doc) for r in P.canonical_export_json(spark, sf01).collect()}
    assert docs.keys() == records.keys()
    for key, doc in docs.items():
        rec, m = records[key], maps[key]
        assert (doc["isin"], doc["cusip"], doc["sedol"]) == (rec.isin, rec.cusip, list(rec.sedols))
        assert (doc["alias_b_ids"], doc["alias_a_ids"]) == (list(rec.alias_b_ids), list(rec.alias_a_ids))
        assert doc["alias_b_map"] == plain(m.alias_b_map) and doc["alias_a_map"] == plain(m.alias_a_map)
    flat = {r.entity_id: r for r in P.canonical_export_flat(spark, sf01).collect()}
    for key, row in flat.items():
        rec = records[key]
        assert row.sedol == ",".join(rec.sedols) and row.alias_a_ids == ",".join(rec.alias_a_ids)
        assert json.loads(row.alias_b_map) == plain(maps[key].alias_b_map)


def test_entity_lookup_and_alias_b_resolution(spark):
    lines = R.trading_lines(R.filled_sheet(_sheet(spark)))
    records, maps, pointers = R.canonical_records(lines), R.listing_maps(lines), R.reverse_index(lines)
    feed = spark.createDataFrame([("f1", "WINDMILL"), ("f2", "KIOSK")], "feed_key string, entity_id string")
    got = {r.feed_key: r.isin for r in R.lookup_entity(feed, records).collect()}
    assert got == {"f1": "XX0077", "f2": None}
    events = spark.createDataFrame([("e1", "LHT.J"), ("e2", "LHT.Q")], "event_key string, alias_b string")
    rows = {r.event_key: r for r in R.resolve_aliases(events, pointers, records, maps, "alias_b").collect()}
    assert (rows["e1"].entity_id, rows["e1"].alias_a, rows["e1"].market_code) == ("LIGHTHOUSE", "lht-jp", "JP")
    assert rows["e2"].entity_id is None
