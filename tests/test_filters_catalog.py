"""Filter criteria, typed filter values, field catalogs and the request matcher."""

# Every name, account, file and value built inside these tests is made up for the tests.

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest

from ledgerline.functions import values as V
from ledgerline.operators import catalog as C
from ledgerline.operators import filters as FL
from ledgerline.plans import filtering


def test_run_modes_are_exact():
    assert FL.run_mode("filtered") == "filtered"
    assert FL.run_mode("unfiltered") == "unfiltered"
    for bad in ("Filtered", "filtered ", "partial", ""):
        with pytest.raises(FL.FilterError):
            FL.run_mode(bad)


def test_criteria_decoding():
    assert FL.Criterion.of({"type": "Before", "field": "t", "cutoffValue": 1728000000}).cutoff == 1728000000
    c = FL.Criterion.of({"type": "Between", "field": "t", "startValue": 1600000000, "endValue": 1650000000})
    assert (c.start, c.end) == (1600000000, 1650000000)
    with pytest.raises(FL.FilterError):
        FL.Criterion.of({"type": "Around", "field": "t", "cutoffValue": 1})


def test_cutoffs_are_strict_and_between_inclusive(spark):
    t0 = dt.datetime(2023, 11, 14, 22, 13, 20, tzinfo=dt.timezone.utc)
    rows = [(t0 - dt.timedelta(seconds=1),), (t0,), (t0 + dt.timedelta(seconds=1),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    after = FL.apply_criteria(df, [{"type": "After", "field": "t", "cutoffValue": 1700000000}])
    before = FL.apply_criteria(df, [{"type": "Before", "field": "t", "cutoffValue": 1700000000}])
    between = FL.apply_criteria(
        df, [{"type": "Between", "field": "t", "startValue": 1700000000, "endValue": 1700000001}]
    )
    assert (after.count(), before.count(), between.count()) == (1, 1, 2)
    assert FL.apply_criteria(df, [{"type": "After", "field": "t", "cutoffValue": 0}], "unfiltered").count() == 4


def test_time_bound_reaches_the_parquet_scan(spark, sf01):
    plan = filtering.filter_before(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(arrived_at), LessThan(arrived_at" in plan


def test_criterion_names_in_lower_case(spark):
    df = spark.range(10)
    kept = FL.apply_criteria(df, [{"type": "between", "field": "id", "startValue": 2, "endValue": 4}], "filtered")
    assert [r.id for r in kept.collect()] == [2, 3, 4]
    with pytest.raises(FL.FilterError):
        FL.Criterion.of({"type": "BEFORE", "field": "id", "cutoffValue": 1})


def test_terms_values():
    assert V.parse_terms("f", "oak,elm,sil*ver fir").values == ("oak", "elm", "sil,ver fir")
    assert V.parse_terms("f", "pine*cone") == V.Terms(("pine,cone",), False)
    assert V.parse_terms("f", "reed ,, *moss,  ").values == ("reed", ",moss")
    with pytest.raises(V.FilterValueError, match="^Invalid value for field f$"):
        V.parse_terms("f", "   ")
    with pytest.raises(V.FilterValueError, match="^Missing value for field: f$"):
        V.parse_terms("f", None)


def test_numeric_values():
    assert [V.parse_number("f", x) for x in ("7", "  0.625 ", "-80.5")] == [7.0, 0.625, -80.5]
    for bad in ("ten", "NaN", "6,25", "-Infinity"):
        with pytest.raises(V.FilterValueError, match="^Expected a numeric value for field: f$"):
            V.parse_number("f", bad)
    with pytest.raises(V.FilterValueError, match="^Missing value for field f$"):
        V.parse_number("f", None)


def test_date_values():
    assert V.parse_date_range("f", " 2021-03-05 ,  2022-08-19 ") == (dt.date(2021, 3, 5), dt.date(2022, 8, 19))
    for bad in ("", "2019-07-11", "2019-07-11,2019-07-12,2019-07-13", "2019-07-11, ,", "2021-06-31,2021-07-01"):
        with pytest.raises(V.FilterValueError, match="^Expected two comma-separated date values for f$"):
            V.parse_date_range("f", bad)


def test_column_parser_agrees_with_python_parser(spark):
    # Made-up filter requests covering each value rule.
    raws = [("terms", "fen,bog*mire"), ("terms", "reed ,, *moss,  "), ("terms", "  "), ("terms", None),
            ("numeric", " 12.75"), ("numeric", "6,25"), ("numeric", None), ("dates", "2018-12-30 , 2019-07-11"),
            ("dates", "2019-07-11, ,"), ("dates", None)]
    df = spark.createDataFrame([(i, 1, "f", k, r) for i, (k, r) in enumerate(raws)],
                               "request_id long, cond_no int, field string, kind string, raw string")
    got = {r.request_id: r for r in FL.parse_requests(df).collect()}
    for i, (kind, raw) in enumerate(raws):
        parse = {"terms": V.parse_terms, "numeric": V.parse_number, "dates": V.parse_date_range}[kind]
        try:
            value = parse("f", raw)
        except V.FilterValueError as exc:
            assert got[i].error == str(exc)
            continue
        assert got[i].error is None
        if kind == "terms":
            assert tuple(got[i].terms) == value.values and got[i].is_list == value.is_list
        elif kind == "numeric":
            assert got[i].number == value
        else:
            assert (got[i].date_from, got[i].date_to) == value


# A made-up catalog of a weather station's index.
STATION = {
    "gust": {"type": "scaled_float", "fields": {"rounded": {"type": "byte"}, "blank": {}}},
    "site": {
        "properties": {
            "ridge": {"type": "geo_point"},
            "mast": {"type": "nested", "properties": {"height": {"type": "short"}, "paint": {"type": "keyword"}}},
            "odd": {"type": 12, "fields": {"code": {"type": 12}}},
        }
    },
    "remark": "free text",
}


def test_catalog_flatten_station(spark):
    df = spark.createDataFrame(
        [(1, "idx", json.dumps(STATION)), (2, "idx", '{"cut off": '), (3, "idx", "[7]")],
        "schema_id long, index_name string, definition string",
    )
    got = {(r.path, r.type, r.sub) for r in C.flatten_definitions(df).collect()}
    assert got == {
        ("gust", "scaled_float", False), ("gust.rounded", "byte", True), ("site.ridge", "geo_point", False),
        ("site.mast.height", "short", False), ("site.mast.paint", "keyword", False), ("site.odd.code", "12", True),
    }
    assert "site.mast" in {r.path for r in C.flatten_definitions(df, include_containers=True).collect()}


def test_catalog_of_any_depth_and_repeated_keys(spark):
    deep = {"leaf": {"type": "long"}}
    for level in range(40):
        deep = {f"l{level}": {"type": "object", "properties": deep}}
    texts = [(1, "idx", json.dumps(deep)), (2, "idx", '{"a": {"type": "text"}, "b": {"type": "byte"}, "a": {"type": "date"}}')]
    df = spark.createDataFrame(texts, "schema_id long, index_name string, definition string")
    got = {(r.schema_id, r.path, r.type) for r in C.flatten_definitions(df).collect()}
    assert got == {(1, ".".join(f"l{i}" for i in reversed(range(40))) + ".leaf", "long"), (2, "a", "date"), (2, "b", "byte")}


def test_is_numeric(spark):
    df = spark.createDataFrame([("half_float",), ("keyword",), (None,)], "type string")
    assert [r[0] for r in df.select(C.is_numeric(df["type"])).collect()] == [True, False, False]


def _flat(defn, prefix=""):
    """The catalog rules walked in plain Python over a parsed definition."""
    out = {}
    for k, v in defn.items():
        if not isinstance(v, dict):
            continue
        p = f"{prefix}{k}"
        if isinstance(v.get("type"), str):
            out[p] = v["type"]
        if isinstance(v.get("properties"), dict):
            out.update(_flat(v["properties"], p + "."))
        if isinstance(v.get("fields"), dict):
            for s, sv in v["fields"].items():
                if isinstance(sv, dict) and sv.get("type") is not None:
                    out[f"{p}.{s}"] = str(sv["type"])
    return out


def _brute_force_matches(root: str) -> dict[int, tuple]:
    """Each request checked against every event in Python: the obvious, slow way."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    ev = con.execute(f"SELECT * FROM read_parquet('{root}/trade_events.parquet')").fetchdf()
    ev["trade_date"] = [None if x != x or x is None else x.date() for x in ev["trade_date"]]
    req = con.execute(f"SELECT * FROM read_parquet('{root}/filter_requests.parquet')").fetchdf()
    cats = con.execute(f"SELECT schema_id, definition FROM read_parquet('{root}/field_catalogs.parquet')").fetchall()

    catalogs = {}
    for sid, text in cats:
        try:
            d = json.loads(text)
        except ValueError:
            continue
        if isinstance(d, dict):
            catalogs[sid] = {p: t for p, t in _flat(d).items() if t not in ("object", "nested")}
    result = {}
    for rid, conds in req.groupby("request_id"):
        mode = conds["run_mode"].iloc[0]
        preds, valid = [], mode in ("filtered", "unfiltered")
        for c in conds.itertuples():
            t = catalogs.get(c.schema_id, {}).get(c.field)
            raw = None if c.raw is None or c.raw != c.raw else c.raw
            try:
                if c.field not in ev.columns or t is None:
                    raise V.FilterValueError("unknown")
                if t in ("keyword", "text"):
                    vals = set(V.parse_terms(c.field, raw).values)
                    preds.append(lambda e, f=c.field, vals=vals: e[f] is not None and e[f] == e[f] and str(e[f]) in vals)
                elif t in C.NUMERIC_TYPES:
                    x = V.parse_number(c.field, raw)
                    preds.append(lambda e, f=c.field, x=x: e[f] is not None and e[f] == x)
                elif t == "date":
                    lo, hi = V.parse_date_range(c.field, raw)
                    preds.append(lambda e, f=c.field, lo=lo, hi=hi: e[f] is not None and e[f] == e[f] and lo <= e[f] <= hi)
                else:
                    raise V.FilterValueError("type")
            except V.FilterValueError:
                valid = False
        if not valid:
            result[rid] = (False, None)
        elif mode == "unfiltered":
            result[rid] = (True, len(ev))
        else:
            records = ev.to_dict("records")
            result[rid] = (True, sum(1 for e in records if all(p(e) for p in preds)))
    return result


def test_filter_by_type_equals_brute_force(spark, sf01):
    got = {r.request_id: (r.valid, r.matched) for r in filtering.filter_by_type(spark, sf01).collect()}
    assert got == _brute_force_matches(sf01)


def test_request_counts_on_date_edges(spark):
    # Made-up events over ten days and made-up requests around the edges of that span.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    rows = [(f"e{i}", days[i % 10] if i % 7 else None, "B" if i % 2 else "S", float(i % 4)) for i in range(60)]
    events = spark.createDataFrame(rows, "event_key string, trade_date date, side string, quantity double")
    d = dt.date
    conds = [
        (1, 1, "trade_date", "dates", None, None, d(2000, 1, 1), d(2100, 1, 1)),
        (2, 1, "trade_date", "dates", None, None, d(1990, 1, 1), d(1991, 1, 1)),
        (3, 1, "trade_date", "dates", None, None, d(2023, 12, 30), d(2024, 1, 3)),
        (4, 1, "trade_date", "dates", None, None, d(2024, 1, 2), d(2024, 1, 8)),
        (4, 2, "trade_date", "dates", None, None, d(2024, 1, 5), d(2024, 2, 1)),
        (5, 1, "trade_date", "dates", None, None, d(2024, 1, 3), d(2024, 1, 6)),
        (5, 2, "side", "terms", ["B"], None, None, None),
        (6, 1, "quantity", "numeric", None, 2.0, None, None),
        (6, 2, "side", "terms", ["S", "B"], None, None, None),
        (7, 1, "trade_date", "dates", None, None, d(2024, 1, 9), d(2024, 1, 2)),
    ]
    typed = spark.createDataFrame(
        conds,
        "request_id long, cond_no int, field string, kind string, terms array<string>, number double, date_from date, date_to date",
    )
    fields = [("trade_date", "dates"), ("side", "terms"), ("quantity", "numeric")]
    got = {r.request_id: r.matched for r in FL.count_request_matches(typed, events, fields).collect()}

    def holds(c, e):
        _, _, f, kind, terms, number, lo, hi = c
        v = {"trade_date": e[1], "side": e[2], "quantity": e[3]}[f]
        if v is None:
            return False
        return v in terms if kind == "terms" else v == number if kind == "numeric" else lo <= v <= hi

    want = {}
    for rid in {c[0] for c in conds}:
        mine = [c for c in conds if c[0] == rid]
        want[rid] = sum(1 for e in rows if all(holds(c, e) for c in mine))
    assert got == want


def _join_rows(plan) -> list[int]:
    """Rows that each join of an executed plan gave."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _join_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _join_rows(plan.plan())
    own = [plan.metrics().apply("numOutputRows").value()] if name.endswith("JoinExec") else []
    children = plan.children()
    return own + [n for i in range(children.size()) for n in _join_rows(children.apply(i))]


def test_requests_are_not_paired_with_events(spark):
    # Made-up requests that all events pass: 300 requests times 2,000 events would be 600,000 pairs.
    events = spark.range(2000).selectExpr("'B' AS side", "'EUR' AS currency", "DATE '2024-01-05' AS trade_date")
    fields = [("side", "terms"), ("currency", "terms"), ("trade_date", "dates")]
    typed = spark.range(300).selectExpr(
        "id AS request_id",
        "inline(array("
        "(1, 'side', 'terms', array('B', 'S'), NULL, NULL), (2, 'currency', 'terms', array('EUR'), NULL, NULL),"
        "(3, 'trade_date', 'dates', NULL, DATE '2023-12-30', DATE '2024-02-02')))"
        " AS (cond_no, field, kind, terms, date_from, date_to)",
    ).selectExpr("*", "CAST(NULL AS double) AS number")
    counts = FL.count_request_matches(typed, events, fields)
    assert {r.matched for r in counts.collect()} == {2000} and counts.count() == 300
    assert max(_join_rows(counts._jdf.queryExecution().executedPlan())) <= 2300


def test_long_date_ranges_and_conditions_on_one_field(spark):
    # Made-up events on every fifth day of seven years.
    first = dt.date(2018, 1, 1)
    days = [first + dt.timedelta(days=5 * i) for i in range(500)]
    events = spark.createDataFrame([(d, "B") for d in days], "trade_date date, side string")
    d = dt.date
    ranges = [
        (d(2018, 1, 1), d(2018, 12, 31)), (d(2018, 12, 31), d(2020, 1, 1)), (d(2019, 2, 28), d(2019, 3, 1)),
        (d(2019, 2, 2), d(2023, 11, 29)), (d(2020, 2, 1), d(2020, 2, 29)), (d(1, 1, 1), d(9999, 12, 31)),
        (d(2019, 12, 1), d(2021, 1, 31)), (d(2018, 7, 15), d(2019, 1, 1)),
    ]
    rows = [(i, 1, "trade_date", "dates", None, None, lo, hi) for i, (lo, hi) in enumerate(ranges)]
    rows += [(100, 1, "side", "terms", ["B", "S"], None, None, None), (100, 2, "side", "terms", ["B"], None, None, None)]
    rows += [(101, 1, "side", "terms", ["S"], None, None, None), (101, 2, "side", "terms", ["B"], None, None, None)]
    typed = spark.createDataFrame(
        rows,
        "request_id long, cond_no int, field string, kind string, terms array<string>, number double, date_from date, date_to date",
    )
    counts = FL.count_request_matches(typed, events, [("trade_date", "dates"), ("side", "terms")])
    want = {i: sum(lo <= x <= hi for x in days) for i, (lo, hi) in enumerate(ranges)} | {100: 500, 101: 0}
    assert {r.request_id: r.matched for r in counts.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_flatten_equals_python_walk(spark, data_root, folder):
    import os

    root = os.path.join(data_root, folder)
    con = duckdb.connect()
    want = set()
    for sid, text in con.execute(f"SELECT schema_id, definition FROM read_parquet('{root}/field_catalogs.parquet')").fetchall():
        try:
            d = json.loads(text)
        except ValueError:
            continue
        if isinstance(d, dict):
            want |= {(sid, p, t) for p, t in _flat(d).items() if t not in ("object", "nested")}
    got = {(r.schema_id, r.path, r.type) for r in filtering.catalog_flatten(spark, root).collect()}
    assert got == want


def test_of_a_path_given_twice_the_last_type_counts(spark):
    texts = [
        (1, '{"b": {"type": "text", "fields": {"x": {"type": "byte"}}, "properties": {"x": {"type": "long"}}}}'),
        (2, '{"z.y": {"type": "date"}, "z": {"properties": {"y": {"type": "short"}}}}'),
        (3, '{"z": {"\\u0070roperties": {"y": {"type": "short"}}}, "z.y": {"type": "object"}, "a": NaN}'),
        (4, '{"z": {"\\u0070roperties": {"y": {"type": "short"}}}, "z.y": {"type": "object"}}'),
        (5, '{"z": {"fields": {"y": {"type": "byte"}}}, "z.y": {"type": "float"}}'),
    ]
    df = spark.createDataFrame([(i, "idx", t) for i, t in texts], "schema_id long, index_name string, definition string")
    got = {(r.schema_id, r.path, r.type) for r in C.flatten_definitions(df).collect()}
    assert got == {(1, "b", "text"), (1, "b.x", "byte"), (2, "z.y", "short"), (4, "z.y", "short"), (5, "z.y", "float")}
    subs = {(r.schema_id, r.path, r.type) for r in C.flatten_definitions(df, subs_only=True).collect()}
    assert subs == {(1, "b.x", "byte"), (5, "z.y", "byte")}


def test_changes_applied_in_order_give_the_last_version(spark, data_root):
    import os

    made_up = [
        (7, "i", 1, '{"a": {"type": "text"}, "b": {"type": "long"}}'), (3, "i", 2, "{}"), (5, "i", 2, "[1]"),
        (9, "i", 3, '{"a": {"type": "date"}}'), (8, "i", 4, '{"a": {"type": "Date"}}'), (1, "I", 9, '{"q": {"type": "text"}}'),
    ]
    df = spark.createDataFrame([(*r, None) for r in made_up], "schema_id long, index_name string, version int, definition string, updated_at timestamp")
    assert sorted(tuple(r)[1:] for r in C.version_changes(df).collect()) == [
        (3, 7, "a", "removed", "text", None), (3, 7, "b", "removed", "long", None), (8, 9, "a", "retyped", "date", "Date"),
        (9, 3, "a", "added", None, "date"),
    ]
    catalogs = spark.read.parquet(os.path.join(data_root, "sf0.01", "field_catalogs.parquet"))
    flat, changes = C.flatten_definitions(catalogs).toPandas(), C.version_changes(catalogs).toPandas()
    valid = catalogs.where(C.typed_fields(catalogs["definition"]).isNotNull()).toPandas()
    valid = valid.sort_values(["version", "updated_at", "schema_id"])
    paths = {sid: dict(zip(g.path, g.type)) for sid, g in flat.groupby("schema_id")}
    for _, versions in valid.groupby("index_name"):
        ids = versions.schema_id.tolist()
        state = dict(paths.get(ids[0], {}))
        for sid in ids[1:]:
            for change in changes[changes.schema_id == sid].itertuples():
                assert state.pop(change.path, None) == change.old_type
                if change.new_type is not None:
                    state[change.path] = change.new_type
        assert state == paths.get(ids[-1], {})
    assert len(changes)
