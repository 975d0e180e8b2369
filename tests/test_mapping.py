"""Mapping rules and transforms on small hand-built rows."""

# Every name, account, file and value built inside these tests is made up for the tests.

from __future__ import annotations

import datetime as dt
import warnings

import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from ledgerline.functions.transforms import TransformError, parse_transform
from ledgerline.operators.mapping import (
    MappingError,
    MappingProcessor,
    MappingWarning,
    apply_mappings,
    constant_literal,
    run_processors,
)


def test_direct_copy_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([("Maren", 7), ("Osprey", 12), ("Osprey", 12)], "vessel string, berth int")
    out = apply_mappings(df, [{"from": "vessel", "to": "ship"}])
    assert out.columns == ["vessel", "berth", "ship"]
    assert sorted(r.ship for r in out.collect()) == ["Maren", "Osprey", "Osprey"]


def test_no_rules_is_no_change(spark):
    df = spark.range(3)
    assert apply_mappings(df, []) is df


def test_fanout_and_deep_path(spark):
    df = spark.createDataFrame([(41.5,)], "draught double")
    out = apply_mappings(df, [{"from": "draught", "to": ["depth", "port.gate.limit"]}]).collect()[0]
    assert out.depth == 41.5 and out.port.gate.limit == 41.5


def test_two_leaves_into_one_struct_and_last_wins(spark):
    df = spark.createDataFrame([("north", 3)], "quay string, crane int")
    rules = [
        {"from": "quay", "to": "place.quay"},
        {"from": "quay", "to": "tag"},
        {"from": "crane", "to": "place.crane"},
        {"from": "crane", "to": "tag"},
    ]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        row = apply_mappings(df, rules).collect()[0]
    assert row.place == Row(quay="north", crane=3) and row.tag == 3
    assert any("last rule wins" in str(w.message) for w in caught)


def test_null_leaf_inside_non_null_struct(spark):
    df = spark.createDataFrame([(None,)], "pilot string")
    row = apply_mappings(df, [{"from": "pilot", "to": "crew.pilot"}]).collect()[0]
    assert row.crew is not None and row.crew.pilot is None


def test_nested_wins_in_either_order(spark):
    df = spark.createDataFrame([(5, 9)], "tide int, wind int")
    plain, nested = {"from": "tide", "to": "weather"}, {"from": "wind", "to": "weather.wind.knots"}
    for rules in ([plain, nested], [nested, plain]):
        with pytest.warns(MappingWarning):
            row = apply_mappings(df, rules).collect()[0]
        assert row.weather.wind.knots == 9


def test_upsert_into_existing_struct_keeps_order_and_rebuilds_null(spark):
    df = spark.createDataFrame([(1, {"tons": 800}), (2, None)], "call int, cargo struct<tons:int>")
    out = apply_mappings(df, [{"from": "call", "to": "cargo.lot"}])
    assert out.schema["cargo"].dataType.simpleString() == "struct<tons:int,lot:int>"
    assert {r.call: r.cargo for r in out.collect()} == {1: Row(tons=800, lot=1), 2: Row(tons=None, lot=2)}


def test_types_are_kept_on_copy(spark):
    df = spark.sql("SELECT date'2031-02-04' AS d, 6L AS l, 1.25BD AS m, array(1) AS a")
    out = apply_mappings(df, [{"from": c, "to": f"kept.{c}"} for c in "dlma"])
    assert out.schema["kept"].dataType.simpleString() == "struct<d:date,l:bigint,m:decimal(3,2),a:array<int>>"


def test_constants_have_declared_types(spark):
    rules = [
        {"value": "moored", "to": "a"},
        {"value": "-12", "type": "int", "to": "b"},
        {"value": "0.125", "type": "DOUBLE", "to": "c"},
        {"value": "false", "type": "bool", "to": "d"},
        {"value": "81985529216486895", "type": "long", "to": "e"},
    ]
    out = apply_mappings(spark.range(1), rules)
    assert [f.dataType for f in out.schema.fields[1:]] == [
        T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.LongType()
    ]
    assert tuple(out.collect()[0])[1:] == ("moored", -12, 0.125, False, 81985529216486895)


@pytest.mark.parametrize(
    "rule",
    [
        {"value": "x", "type": "date", "to": "a"},
        {"value": "abc", "type": "int", "to": "a"},
        {"from": "k", "to": "a..b"},
        {"from": "k", "to": ""},
        {"from": "k", "transform": "shout", "to": "a"},
        {"from": "k", "transform": "round", "to": "a"},
        {"from": "k", "transform": "divide:0", "to": "a"},
        {"from": "k", "transform": "whenNull:N/A", "to": "a"},
    ],
)
def test_bad_rules_are_refused_before_reading(spark, rule):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises((MappingError, TransformError)):
        apply_mappings(df, [rule])


def test_lenient_skips_with_one_warning_and_strict_raises(spark):
    df = spark.createDataFrame([("Maren",)], "vessel string")
    rules = [
        {"from": "flag", "to": "country"},
        {"from": "vessel", "value": "x", "to": "mixed"},
        {"from": "vessel", "to": "ship"},
        {"from": "owner", "to": "company"},
    ]
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = apply_mappings(df, rules)
    assert out.columns == ["vessel", "ship"]
    skipped = [str(w.message) for w in caught if "skipped" in str(w.message)]
    assert len(skipped) == 1 and "flag" in skipped[0] and "owner" in skipped[0]
    with pytest.raises(MappingError):
        apply_mappings(df, rules[2:], strict=True)


def test_strict_chain_reads_earlier_targets(spark):
    df = spark.createDataFrame([("  Quay NINE ", 6.0)], "place string, hours double")
    rules = [
        {"from": "place", "transform": "trim", "to": "p1"},
        {"from": "p1", "transform": "toUpperCase", "to": "p2"},
        {"from": "hours", "transform": "subtract:2", "to": "h1"},
        {"from": "h1", "transform": "divide:8", "to": "h2"},
    ]
    row = apply_mappings(df, rules, strict=True).collect()[0]
    assert row.p2 == "QUAY NINE" and row.h2 == 0.5


TRANSFORM_CASES = [
    ("toLowerCase", "Ebb TIDE", "ebb tide", "string"),
    ("UPPERCASE", "groß", "GROSS", "string"),
    ("trim", "\r\n dock 4\t", "dock 4", "string"),
    ("removeSpaces", " 7 \t1\n9 ", "719", "string"),
    ("substring:2:4", "starboard", "arbo", "string"),
    ("substring:-4:3", "harbour", "bou", "string"),
    ("replace:/:|", "a/b//c", "a|b||c", "string"),
    ("replace:o:", "loop o", "lp ", "string"),
    ("replace:*:x", "2*3", "2x3", "string"),
    ("multiply:0.25", 18.0, 4.5, "double"),
    ("divide:4", 19.0, 4.75, "double"),
    ("add:-3", 1.5, -1.5, "double"),
    ("subtract:0.5", 0.25, -0.25, "double"),
    ("round:1", 0.45, 0.5, "double"),
    ("round:1", -7.65, -7.7, "double"),
    ("round:0", 8.49, 8.0, "double"),
    ("abs", -731, 731, "int"),
    ("whenNull:adrift", None, "adrift", "string"),
    ("whenNull:2.5", None, 2.5, "double"),
    ("dateFormat:HH:mm", dt.datetime(2031, 2, 4, 5, 6, 7), "05:06", "timestamp"),
    ("dateFormat:yyyy/DDD", dt.date(2031, 2, 4), "2031/035", "date"),
    ("toDate:yyyy.MM.dd", "2028.02.29", dt.date(2028, 2, 29), "string"),
    ("toDate:yyyy.MM.dd", "2027.02.29", None, "string"),
    ("regexReplace:[aeiou]+:-", "queue line", "q- l-n-", "string"),
    ("toTimestamp", "2031-02-04 05:06:07", dt.datetime(2031, 2, 4, 5, 6, 7), "string"),
    ("toTimestamp:yyyy.MM.dd HH:mm", "2031.02.04 05:06", dt.datetime(2031, 2, 4, 5, 6), "string"),
    ("coalesce:41", None, 41, "int"),
]


@pytest.mark.parametrize("spec,value,expected,dtype", TRANSFORM_CASES)
def test_transform(spark, spec, value, expected, dtype):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    row = apply_mappings(df, [{"from": "v", "transform": spec, "to": "r"}]).collect()[0]
    assert row.r == pytest.approx(expected) if isinstance(expected, float) else row.r == expected


def test_concat_and_coalesce_with_fields(spark):
    df = spark.createDataFrame(
        [("dock", "B", None, "ch 12"), ("dock", None, "ch 9", "ch 12"), (None, None, None, None)],
        "area string, slot string, radio string, relay string",
    )
    rules = [
        {"transform": "concat:area:slot:-", "to": "spot"},
        {"from": "radio", "transform": "coalesce:relay:silent", "to": "channel"},
    ]
    rows = apply_mappings(df, rules).collect()
    assert [(r.spot, r.channel) for r in rows] == [("dock-B", "ch 12"), ("dock", "ch 9"), ("", "silent")]


def test_transform_arguments():
    assert parse_transform("dateFormat:mm:ss").args == ("mm:ss",)
    assert parse_transform("replace:q:").args == ("q", "")
    assert parse_transform("concat:area:slot:/").args == ("area", "slot", "/")
    assert parse_transform("round", ["3"]).args == ("3",)
    with pytest.raises(TransformError):
        parse_transform("abs:1")


def test_processor_chain_names_and_missing_mappings(spark):
    df = spark.createDataFrame([("EBB",)], "tide string")
    first = MappingProcessor({"id": "tide-words", "mappings": [{"from": "tide", "transform": "toLowerCase", "to": "tide"}]})
    second = MappingProcessor({"mappings": [{"from": "tide", "to": "log.tide"}]})
    assert (first.name, second.name) == ("tide-words", "MappingProcessor")
    assert run_processors(df, [first, second]).collect()[0].log.tide == "ebb"
    with pytest.raises(MappingError, match="mappings"):
        MappingProcessor({"id": "unfinished"})


def test_mapping_is_one_projection_without_exchange(spark, sf01):
    from ledgerline.plans.accounts import holders, map_holder_records

    plan = map_holder_records(holders(spark, sf01))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("text, kind", [("1_000", "int"), ("2_5.0", "double")])
def test_numbers_with_digit_separators_are_refused(text, kind):
    with pytest.raises(MappingError):
        constant_literal(text, kind)


def test_value_and_struct_have_one_order_for_either_order_of_rules(spark):
    rules = [{"from": "lastName", "to": "who.name"}, {"from": "firstName", "to": "who"}, {"from": "email", "to": "who.mail.addr"}]
    people = spark.createDataFrame([("Ann", "Moe", "a@x")], "firstName string, lastName string, email string")
    for order in (rules, rules[::-1]):
        with pytest.warns(MappingWarning, match="who"):
            who = apply_mappings(people, order).select("who")
        assert who.schema["who"].dataType.simpleString() == "struct<name:string,mail:struct<addr:string>>"
        assert who.first().who == ("Moe", ("a@x",))
