"""Row filters: time cut-offs, run modes, typed filter values, and whole tables of filter requests.

Bounds are converted to literals of the column's type, never the column to the bound's type, so
Catalyst pushes every predicate into the Parquet scan.  Nulls never match.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Any, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import values as V
from ledgerline.operators.catalog import NUMERIC_TYPES
from ledgerline.session import checkpoint_root

RUN_MODES = ("filtered", "unfiltered")


class FilterError(ValueError):
    """A criterion or run mode that cannot be used."""


def run_mode(text: str) -> str:
    """``filtered`` or ``unfiltered``, exactly; anything else is refused."""
    if text not in RUN_MODES:
        raise FilterError(f"Invalid run mode: {text}")
    return text


def run_mode_column(text: Column) -> Column:
    """The decoded mode, or null when the text is not exactly a run mode."""
    return F.when(text.isin(*RUN_MODES), text)


@dataclass(frozen=True)
class Criterion:
    """``Before``/``After`` a cutoff, or ``Between`` two bounds (inclusive), on one field."""

    kind: str
    field: str
    cutoff: int | None = None
    start: int | None = None
    end: int | None = None

    @staticmethod
    def of(config: "Criterion | Mapping[str, Any]") -> "Criterion":
        if isinstance(config, Criterion):
            return config
        kind = config.get("type")
        if kind in ("before", "after", "between"):
            kind = kind.capitalize()
        if kind in ("Before", "After"):
            return Criterion(kind, config["field"], cutoff=int(config["cutoffValue"]))
        if kind == "Between":
            return Criterion(kind, config["field"], start=int(config["startValue"]), end=int(config["endValue"]))
        raise FilterError(f"Unknown filter criteria type: {kind}")


def _bound(seconds: int, dtype: T.DataType) -> Column:
    """An epoch-seconds bound as a literal of the column's type (UTC for time columns)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        instant = _dt.datetime.fromtimestamp(seconds, tz=_dt.timezone.utc)
        if isinstance(dtype, T.TimestampNTZType):
            return F.lit(instant.replace(tzinfo=None)).cast(dtype)
        return F.lit(instant)
    if isinstance(dtype, T.DateType):
        return F.lit(_dt.datetime.fromtimestamp(seconds, tz=_dt.timezone.utc).date())
    return F.lit(seconds)


def criterion_predicate(criterion: Criterion, schema: T.StructType) -> Column:
    """Before and After are strict; Between includes both ends."""
    dtype = schema[criterion.field].dataType
    c = F.col(criterion.field)
    if criterion.kind == "Before":
        return c < _bound(criterion.cutoff, dtype)
    if criterion.kind == "After":
        return c > _bound(criterion.cutoff, dtype)
    return (c >= _bound(criterion.start, dtype)) & (c <= _bound(criterion.end, dtype))


def apply_criteria(df: DataFrame, criteria: Sequence[Any], mode: str = "filtered") -> DataFrame:
    """``filtered`` ANDs the criteria; ``unfiltered`` passes every row."""
    if run_mode(mode) == "unfiltered" or not criteria:
        return df
    preds = [criterion_predicate(Criterion.of(c), df.schema) for c in criteria]
    cond = preds[0]
    for p in preds[1:]:
        cond = cond & p
    return df.where(cond)


# ---------------------------------------------------------------- typed values on one column


def terms_predicate(df: DataFrame, field: str, raw: str | None) -> Column:
    terms = V.parse_terms(field, raw)
    column = F.col(field)
    if not isinstance(df.schema[field].dataType, T.StringType):
        column = column.cast("string")
    if not terms.is_list:
        return column == F.lit(terms.values[0])
    return column.isin(*terms.values) if terms.values else F.lit(False)


def numeric_predicate(df: DataFrame, field: str, raw: str | None) -> Column:
    number = V.parse_number(field, raw)
    return F.col(field) == F.lit(number)


def date_range_predicate(df: DataFrame, field: str, raw: str | None) -> Column:
    lo, hi = V.parse_date_range(field, raw)
    dtype = df.schema[field].dataType
    c = F.col(field)
    if isinstance(dtype, T.DateType):
        return (c >= F.lit(lo)) & (c <= F.lit(hi))
    # A time column: the whole of the last day is inside the range.
    start = _dt.datetime.combine(lo, _dt.time(), tzinfo=_dt.timezone.utc)
    stop = _dt.datetime.combine(hi + _dt.timedelta(days=1), _dt.time(), tzinfo=_dt.timezone.utc)
    return (c >= F.lit(start)) & (c < F.lit(stop))


# ---------------------------------------------------------------- tables of filter requests


def parse_requests(requests: DataFrame, kind: str = "kind") -> DataFrame:
    """Parse every request row's ``raw`` by its ``kind`` (terms, numeric, dates).

    Adds ``terms``, ``is_list``, ``number``, ``date_from``, ``date_to`` and ``error``; the fields that
    do not belong to the kind, and all of them on error, are null.
    """
    k, field, raw = F.col(kind), F.col("field"), F.col("raw")
    lo, hi = V.date_bounds(raw)
    error = (
        F.when(k == "terms", V.terms_error(field, raw))
        .when(k == "numeric", V.number_error(field, raw))
        .when(k == "dates", V.date_error(field, raw))
        .otherwise(F.concat(F.lit("Unknown value kind for field "), field))
    )
    ok = error.isNull()
    return (
        requests.withColumn("error", error)
        .withColumn("terms", F.when(ok & (k == "terms"), V.terms_items(raw)))
        .withColumn(
            "is_list",
            F.when(ok & (k == "terms"), raw.contains(",") | (F.size(V.terms_items(raw)) > 1)),
        )
        .withColumn("number", F.when(ok & (k == "numeric"), V.number_value(raw)))
        .withColumn("date_from", F.when(ok & (k == "dates"), lo))
        .withColumn("date_to", F.when(ok & (k == "dates"), hi))
    )


def kind_for_type(type_col: Column) -> Column:
    """The value kind a catalog type asks for: terms, numeric or dates; null for any other type."""
    return (
        F.when(type_col.isin("keyword", "text"), F.lit("terms"))
        .when(type_col.isin(*NUMERIC_TYPES), F.lit("numeric"))
        .when(type_col == "date", F.lit("dates"))
    )


def _event_key(column: Column, dtype: T.DataType, kind: str) -> Column:
    """The text a value is matched on: the value as stored, its double, or its UTC day."""
    if kind == "numeric":
        if not isinstance(dtype, (T.NumericType,)):
            return F.lit(None).cast("string")
        d = column.cast("double")
        return F.when(d == 0, F.lit("0.0")).otherwise(d.cast("string"))
    if kind == "dates":
        if not isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            return F.lit(None).cast("string")
        return column.cast("date").cast("string")
    return column.cast("string")


def _periods(first: Column, stop: Column) -> dict[str, Column]:
    """The days from ``first`` to before ``stop`` as the fewest whole years, whole months and single days,
    each named by its first day."""

    def whole(unit: str, months: int, low: Column, high: Column) -> tuple[Column, Column]:
        start = F.trunc(low, unit)
        start, end = F.when(start == low, low).otherwise(F.add_months(start, months)), F.trunc(high, unit)
        return F.when(start < end, start).otherwise(high), F.when(start < end, end).otherwise(high)

    def starts(low: Column, high: Column, step: str) -> Column:
        steps = F.sequence(low, F.date_sub(high, 1), F.expr(f"interval 1 {step}"))
        return F.when(low < high, steps).otherwise(F.array().cast("array<date>"))

    month, month_end = whole("month", 1, first, stop)
    year, year_end = whole("year", 12, month, month_end)
    return {
        "year": starts(year, year_end, "year"),
        "month": F.concat(starts(month, year, "month"), starts(year_end, month_end, "month")),
        "day": F.concat(starts(first, month, "day"), starts(month_end, stop, "day")),
    }


# Values that requests ask for are broadcast into joins with event data up to this many rows.
BROADCAST_KEYS = 1_000_000


def count_request_matches(typed_requests: DataFrame, events: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Count, per valid ``filtered`` request, the events passing all of its conditions.

    ``typed_requests`` has one row per condition: ``request_id, cond_no, field, kind`` (the kind
    derived from the catalog type) and the parsed values of :func:`parse_requests`.  ``fields`` lists
    the distinct ``(field, kind)`` pairs in use, all columns of ``events``.

    No request is ever paired with events.  Every request is turned into the combinations of values that
    pass it, a date range into whole years, whole months and days, so each passing event has exactly one
    of them.  The events are counted once per combination of fields that requests use, and each request
    adds up the counts of its combinations.  So the work grows with the events and with the requests, not
    with their product.
    """
    checkpoint_root(events.sparkSession)
    tags = [f"{kind}:{field}" for field, kind in fields]
    keys = {t: _event_key(F.col(f), events.schema[f].dataType, k) for t, (f, k) in zip(tags, fields)}
    dates = [t for t in tags if t.startswith("dates:")]
    # A slot is a text that events are matched on; a date has three, its year, its month and itself.
    slots: dict[tuple[str, str], Column] = {}
    for tag in tags:
        day = keys[tag].cast("date")
        for unit in ("year", "month", "day") if tag in dates else ("",):
            slots[tag, unit] = (day if unit == "day" else F.trunc(day, unit)).cast("string") if unit else keys[tag]
    number = {slot: i for i, slot in enumerate(slots)}

    wanted = _wanted_combinations(typed_requests, tags, number, _day_spans(events, {t: keys[t] for t in dates}))
    wanted = wanted.checkpoint(eager=True)

    # Values that no request asks for count as none, which leaves few different events.
    asked = wanted.select(F.explode(F.arrays_zip("_slots", "_keys")).alias("_k")).select("_k.*").distinct().checkpoint(eager=True)
    known = events.select(*[c.alias(f"_s{i}") for i, c in enumerate(slots.values())])
    sizes = {r["_slots"]: r["count"] for r in asked.groupBy("_slots").count().collect()}
    for i in range(len(slots)):
        if i not in sizes:
            known = known.withColumn(f"_s{i}", F.lit(None).cast("string"))
        elif sizes[i] <= BROADCAST_KEYS:
            own = asked.where(F.col("_slots") == i).select(F.col("_keys").alias(f"_s{i}"), F.lit(True).alias("_asked"))
            known = known.join(F.broadcast(own), f"_s{i}", "left").withColumn(f"_s{i}", F.when(F.col("_asked"), F.col(f"_s{i}"))).drop("_asked")
    names = [f"_s{i}" for i in range(len(slots))]
    profiles = known.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).select("_n", F.array(*names).alias("_vals"))

    # At most one per combination of filtered fields, whatever the number of requests.
    used = [r["_slots"] for r in wanted.select("_slots").distinct().collect()]
    if not used:
        return typed_requests.select("request_id", F.lit(0).cast("long").alias("matched")).distinct()
    complete = F.filter(
        F.array(*[F.array(*[F.lit(i) for i in u]) for u in used]),
        lambda u: F.forall(u, lambda i: F.get("_vals", i).isNotNull()),
    )
    found = profiles.select("_n", "_vals", F.explode(complete).alias("_slots")).select(
        "_n", "_slots", F.transform("_slots", lambda i: F.get("_vals", i)).alias("_keys")
    )
    combination = wanted.select(F.xxhash64("_slots", "_keys").alias("_hash")).distinct()
    if combination.count() <= BROADCAST_KEYS:
        found = found.withColumn("_hash", F.xxhash64("_slots", "_keys")).join(F.broadcast(combination), "_hash", "left_semi")
    counts = found.groupBy("_slots", "_keys").agg(F.sum("_n").alias("_n"))
    matched = wanted.join(counts, ["_slots", "_keys"]).groupBy("request_id").agg(F.sum("_n").alias("matched"))
    return typed_requests.select("request_id").distinct().join(matched, "request_id", "left").select(
        "request_id", F.coalesce("matched", F.lit(0)).cast("long").alias("matched")
    )


def _day_spans(events: DataFrame, days: Mapping[str, Column]) -> dict[str, tuple[int | None, int | None]]:
    """The first and last day, as days since 1970, that each date field has in the events."""
    if not days:
        return {}
    ends = [f(F.unix_date(c.cast("date"))) for c in days.values() for f in (F.min, F.max)]
    row = events.agg(*[c.alias(f"_{i}") for i, c in enumerate(ends)]).first()
    return {tag: (row[2 * i], row[2 * i + 1]) for i, tag in enumerate(days)}


def _wanted_combinations(
    conditions: DataFrame, tags: Sequence[str], number: Mapping[tuple[str, str], int], spans: Mapping[str, tuple]
) -> DataFrame:
    """``(request_id, _slots, _keys)``: the combinations of values that pass all conditions of a request."""
    one = F.when(F.col("number") == 0, F.lit("0.0")).otherwise(F.col("number").cast("string"))
    equal = F.when(F.col("kind") == "terms", F.array_distinct("terms")).when(F.col("kind") == "numeric", F.array(one))
    tag = F.concat("kind", F.lit(":"), "field")
    aggregates = []
    for i, t in enumerate(tags):
        own = tag == t
        aggregates += [
            F.collect_list(F.when(own, equal)).alias(f"_all{i}"),
            F.count(F.when(own, 1)).alias(f"_conds{i}"),
            F.max(F.when(own, F.col("date_from"))).alias(f"_from{i}"),
            F.min(F.when(own, F.col("date_to"))).alias(f"_to{i}"),
        ]
    rows = conditions.groupBy("request_id").agg(*aggregates)

    def keyed(slot: int, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(slot).alias("slot"), v.cast("string").alias("key")))

    for i, t in enumerate(tags):
        if t in spans:
            low, high = (F.date_from_unix_date(F.lit(day).cast("int")) for day in spans[t])
            first, stop = F.greatest(f"_from{i}", low), F.date_add(F.least(f"_to{i}", high), 1)
            parts = [keyed(number[t, unit], days) for unit, days in _periods(first, stop).items()]
            # Without any date in the events, no range has a match.
            passing = F.when(first < stop, F.concat(*parts)) if spans[t][0] is not None else F.lit(None)
        else:
            every = F.col(f"_all{i}")
            passing = keyed(number[t, ""], F.aggregate(every, F.get(every, F.lit(0)), F.array_intersect))
        # Explode only what passes: a field without a condition keeps the row, one that nothing passes drops it.
        kind = "array<struct<slot:int,key:string>>"
        none = F.array(F.lit(None).cast("struct<slot:int,key:string>"))
        choice = F.when(F.col(f"_conds{i}") == 0, none).otherwise(passing.cast(kind))
        rows = rows.withColumn(f"_c{i}", F.explode(choice)).drop(f"_all{i}", f"_conds{i}", f"_from{i}", f"_to{i}")
    chosen = F.array_compact(F.array(*[f"_c{i}" for i in range(len(tags))]))
    return rows.select("request_id", chosen.alias("_c")).select(
        "request_id", F.col("_c.slot").alias("_slots"), F.col("_c.key").alias("_keys")
    )
