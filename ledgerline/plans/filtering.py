"""Filtering and field-catalog jobs over trade events, filter requests and field catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import catalog as C
from ledgerline.operators import filters as FL
from ledgerline.session import checkpoint_root, use_utc
from ledgerline.sources.tables import read_table


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# ---------------------------------------------------------------- time criteria on arrivals


def filter_before(spark: SparkSession, root: str) -> DataFrame:
    """Events that arrived strictly before 1728000000 (UTC epoch seconds)."""
    events = _table(spark, root, "trade_events")
    crit = {"type": "Before", "field": "arrived_at", "cutoffValue": 1728000000}
    return FL.apply_criteria(events, [crit]).select("event_key", "arrived_at")


FILTER_BEFORE_SQL = "SELECT event_key, arrived_at FROM trade_events WHERE arrived_at < to_timestamp(1728000000)"


def filter_after(spark: SparkSession, root: str) -> DataFrame:
    """Events that arrived strictly after 1700000000."""
    events = _table(spark, root, "trade_events")
    crit = {"type": "After", "field": "arrived_at", "cutoffValue": 1700000000}
    return FL.apply_criteria(events, [crit]).select("event_key", "arrived_at")


FILTER_AFTER_SQL = "SELECT event_key, arrived_at FROM trade_events WHERE arrived_at > to_timestamp(1700000000)"


def filter_between(spark: SparkSession, root: str) -> DataFrame:
    """Events that arrived from 1600000000 to 1650000000, both ends included."""
    events = _table(spark, root, "trade_events")
    crit = {"type": "Between", "field": "arrived_at", "startValue": 1600000000, "endValue": 1650000000}
    return FL.apply_criteria(events, [crit]).select("event_key", "arrived_at")


FILTER_BETWEEN_SQL = (
    "SELECT event_key, arrived_at FROM trade_events"
    " WHERE arrived_at BETWEEN to_timestamp(1600000000) AND to_timestamp(1650000000)"
)

# ---------------------------------------------------------------- typed values on one column


def filter_terms(spark: SparkSession, root: str) -> DataFrame:
    """Events whose currency is one of the terms in 'EUR, ,USD '."""
    events = _table(spark, root, "trade_events")
    return events.where(FL.terms_predicate(events, "currency", "EUR, ,USD ")).select("event_key", "currency")


FILTER_TERMS_SQL = "SELECT event_key, currency FROM trade_events WHERE currency IN ('EUR', 'USD')"


def filter_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Events whose quantity equals '  100 '."""
    events = _table(spark, root, "trade_events")
    return events.where(FL.numeric_predicate(events, "quantity", "  100 ")).select("event_key", "quantity")


FILTER_NUMERIC_SQL = "SELECT event_key, quantity FROM trade_events WHERE quantity = 100.0"


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Events traded from 2023-01-01 to 2023-03-31 inclusive."""
    events = _table(spark, root, "trade_events")
    pred = FL.date_range_predicate(events, "trade_date", " 2023-01-01 ,  2023-03-31 ")
    return events.where(pred).select("event_key", "trade_date")


FILTER_DATE_RANGE_SQL = (
    "SELECT event_key, trade_date FROM trade_events WHERE trade_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'"
)

# ---------------------------------------------------------------- filter requests


def filter_run_mode(spark: SparkSession, root: str) -> DataFrame:
    """Each request's run mode decoded; anything but the exact texts is invalid."""
    requests = _table(spark, root, "filter_requests")
    per_request = requests.groupBy("request_id").agg(F.min("run_mode").alias("run_mode"))
    mode = FL.run_mode_column(F.col("run_mode"))
    return per_request.select("request_id", "run_mode", mode.alias("mode"), mode.isNotNull().alias("valid"))


FILTER_RUN_MODE_SQL = (
    "SELECT request_id, min(run_mode) AS run_mode,"
    " CASE WHEN min(run_mode) IN ('filtered', 'unfiltered') THEN min(run_mode) END AS mode,"
    " coalesce(min(run_mode) IN ('filtered', 'unfiltered'), false) AS valid"
    " FROM filter_requests GROUP BY request_id"
)

VALUES_COLUMNS = [
    "request_id", "cond_no", "kind", "field", "terms", "is_list", "number", "date_from", "date_to", "error",
]


def filter_values_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every request row with a kind, its raw value parsed into typed values or an error."""
    requests = _table(spark, root, "filter_requests").where(F.col("kind").isNotNull())
    return FL.parse_requests(requests).select(*VALUES_COLUMNS)


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
FILTER_VALUES_PARSE_SQL = f"""
WITH r AS (
  SELECT *, trim(raw, {_WS}) AS t,
         [trim(x, {_WS}) for x in string_split(raw, ',')] AS parts
  FROM filter_requests WHERE kind IS NOT NULL
), e AS (
  SELECT *,
    CASE kind
      WHEN 'terms' THEN CASE WHEN raw IS NULL THEN 'Missing value for field: ' || field
                             WHEN t = '' THEN 'Invalid value for field ' || field END
      WHEN 'numeric' THEN CASE WHEN raw IS NULL THEN 'Missing value for field ' || field
                               WHEN t = '' THEN 'Invalid value for field ' || field
                               WHEN NOT regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                                 THEN 'Expected a numeric value for field: ' || field END
      WHEN 'dates' THEN CASE WHEN raw IS NULL THEN 'Missing value for field: ' || field
                             WHEN len(parts) <> 2
                               OR NOT regexp_full_match(parts[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                               OR NOT regexp_full_match(parts[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                               OR try_strptime(parts[1], '%Y-%m-%d') IS NULL
                               OR try_strptime(parts[2], '%Y-%m-%d') IS NULL
                               THEN 'Expected two comma-separated date values for ' || field END
      ELSE 'Unknown value kind for field ' || field END AS error
  FROM r
)
SELECT request_id, cond_no, kind, field,
  CASE WHEN kind = 'terms' AND error IS NULL THEN
    [y for y in [replace(x, '*', ',') for x in parts] if y <> ''] END AS terms,
  CASE WHEN kind = 'terms' AND error IS NULL THEN
    contains(raw, ',') OR len([y for y in [replace(x, '*', ',') for x in parts] if y <> '']) > 1
  END AS is_list,
  CASE WHEN kind = 'numeric' AND error IS NULL THEN t::DOUBLE END AS number,
  CASE WHEN kind = 'dates' AND error IS NULL THEN parts[1]::DATE END AS date_from,
  CASE WHEN kind = 'dates' AND error IS NULL THEN parts[2]::DATE END AS date_to,
  error
FROM e
"""


def filter_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Every request applied to trade events, values parsed by catalog type; matches counted."""
    requests = _table(spark, root, "filter_requests")
    events = _table(spark, root, "trade_events")
    catalog = C.flatten_definitions(_table(spark, root, "field_catalogs"))
    return match_requests(requests, catalog, events)


def match_requests(requests: DataFrame, catalog: DataFrame, events: DataFrame) -> DataFrame:
    """``request_id, valid, matched`` for a table of filter requests against ``events``."""
    typed = C.field_types(requests.drop("kind"), catalog)
    kind = F.when(F.col("field").isin(*events.columns), FL.kind_for_type(F.col("type")))
    parsed = FL.parse_requests(typed.withColumn("kind", kind))
    # The typed requests feed several branches below; materialise them once so the catalog walk is
    # neither re-planned nor re-run per branch.
    checkpoint_root(requests.sparkSession)
    parsed = parsed.checkpoint(eager=True)
    cond_ok = F.col("kind").isNotNull() & F.col("error").isNull()
    per_request = parsed.groupBy("request_id").agg(
        F.bool_and(cond_ok).alias("_conds_ok"), F.min("run_mode").alias("run_mode")
    )
    mode = FL.run_mode_column(F.col("run_mode"))
    verdicts = per_request.select(
        "request_id", (F.col("_conds_ok") & mode.isNotNull()).alias("valid"), mode.alias("_mode")
    )
    filtered = verdicts.where(F.col("valid") & (F.col("_mode") == "filtered")).select("request_id")
    conds = parsed.join(filtered, "request_id", "left_semi")
    # The (field, kind) pairs in use: a handful of event columns, so a bounded collect.
    fields = [(r["field"], r["kind"]) for r in conds.select("field", "kind").distinct().collect()]
    total = events.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    out = verdicts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")
    if fields:
        counts = FL.count_request_matches(conds, events, sorted(fields))
        out = out.join(counts, "request_id", "left")
    else:
        out = out.withColumn("matched", F.lit(None).cast("long"))
    matched = (
        F.when(~F.col("valid"), F.lit(None))
        .when(F.col("_mode") == "unfiltered", F.col("_total"))
        .otherwise(F.coalesce(F.col("matched"), F.lit(0)))
        .cast("long")
    )
    return out.select("request_id", "valid", matched.alias("matched"))


# ---------------------------------------------------------------- field catalog


def catalog_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog flattened to one row per path and type, sub-fields included, containers left out."""
    flat = C.flatten_definitions(_table(spark, root, "field_catalogs"))
    return flat.select("schema_id", "index_name", "path", "type")


def catalog_subfields(spark: SparkSession, root: str) -> DataFrame:
    """Only the sub-fields declared under ``fields`` entries."""
    flat = C.flatten_definitions(_table(spark, root, "field_catalogs"), include_containers=True, subs_only=True)
    return flat.select("schema_id", "path", "type")


def _typed_requests(spark: SparkSession, root: str) -> DataFrame:
    catalog = C.flatten_definitions(_table(spark, root, "field_catalogs"))
    return C.field_types(_table(spark, root, "filter_requests"), catalog)


def catalog_field_type(spark: SparkSession, root: str) -> DataFrame:
    """Each filter condition's field type in its schema's catalog (null when unknown)."""
    return _typed_requests(spark, root).select("request_id", "cond_no", "field", "type")


def catalog_is_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Whether each filter condition's field is numeric in its catalog."""
    typed = _typed_requests(spark, root)
    return typed.select("request_id", "cond_no", "field", C.is_numeric(F.col("type")).alias("is_numeric"))


def catalog_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """The fields that each new version of an index's catalog adds, removes or retypes."""
    return C.version_changes(_table(spark, root, "field_catalogs"))
