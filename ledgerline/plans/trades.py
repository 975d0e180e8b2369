"""Jobs that clean, resolve, match and reconcile trade events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import feeds as FD
from ledgerline.operators import reconciliation as C
from ledgerline.operators import refdata as R
from ledgerline.operators import settlements as S
from ledgerline.operators import trades as T
from ledgerline.plans.events import build_event_store, stamped_events
from ledgerline.plans.feeds import feed_tables, run_feeds
from ledgerline.plans.refdata import REVERSE_INDEX_SQL as _POINTERS_SQL, trading_lines
from ledgerline.session import fresh_output_dir, use_utc
from ledgerline.sources.tables import read_table

#: Settlements before this instant teach the fail model; those from it on are scored.
LEARN_BEFORE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)

UNIFIED_COLUMNS = [
    "event_id", "event_key", "event_type", "account", "side", "quantity", "price", "currency", "trade_date", "venue",
    "broker", "alias_a", "alias_status", "entity_id", "isin", "cusip",
]


def unified_trade_events(spark: SparkSession, root: str) -> DataFrame:
    """Every trade event once, identified, normalised and resolved, written by UTC day in ID order."""
    lines = trading_lines(spark, root, materialise=True)
    stamped = stamped_events(spark, root, tuple(T.RAW_COLUMNS))
    unified = T.unify_events(stamped, R.reverse_index(lines), R.canonical_records(lines))
    store = fresh_output_dir(spark, "unified_trade_events")
    return build_event_store(unified, store, [*UNIFIED_COLUMNS, "hlc_ms"]).select(*UNIFIED_COLUMNS)


_SPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_OWNERS_CTE = f"""
WITH pointers AS ({_POINTERS_SQL}),
owners AS (SELECT alias AS alias_a, count(DISTINCT entity_id) AS owners, min(entity_id) AS entity_id
           FROM pointers WHERE alias_type = 'alias_a' GROUP BY alias),
known AS (SELECT event_key, any_value(clock_ms) AS clock_ms, nullif(trim(arg_min(alias_a, arrived_at), {_SPACE}), '') AS alias_a
          FROM trade_events GROUP BY event_key)
"""


def alias_resolution_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the shares of trade events whose alias is missing, unknown or owned by several entities."""
    use_utc(spark)
    pointers = R.reverse_index(trading_lines(spark, root))
    return T.alias_quality(read_table(spark, root, "trade_events"), pointers)


ALIAS_RESOLUTION_QUALITY_SQL = _OWNERS_CTE + """,
j AS (SELECT make_timestamp(clock_ms * 1000)::DATE AS day, k.alias_a, owners FROM known k LEFT JOIN owners USING (alias_a)),
c AS (SELECT day, count(*) AS events, count(*) FILTER (WHERE alias_a IS NULL) AS missing,
             count(*) FILTER (WHERE alias_a IS NOT NULL AND owners IS NULL) AS unknown,
             count(*) FILTER (WHERE owners > 1) AS ambiguous, count(*) FILTER (WHERE owners = 1) AS resolved
      FROM j GROUP BY day)
SELECT *, missing / events AS missing_share, unknown / events AS unknown_share, ambiguous / events AS ambiguous_share
FROM c
"""


def cash_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per account, currency and day, the cash that trades should have moved against the cash reported."""
    tables = feed_tables(spark, root)
    return C.reconcile(C.cash_movements(FD.clean_rows(run_feeds(tables).rows), tables.sources))


def settlement_matching(spark: SparkSession, root: str) -> DataFrame:
    """Settlement instructions with their confirmations and fails, and what is still open on either side."""
    use_utc(spark)
    return S.match_settlements(read_table(spark, root, "trade_events"))


def settlement_fail_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance of failing for every later settlement, learnt from the earlier ones."""
    use_utc(spark)
    return S.fail_probabilities(read_table(spark, root, "trade_events"), LEARN_BEFORE)
