"""Event-ordering jobs over trade events: HLC stamping, event IDs, ID range scans, the event store."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import event_ids as E
from ledgerline.functions.transforms import ASCII_WHITESPACE
from ledgerline.operators import hlc as H
from ledgerline.operators.sequence import previous_value, with_position
from ledgerline.session import fresh_output_dir, use_utc
from ledgerline.sources.event_store import read_index, scan_ids, write_store
from ledgerline.sources.tables import read_table

STORE_COLUMNS_FROM_EVENTS = ("event_type", "alias_a", "quantity", "price", "currency", "trade_date")
STORE_COLUMNS = [
    "event_id", "event_key", "publisher_id", "seq", "hlc_ms", "counter", "first_arrived_at", "copies",
    *STORE_COLUMNS_FROM_EVENTS,
]


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "trade_events")


def stamped_events(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return H.stamp(_events(spark, root), extra)


def stamped_publisher(spark: SparkSession, root: str, publisher_hex: str) -> DataFrame:
    """One publisher's stamped events.  Every publisher has a clock of its own, so the others' events
    are left out in the scan without changing an ID."""
    return H.stamp(_events(spark, root).where(F.col("publisher_id") == int(publisher_hex, 16)))


# DuckDB statement of the HLC rule in closed form: H = n + running max(clock * 65536 - n).
_HLC_CTE = """
WITH d AS (SELECT DISTINCT publisher_id, seq, event_key, clock_ms FROM trade_events),
n AS (SELECT *, row_number() OVER (PARTITION BY publisher_id ORDER BY seq) AS rn FROM d),
h AS (SELECT *, rn + max(clock_ms * 65536 - rn) OVER (PARTITION BY publisher_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hv FROM n),
s AS (SELECT publisher_id, seq, event_key, clock_ms, hv // 65536 AS hlc_ms, (hv % 65536)::INTEGER AS counter,
             format('{:012X}-{:04X}-{:04X}-{}', hv // 65536, hv % 65536, publisher_id,
                    upper(left(md5(event_key), 12))) AS event_id FROM h)
"""


def hlc_assign(spark: SparkSession, root: str) -> DataFrame:
    """HLC time and counter of every distinct event, per publisher in seq order."""
    out = H.assign_hlc(H.distinct_events(_events(spark, root)))
    return out.select("publisher_id", "seq", "event_key", "clock_ms", "hlc_ms", "counter")


HLC_ASSIGN_SQL = _HLC_CTE + "SELECT publisher_id, seq, event_key, clock_ms, hlc_ms, counter FROM s"


def event_id_encode(spark: SparkSession, root: str) -> DataFrame:
    """The 35-character event ID of every distinct event."""
    return stamped_events(spark, root).select("event_key", "event_id")


EVENT_ID_ENCODE_SQL = _HLC_CTE + "SELECT event_key, event_id FROM s"


def event_id_decode(spark: SparkSession, root: str) -> DataFrame:
    """The parts recovered from every event ID."""
    ids = stamped_events(spark, root).select("event_id")
    parts = E.decode_event_id(F.col("event_id"))
    return ids.select("event_id", *[c.alias(n) for n, c in parts.items()])


EVENT_ID_DECODE_SQL = _HLC_CTE + (
    "SELECT event_id, hlc_ms, make_timestamp(hlc_ms * 1000) AS event_time, counter, publisher_id,"
    " upper(left(md5(event_key), 12)) AS tie_breaker FROM s"
)


def hlc_total_order(spark: SparkSession, root: str) -> DataFrame:
    """One total order over all publishers' events, by event ID."""
    stamped = stamped_events(spark, root).select("event_key", "event_id", "publisher_id", "hlc_ms", "counter")
    return with_position(stamped, ["event_id"])


HLC_TOTAL_ORDER_SQL = _HLC_CTE + (
    "SELECT event_key, event_id, publisher_id, hlc_ms, counter,"
    " row_number() OVER (ORDER BY event_id) AS position FROM s"
)


def hlc_priority_order(spark: SparkSession, root: str) -> DataFrame:
    """Events ordered so that publisher priority decides ties of equal time and counter."""
    publishers = read_table(spark, root, "publishers")
    prio = H.with_priority_id(stamped_events(spark, root), publishers)
    return with_position(prio.select("event_key", "publisher_id", "priority", "priority_id"), ["priority_id"])


HLC_PRIORITY_ORDER_SQL = _HLC_CTE + """,
p AS (SELECT s.*, coalesce(pb.priority, 15)::INTEGER AS priority FROM s
      LEFT JOIN publishers pb USING (publisher_id)),
q AS (SELECT event_key, publisher_id, priority,
             format('{:012X}-{:04X}-{:04X}-{}', hlc_ms, counter, priority * 4096 + publisher_id % 4096,
                    upper(left(md5(event_key), 12))) AS priority_id FROM p)
SELECT event_key, publisher_id, priority, priority_id, row_number() OVER (ORDER BY priority_id) AS position FROM q
"""

# Parameters of the ID range scans.
BUSIEST_PUBLISHER = "3A5C"
SCAN_DAY = _dt.date(2024, 3, 1)
STORE_DAY = _dt.date(2024, 5, 31)
STORE_IDS = ("018E00000000-0000-0000-000000000000", "018EFFFFFFFF-FFFF-FFFF-FFFFFFFFFFFF")
RANGE_FIRST_DAY, RANGE_LAST_DAY = _dt.date(2023, 6, 1), _dt.date(2023, 6, 30)


def id_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Events of one UTC day, selected by event ID bounds alone."""
    lo, hi = E.day_bounds(SCAN_DAY)
    ids = stamped_events(spark, root).where(F.col("event_id").between(lo, hi))
    return with_position(ids.select("event_key", "event_id", "hlc_ms"), ["event_id"])


ID_TIME_RANGE_SQL = _HLC_CTE + (
    "SELECT event_key, event_id, hlc_ms, row_number() OVER (ORDER BY event_id) AS position FROM s"
    " WHERE hlc_ms >= epoch_ms(TIMESTAMP '2024-03-01') AND hlc_ms < epoch_ms(TIMESTAMP '2024-03-02')"
)


def id_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """One publisher's events, by the publisher field of the ID."""
    ids = stamped_publisher(spark, root, BUSIEST_PUBLISHER)
    return with_position(ids.select("event_key", "event_id"), ["event_id"])


ID_BY_PUBLISHER_SQL = _HLC_CTE + (
    "SELECT event_key, event_id, row_number() OVER (ORDER BY event_id) AS position FROM s"
    " WHERE substring(event_id, 19, 4) = '3A5C'"
)


def id_publisher_range(spark: SparkSession, root: str) -> DataFrame:
    """One publisher's events in a range of days: the ID range plus the publisher field."""
    lo, _ = E.day_bounds(RANGE_FIRST_DAY)
    _, hi = E.day_bounds(RANGE_LAST_DAY)
    eid = F.col("event_id")
    ids = stamped_publisher(spark, root, BUSIEST_PUBLISHER).where(eid.between(lo, hi))
    return with_position(ids.select("event_key", "event_id", "hlc_ms"), ["event_id"])


ID_PUBLISHER_RANGE_SQL = _HLC_CTE + (
    "SELECT event_key, event_id, hlc_ms, row_number() OVER (ORDER BY event_id) AS position FROM s"
    " WHERE substring(event_id, 19, 4) = '3A5C'"
    " AND hlc_ms >= epoch_ms(TIMESTAMP '2023-06-01') AND hlc_ms < epoch_ms(TIMESTAMP '2023-07-01')"
)


def ulid_plain(spark: SparkSession, root: str) -> DataFrame:
    """The simpler time-first ID of every distinct event."""
    distinct = _events(spark, root).select("event_key", "clock_ms").dropDuplicates(["event_key"])
    return distinct.select("event_key", "clock_ms", E.ulid(F.col("clock_ms"), F.col("event_key")).alias("ulid"))


ULID_PLAIN_SQL = (
    "SELECT DISTINCT event_key, clock_ms, format('{:012X}', clock_ms) || upper(left(md5(event_key), 20)) AS ulid"
    " FROM trade_events"
)


def publisher_ids(spark: SparkSession, root: str) -> DataFrame:
    """Publisher IDs derived from site and host name, with collisions flagged."""
    use_utc(spark)
    pubs = read_table(spark, root, "publishers")
    host = F.lower(F.btrim(F.col("host_name"), F.lit(ASCII_WHITESPACE)))
    site = F.regexp_extract(F.col("site_code"), r"(\d+)", 1).cast("int")
    derived = site * 4096 + F.conv(F.substring(F.md5(host.cast("binary")), 1, 3), 16, 10).cast("int")
    rows = pubs.select("publisher_id", "site_code", host.alias("host"), derived.cast("int").alias("derived_id"))
    hosts = rows.where("derived_id is not null").groupBy("derived_id").agg(F.count_distinct("host").alias("_hosts"))
    return rows.join(hosts, "derived_id", "left").select(
        "publisher_id", "site_code", "host", "derived_id", F.coalesce(F.col("_hosts") > 1, F.lit(False)).alias("collides")
    )


PUBLISHER_IDS_SQL = """
WITH h AS (SELECT *, lower(trim(host_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS host
           FROM publishers),
r AS (SELECT publisher_id, site_code, host,
             (regexp_extract(site_code, '(\\d+)', 1)::INTEGER * 4096
              + ('0x' || left(md5(host), 3))::INTEGER)::INTEGER AS derived_id
      FROM h)
SELECT publisher_id, site_code, host, derived_id,
       count(DISTINCT host) OVER (PARTITION BY derived_id) > 1 AS collides FROM r
"""


def publisher_clock_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: how often its clock stood still or went back, and how far ahead HLC ran."""
    stamped = H.assign_hlc(H.distinct_events(_events(spark, root))).drop("_chunk")
    with_prev = previous_value(stamped, ["publisher_id"], "seq", "clock_ms", "_prev")
    drop = F.col("_prev") - F.col("clock_ms")
    per_pub = with_prev.groupBy("publisher_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("clock_ms") == F.col("_prev")).alias("same_ms"),
        F.count_if(F.col("clock_ms") < F.col("_prev")).alias("regressions"),
        F.coalesce(F.max(F.when(drop > 0, drop)), F.lit(0)).cast("long").alias("max_regression_ms"),
        F.max("counter").alias("max_counter"),
        F.max(F.col("hlc_ms") - F.col("clock_ms")).alias("max_lead_ms"),
    )
    pubs = read_table(spark, root, "publishers").select("publisher_id", "site_code")
    return per_pub.join(F.broadcast(pubs), "publisher_id", "left").select(
        "publisher_id", "site_code", "events", "same_ms", "regressions", "max_regression_ms", "max_counter",
        "max_lead_ms",
    )


PUBLISHER_CLOCK_DRIFT_SQL = _HLC_CTE + """,
g AS (SELECT *, lag(clock_ms) OVER (PARTITION BY publisher_id ORDER BY seq) AS prev FROM s)
SELECT g.publisher_id, any_value(pb.site_code) AS site_code, count(*) AS events,
       count(*) FILTER (WHERE clock_ms = prev) AS same_ms,
       count(*) FILTER (WHERE clock_ms < prev) AS regressions,
       coalesce(max(prev - clock_ms) FILTER (WHERE clock_ms < prev), 0) AS max_regression_ms,
       max(counter) AS max_counter, max(hlc_ms - clock_ms) AS max_lead_ms
FROM g LEFT JOIN publishers pb ON pb.publisher_id = g.publisher_id GROUP BY g.publisher_id
"""


_STORE_CTE = """
WITH d AS (SELECT publisher_id, seq, event_key, any_value(clock_ms) AS clock_ms,
                  min(arrived_at) AS first_arrived_at, count(*) AS copies,
                  any_value(event_type) AS event_type, any_value(alias_a) AS alias_a,
                  any_value(quantity) AS quantity, any_value(price) AS price,
                  any_value(currency) AS currency, any_value(trade_date) AS trade_date
           FROM trade_events GROUP BY publisher_id, seq, event_key),
n AS (SELECT *, row_number() OVER (PARTITION BY publisher_id ORDER BY seq) AS rn FROM d),
h AS (SELECT *, rn + max(clock_ms * 65536 - rn) OVER (PARTITION BY publisher_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hv FROM n),
s AS (SELECT *, hv // 65536 AS hlc_ms, (hv % 65536)::INTEGER AS counter,
             format('{:012X}-{:04X}-{:04X}-{}', hv // 65536, hv % 65536, publisher_id,
                    upper(left(md5(event_key), 12))) AS event_id FROM h)
"""


def build_event_store(stamped: DataFrame, store: str, columns: Sequence[str] = STORE_COLUMNS) -> DataFrame:
    """Write stamped events to a new store in ID order, by UTC day, with an index of its files.

    Returns the rows written, with their global ``position``; they are already materialised, so the
    caller doesn't read the store again.
    """
    positioned = with_position(stamped.select(*columns), ["event_id"])
    write_store(positioned, store)
    return positioned


def event_store_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write the event store, then read one day and one range of IDs from it, each in ID order."""
    store = fresh_output_dir(spark, "event_store")
    written = build_event_store(stamped_events(spark, root, STORE_COLUMNS_FROM_EVENTS), store)
    columns = [c for c in STORE_COLUMNS if c != "copies"]
    schema = written.select(*columns).schema
    index = read_index(spark, f"{store}/index")
    selections = {"day": E.day_bounds(STORE_DAY), "range": STORE_IDS}
    scans = [
        scan_ids(index, schema, first, last).select(F.lit(name).alias("selection"), "position", *columns)
        for name, (first, last) in selections.items()
    ]
    return scans[0].unionByName(scans[1]).orderBy("selection", "position")


EVENT_STORE_RANGE_SCAN_SQL = _STORE_CTE + """,
t AS (SELECT 'day' AS selection, * FROM s WHERE hlc_ms // 86400000 = epoch_ms(TIMESTAMP '2024-05-31') // 86400000
      UNION ALL SELECT 'range', * FROM s
      WHERE event_id BETWEEN '018E00000000-0000-0000-000000000000' AND '018EFFFFFFFF-FFFF-FFFF-FFFFFFFFFFFF')
SELECT selection, row_number() OVER (PARTITION BY selection ORDER BY event_id) AS position, event_id, event_key,
       publisher_id, seq, hlc_ms, counter, first_arrived_at, event_type, alias_a, quantity, price, currency, trade_date
FROM t
"""


def event_store_build(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event stamped and written to the event store in ID order."""
    stamped = stamped_events(spark, root, STORE_COLUMNS_FROM_EVENTS)
    store = build_event_store(stamped, fresh_output_dir(spark, "event_store"))
    return store.select(*STORE_COLUMNS, "position")


EVENT_STORE_BUILD_SQL = _STORE_CTE + """
SELECT event_id, event_key, publisher_id, seq, hlc_ms, counter, first_arrived_at, copies, event_type, alias_a,
       quantity, price, currency, trade_date, row_number() OVER (ORDER BY event_id) AS position FROM s
"""
