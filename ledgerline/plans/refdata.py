"""Reference-data jobs: the instrument sheet filled, rolled up, exported, and resolved from events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import refdata as R
from ledgerline.session import checkpoint_root, fresh_output_dir, use_utc
from ledgerline.sources.keyed import write_keyed
from ledgerline.sources.tables import read_table


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "instrument_lines")


def trading_lines(spark: SparkSession, root: str, materialise: bool = False) -> DataFrame:
    """The filled trading lines; ``materialise`` checkpoints them for jobs that derive several tables."""
    lines = R.trading_lines(R.filled_sheet(_sheet(spark, root)))
    if materialise:
        checkpoint_root(spark)
        lines = lines.checkpoint(eager=True)
    return lines


_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_VALS = R.VALUE_COLUMNS
_FILLED_CTE = (
    "WITH c AS (SELECT sheet, row_no, "
    + ", ".join(f"nullif(trim({c}, {_WS}), '') AS {c}" for c in _VALS)
    + " FROM instrument_lines),\nf AS (SELECT sheet, row_no, "
    + ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY sheet ORDER BY row_no ROWS UNBOUNDED PRECEDING) AS {c}"
        for c in _VALS
    )
    + " FROM c),\nl AS (SELECT "
    + ", ".join(_VALS)
    + ", min((sheet, row_no)) AS pos FROM f WHERE line_id IS NOT NULL GROUP BY ALL)\n"
)


def fill_down(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row with blank cells filled from above, per sheet in row order."""
    return R.filled_sheet(_sheet(spark, root)).select("sheet", "row_no", *_VALS)


FILL_DOWN_SQL = _FILLED_CTE + "SELECT sheet, row_no, " + ", ".join(_VALS) + " FROM f"


def canonical_record(spark: SparkSession, root: str) -> DataFrame:
    """One canonical record per entity."""
    return R.canonical_records(trading_lines(spark, root))


CANONICAL_RECORD_SQL = _FILLED_CTE + """
SELECT entity_id, min(isin) AS isin, min(cusip) AS cusip,
       list_sort(list_distinct(list(sedol))) AS sedols,
       list_sort(list_distinct(list(alias_b))) AS alias_b_ids,
       list_sort(list_distinct(list(alias_a))) AS alias_a_ids
FROM l WHERE entity_id IS NOT NULL GROUP BY entity_id
"""


def listing_maps(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, the listing maps keyed by alias_b and by alias_a."""
    return R.listing_maps(trading_lines(spark, root))


_LISTING_VALUE = "{{'other': {other}, 'market': market, 'code': code, 'id': id, 'currency': currency, 'line_ids': line_ids}}"
LISTING_MAPS_SQL = _FILLED_CTE + f""",
lst AS (SELECT entity_id, alias_b, arg_min(alias_a, pos) AS a, arg_min(market, pos) AS market,
               arg_min(market_code, pos) AS code, arg_min(market_id, pos) AS id, arg_min(currency, pos) AS currency,
               list_sort(list_distinct(list(line_id))) AS line_ids, min(pos) AS p
        FROM l WHERE entity_id IS NOT NULL GROUP BY entity_id, alias_b),
bv AS (SELECT entity_id, alias_b AS k, arg_min({_LISTING_VALUE.format(other='a')}, p) AS v
       FROM lst WHERE alias_b IS NOT NULL GROUP BY entity_id, alias_b),
av AS (SELECT entity_id, a AS k, arg_min({_LISTING_VALUE.format(other='alias_b')}, p) AS v
       FROM lst WHERE a IS NOT NULL GROUP BY entity_id, a),
bm AS (SELECT entity_id, map_from_entries(list((k, v) ORDER BY k)) AS alias_b_map FROM bv GROUP BY entity_id),
am AS (SELECT entity_id, map_from_entries(list((k, v) ORDER BY k)) AS alias_a_map FROM av GROUP BY entity_id)
SELECT e.entity_id, bm.alias_b_map, am.alias_a_map
FROM (SELECT DISTINCT entity_id FROM lst) e LEFT JOIN bm USING (entity_id) LEFT JOIN am USING (entity_id)
"""


def reverse_index(spark: SparkSession, root: str) -> DataFrame:
    """Pointers from each alias to the entity owning it."""
    return R.reverse_index(trading_lines(spark, root))


REVERSE_INDEX_SQL = _FILLED_CTE + """
SELECT DISTINCT alias_type, alias, entity_id, alias_type || ':' || alias AS pointer_key FROM (
  SELECT 'alias_a' AS alias_type, alias_a AS alias, entity_id FROM l
  UNION ALL SELECT 'alias_b', alias_b, entity_id FROM l)
WHERE alias IS NOT NULL AND entity_id IS NOT NULL
"""


def alias_line_pointers(spark: SparkSession, root: str) -> DataFrame:
    """Write the pointers from each alias to its line records under their keys, and read them back."""
    path = fresh_output_dir(spark, "line_pointers")
    write_keyed(R.line_pointers(trading_lines(spark, root)), "pointer_key", path)
    return spark.read.parquet(path).drop("bucket")


ALIAS_LINE_POINTERS_SQL = _FILLED_CTE + """
SELECT alias_type, alias, alias_type || ':' || alias AS pointer_key, list_sort(list_distinct(list(record_key))) AS record_keys,
       count(DISTINCT record_key) AS line_count
FROM (SELECT 'alias_a' AS alias_type, alias_a AS alias, 'ent:' || entity_id || ':tl:' || line_id AS record_key FROM l
      UNION ALL SELECT 'alias_b', alias_b, 'ent:' || entity_id || ':tl:' || line_id FROM l)
WHERE alias IS NOT NULL AND record_key IS NOT NULL GROUP BY alias_type, alias
"""


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Aliases that point to more than one entity."""
    return R.alias_conflicts(R.reverse_index(trading_lines(spark, root)))


ALIAS_CONFLICTS_SQL = _FILLED_CTE + """
SELECT alias_type, alias, list_sort(list_distinct(list(entity_id))) AS entity_ids,
       count(DISTINCT entity_id) AS entities FROM (
  SELECT 'alias_a' AS alias_type, alias_a AS alias, entity_id FROM l
  UNION ALL SELECT 'alias_b', alias_b, entity_id FROM l)
WHERE alias IS NOT NULL AND entity_id IS NOT NULL
GROUP BY alias_type, alias HAVING count(DISTINCT entity_id) > 1
"""


def line_records(spark: SparkSession, root: str) -> DataFrame:
    """One flat record per entity and trading line."""
    return R.line_records(trading_lines(spark, root))


LINE_RECORDS_SQL = _FILLED_CTE + """
SELECT 'ent:' || entity_id || ':tl:' || line_id AS record_key, entity_id, line_id,
       arg_min(alias_a, pos) AS alias_a, arg_min(alias_b, pos) AS alias_b, arg_min(market, pos) AS market,
       arg_min(market_id, pos) AS market_id, arg_min(currency, pos) AS currency
FROM l WHERE entity_id IS NOT NULL GROUP BY entity_id, line_id
"""


def canonical_export_json(spark: SparkSession, root: str) -> DataFrame:
    """Each canonical record as one JSON document."""
    lines = trading_lines(spark, root, materialise=True)
    return R.export_json(R.canonical_records(lines), R.listing_maps(lines))


def canonical_export_flat(spark: SparkSession, root: str) -> DataFrame:
    """Each canonical record flat, lists comma-joined and maps as JSON text."""
    lines = trading_lines(spark, root, materialise=True)
    return R.export_flat(R.canonical_records(lines), R.listing_maps(lines))


def lookup_alias(spark: SparkSession, root: str) -> DataFrame:
    """Each trade event's alias resolved to its entity's record and listing, in two hops."""
    lines = trading_lines(spark, root, materialise=True)
    events = read_table(spark, root, "trade_events")
    return R.resolve_aliases(events, R.reverse_index(lines), R.canonical_records(lines), R.listing_maps(lines))


LOOKUP_ALIAS_SQL = _FILLED_CTE + """,
pt AS (SELECT DISTINCT alias_a, entity_id FROM l WHERE alias_a IS NOT NULL AND entity_id IS NOT NULL),
rec AS (SELECT entity_id, min(isin) AS isin FROM l WHERE entity_id IS NOT NULL GROUP BY entity_id),
lst AS (SELECT entity_id, alias_b, arg_min(alias_a, pos) AS first_alias_a, arg_min(market_code, pos) AS code,
               min(pos) AS p
        FROM l WHERE entity_id IS NOT NULL GROUP BY entity_id, alias_b),
amap AS (SELECT entity_id, first_alias_a AS alias_a, arg_min(alias_b, p) AS alias_b, arg_min(code, p) AS market_code
         FROM lst WHERE first_alias_a IS NOT NULL GROUP BY entity_id, first_alias_a),
ev AS (SELECT event_key, trim(any_value(alias_a), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS alias_a
       FROM trade_events GROUP BY event_key)
SELECT ev.event_key, ev.alias_a, pt.entity_id, rec.isin, amap.alias_b, amap.market_code
FROM ev LEFT JOIN pt ON ev.alias_a = pt.alias_a
LEFT JOIN rec ON rec.entity_id = pt.entity_id
LEFT JOIN amap ON amap.entity_id = pt.entity_id AND amap.alias_a = ev.alias_a
"""


def enrich_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every trading line of each trade event's listing alias, one to many."""
    events = read_table(spark, root, "trade_events")
    return R.enrich_with_lines(events, trading_lines(spark, root))


ENRICH_LINES_SQL = _FILLED_CTE + """,
pa AS (SELECT alias_a, entity_id, line_id, arg_min(market_id, pos) AS market_id,
              arg_min(currency, pos) AS line_currency
       FROM l WHERE alias_a IS NOT NULL GROUP BY alias_a, entity_id, line_id),
ev AS (SELECT event_key, trim(any_value(alias_a), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS alias_a
       FROM trade_events GROUP BY event_key)
SELECT ev.event_key, ev.alias_a, pa.entity_id, pa.line_id, pa.market_id, pa.line_currency
FROM ev LEFT JOIN pa ON ev.alias_a = pa.alias_a
"""


def keyed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Line records for the listing aliases that trade events mention."""
    records = R.line_records(trading_lines(spark, root))
    events = read_table(spark, root, "trade_events")
    keys = events.select(R.clean_cell(F.col("alias_a")).alias("alias_a")).where(F.col("alias_a").isNotNull())
    return R.keyed_scan(records, keys).select("record_key", "entity_id", "line_id", "alias_a", "currency")


KEYED_SCAN_SQL = LINE_RECORDS_SQL.replace(
    "SELECT 'ent:'", "SELECT record_key, entity_id, line_id, alias_a, currency FROM (SELECT 'ent:'"
) + """) r WHERE alias_a IN (SELECT trim(alias_a, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))
                        FROM trade_events WHERE alias_a IS NOT NULL)
"""


def refdata_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write all reference outputs; return per-entity counts and conflicts."""
    return build_reference_data(_sheet(spark, root), fresh_output_dir(spark, "refdata"))


def build_reference_data(sheet: DataFrame, out_root: str) -> DataFrame:
    """Write canonical records, both alias maps, reverse pointers, line records and alias conflicts
    under ``out_root``, each keyed for lookup, and return one summary row per entity."""
    checkpoint_root(sheet.sparkSession)
    lines = R.trading_lines(R.filled_sheet(sheet)).checkpoint(eager=True)
    records = R.canonical_records(lines)
    maps = R.listing_maps(lines)
    pointers = R.reverse_index(lines)
    conflicts = R.alias_conflicts(pointers)
    records.join(maps, "entity_id", "left").write.mode("errorifexists").parquet(f"{out_root}/canonical")
    pointers.write.mode("errorifexists").partitionBy("alias_type").parquet(
        f"{out_root}/pointers"
    )
    R.line_records(lines).write.mode("errorifexists").parquet(f"{out_root}/line_records")
    conflicts.write.mode("errorifexists").parquet(f"{out_root}/alias_conflicts")

    counts = lines.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count_distinct("alias_b").alias("listings"),
        F.count_distinct("line_id").alias("lines"),
        F.count_distinct("alias_a").alias("aliases"),
    )
    conflicted = (
        conflicts.where(F.col("alias_type") == "alias_a")
        .select(F.explode("entity_ids").alias("entity_id"), "alias")
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("conflicts"))
    )
    return (
        records.join(counts, "entity_id")
        .join(conflicted, "entity_id", "left")
        .select(
            "entity_id",
            "isin",
            "cusip",
            "sedols",
            "listings",
            "lines",
            "aliases",
            F.coalesce("conflicts", F.lit(0)).cast("long").alias("conflicts"),
        )
    )


REFDATA_BUILD_SQL = _FILLED_CTE + """,
pt AS (SELECT DISTINCT alias_a AS alias, entity_id FROM l WHERE alias_a IS NOT NULL AND entity_id IS NOT NULL),
cf AS (SELECT alias FROM pt GROUP BY alias HAVING count(DISTINCT entity_id) > 1)
SELECT entity_id, min(isin) AS isin, min(cusip) AS cusip, list_sort(list_distinct(list(sedol))) AS sedols,
       count(DISTINCT alias_b) AS listings, count(DISTINCT line_id) AS lines, count(DISTINCT alias_a) AS aliases,
       (SELECT count(*) FROM pt WHERE pt.entity_id = l.entity_id AND pt.alias IN (SELECT alias FROM cf)) AS conflicts
FROM l WHERE entity_id IS NOT NULL GROUP BY entity_id
"""
