"""Instrument reference data: a people-friendly sheet turned into canonical records and lookups.

The sheet is at trading-line grain: an entity has listings (one per ``alias_b``) and a listing has
trading lines.  A blank cell repeats the value above it.  From the filled sheet come

* canonical records: one per entity, with its identifiers and sorted identifier lists,
* two listing maps per entity, keyed by either alias,
* reverse pointers from each alias to its entity,
* line records under a composite key,

and the lookups that resolve feed aliases against them.  Everything is grouping and equi-joins;
lookups from the event side use :func:`ledgerline.operators.joins.salted_join` so that a very popular
alias does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.transforms import ASCII_WHITESPACE
from ledgerline.operators.copies import merged_events
from ledgerline.operators.joins import salted_join
from ledgerline.operators.sequence import fill_down

VALUE_COLUMNS = [
    "entity_id", "isin", "cusip", "sedol", "alias_b", "alias_a", "market_key", "market", "market_code",
    "market_id", "line_id", "currency",
]

LISTING_STRUCT = "struct<other:string,market:string,code:string,id:string,currency:string,line_ids:array<string>>"


def clean_cell(c: Column) -> Column:
    """Trimmed value; a cell empty after trimming is blank (null)."""
    t = F.btrim(c, F.lit(ASCII_WHITESPACE))
    return F.when(t != "", t)


def filled_sheet(sheet: DataFrame) -> DataFrame:
    """Every sheet row with blank cells filled from the nearest non-blank cell above, per sheet."""
    cleaned = sheet.select("sheet", "row_no", *[clean_cell(F.col(c)).alias(c) for c in VALUE_COLUMNS])
    return fill_down(cleaned, ["sheet"], "row_no", VALUE_COLUMNS)


def trading_lines(filled: DataFrame) -> DataFrame:
    """Filled rows with a line ID; identical rows count once, keeping their first (sheet, row_no)."""
    return (
        filled.where(F.col("line_id").isNotNull())
        .groupBy(*VALUE_COLUMNS)
        .agg(F.min(F.struct("sheet", "row_no")).alias("_first"))
        .select(*VALUE_COLUMNS, F.col("_first.sheet").alias("sheet"), F.col("_first.row_no").alias("row_no"))
    )


def _sorted_set(c: str) -> Column:
    return F.array_sort(F.collect_set(F.col(c)))


def canonical_records(lines: DataFrame) -> DataFrame:
    """One record per entity: smallest isin and cusip, sorted distinct sedols and aliases."""
    return (
        lines.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(
            F.min("isin").alias("isin"),
            F.min("cusip").alias("cusip"),
            _sorted_set("sedol").alias("sedols"),
            _sorted_set("alias_b").alias("alias_b_ids"),
            _sorted_set("alias_a").alias("alias_a_ids"),
        )
    )


def listings(lines: DataFrame) -> DataFrame:
    """One row per (entity, alias_b) listing with its first line's fields and its sorted line IDs."""
    first = F.min_by(
        F.struct("alias_a", "market", "market_code", "market_id", "currency"), F.struct("sheet", "row_no")
    )
    return (
        lines.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id", "alias_b")
        .agg(
            first.alias("_f"),
            F.min(F.struct("sheet", "row_no")).alias("_pos"),
            _sorted_set("line_id").alias("line_ids"),
        )
        .select(
            "entity_id",
            "alias_b",
            F.col("_f.alias_a").alias("alias_a"),
            F.col("_f.market").alias("market"),
            F.col("_f.market_code").alias("code"),
            F.col("_f.market_id").alias("id"),
            F.col("_f.currency").alias("currency"),
            "line_ids",
            "_pos",
        )
    )


def _keyed_map(lst: DataFrame, key: str, other: str, name: str) -> DataFrame:
    value = F.struct(
        F.col(other).alias("other"), "market", "code", "id", "currency", "line_ids"
    ).cast(LISTING_STRUCT)
    entries = (
        lst.where(F.col(key).isNotNull())
        .groupBy("entity_id", key)
        .agg(F.min_by(value, F.col("_pos")).alias("_v"))  # the first listing's entry wins
    )
    return entries.groupBy("entity_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col("_v").alias("v"))))).alias(
            name
        )
    )


def listing_maps(lines: DataFrame) -> DataFrame:
    """Per entity: ``alias_b_map`` (alias_b -> listing) and ``alias_a_map`` (alias_a -> listing)."""
    lst = listings(lines)
    b_map = _keyed_map(lst, "alias_b", "alias_a", "alias_b_map")
    a_map = _keyed_map(lst, "alias_a", "alias_b", "alias_a_map")
    entities = lst.select("entity_id").distinct()
    empty = F.create_map().cast(f"map<string,{LISTING_STRUCT}>")
    return (
        entities.join(b_map, "entity_id", "left")
        .join(a_map, "entity_id", "left")
        .select(
            "entity_id",
            F.coalesce("alias_b_map", empty).alias("alias_b_map"),
            F.coalesce("alias_a_map", empty).alias("alias_a_map"),
        )
    )


def reverse_index(lines: DataFrame) -> DataFrame:
    """Distinct pointers ``(alias_type, alias, entity_id, pointer_key)``; nothing dropped on conflict."""
    unpivoted = lines.where(F.col("entity_id").isNotNull()).select(
        "entity_id",
        F.explode(
            F.array(
                F.struct(F.lit("alias_a").alias("alias_type"), F.col("alias_a").alias("alias")),
                F.struct(F.lit("alias_b").alias("alias_type"), F.col("alias_b").alias("alias")),
            )
        ).alias("p"),
    )
    return (
        unpivoted.select("p.alias_type", "p.alias", "entity_id")
        .where(F.col("alias").isNotNull())
        .distinct()
        .withColumn("pointer_key", F.concat(F.col("alias_type"), F.lit(":"), F.col("alias")))
    )


def line_pointers(lines: DataFrame) -> DataFrame:
    """The reverse index from each alias to the keys of its line records, sorted: ``(alias_type, alias,
    pointer_key, record_keys, line_count)``.  An alias of two entities lists the lines of both."""
    aliases = F.map_from_arrays(
        F.array(F.lit("alias_a"), F.lit("alias_b")), F.array("alias_a", "alias_b")
    )
    keyed = lines.where(F.col("entity_id").isNotNull()).select(
        F.explode(aliases).alias("alias_type", "alias"), record_key().alias("record_key")
    )
    return (
        keyed.where(F.col("alias").isNotNull())
        .groupBy("alias_type", "alias")
        .agg(_sorted_set("record_key").alias("record_keys"))
        .select(
            "alias_type", "alias", F.concat("alias_type", F.lit(":"), "alias").alias("pointer_key"), "record_keys",
            F.size("record_keys").cast("long").alias("line_count"),
        )
    )


def alias_conflicts(pointers: DataFrame) -> DataFrame:
    """Aliases owned by two or more entities."""
    return (
        pointers.groupBy("alias_type", "alias")
        .agg(F.array_sort(F.collect_set("entity_id")).alias("entity_ids"))
        .withColumn("entities", F.size("entity_ids").cast("long"))
        .where(F.col("entities") > 1)
    )


def record_key() -> Column:
    """The key of a line's record."""
    return F.concat(F.lit("ent:"), "entity_id", F.lit(":tl:"), "line_id")


def line_records(lines: DataFrame) -> DataFrame:
    """One flat record per (entity, line) under ``ent:<entity>:tl:<line>``, from its first line."""
    first = F.min_by(
        F.struct("alias_a", "alias_b", "market", "market_id", "currency"), F.struct("sheet", "row_no")
    )
    return (
        lines.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id", "line_id")
        .agg(first.alias("_f"))
        .select(
            record_key().alias("record_key"),
            "entity_id",
            "line_id",
            "_f.alias_a",
            "_f.alias_b",
            "_f.market",
            "_f.market_id",
            "_f.currency",
        )
    )


def export_json(records: DataFrame, maps: DataFrame) -> DataFrame:
    """``entity_id, doc``: each canonical record as one JSON document, nulls written as null."""
    joined = records.join(maps, "entity_id", "left")
    doc = F.struct(
        "isin",
        "cusip",
        F.col("sedols").alias("sedol"),
        "alias_b_ids",
        "alias_a_ids",
        "alias_b_map",
        "alias_a_map",
    )
    return joined.select("entity_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def export_flat(records: DataFrame, maps: DataFrame) -> DataFrame:
    """Each canonical record flat: lists joined by ',' and maps as JSON text."""
    joined = records.join(maps, "entity_id", "left")
    opts = {"ignoreNullFields": "false"}
    return joined.select(
        "entity_id",
        "isin",
        "cusip",
        F.array_join("sedols", ",").alias("sedol"),
        F.array_join("alias_b_ids", ",").alias("alias_b_ids"),
        F.array_join("alias_a_ids", ",").alias("alias_a_ids"),
        F.to_json("alias_b_map", opts).alias("alias_b_map"),
        F.to_json("alias_a_map", opts).alias("alias_a_map"),
    )


def distinct_event_aliases(events: DataFrame, alias_type: str = "alias_a") -> DataFrame:
    """One row per distinct event: ``event_key`` and its trimmed alias (null stays null)."""
    return merged_events(events, [alias_type]).select(
        "event_key", F.btrim(F.col(alias_type), F.lit(ASCII_WHITESPACE)).alias(alias_type)
    )


def lookup_entity(feed: DataFrame, records: DataFrame) -> DataFrame:
    """Each feed row with its entity's canonical record by ``entity_id`` (nulls when unknown)."""
    return feed.join(records, "entity_id", "left")


def resolve_aliases(
    events: DataFrame,
    pointers: DataFrame,
    records: DataFrame,
    maps: DataFrame,
    alias_type: str = "alias_a",
) -> DataFrame:
    """Two hops, alias -> entity -> record and listing; one row per event and owning entity.

    ``alias_type`` is ``alias_a`` or ``alias_b``: the event column looked up and the map read.  The
    reference side is joined first (alias -> entity, isin, listing), so the events join it once, on
    the alias, with hot aliases salted.
    """
    if alias_type not in ("alias_a", "alias_b"):
        raise ValueError("alias_type is alias_a or alias_b")
    other = "alias_b" if alias_type == "alias_a" else "alias_a"
    owners = pointers.where(F.col("alias_type") == alias_type).select(F.col("alias").alias(alias_type), "entity_id")
    listing = F.col(f"{alias_type}_map")[F.col(alias_type)]
    resolved = (
        owners.join(records.select("entity_id", "isin"), "entity_id", "left")
        .join(maps.select("entity_id", f"{alias_type}_map"), "entity_id", "left")
        .select(
            alias_type,
            "entity_id",
            "isin",
            listing["other"].alias(other),
            listing["code"].alias("market_code"),
        )
    )
    ev = distinct_event_aliases(events, alias_type)
    return salted_join(ev, resolved, [alias_type], "left", spread_by=F.xxhash64("event_key")).select(
        "event_key", alias_type, "entity_id", "isin", other, "market_code"
    )


def enrich_with_lines(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct (entity, line) of each event's alias, one to many; unmatched events kept."""
    first = F.min_by(F.struct("market_id", "currency"), F.struct("sheet", "row_no"))
    per_alias = (
        lines.where(F.col("alias_a").isNotNull())
        .groupBy("alias_a", "entity_id", "line_id")
        .agg(first.alias("_f"))
        .select("alias_a", "entity_id", "line_id", "_f.market_id", F.col("_f.currency").alias("line_currency"))
    )
    ev = distinct_event_aliases(events)
    return salted_join(ev, per_alias, ["alias_a"], "left", spread_by=F.xxhash64("event_key")).select(
        "event_key", "alias_a", "entity_id", "line_id", "market_id", "line_currency"
    )


def keyed_scan(records: DataFrame, keys: DataFrame, key_column: str = "alias_a") -> DataFrame:
    """Records whose ``key_column`` is among ``keys``; each record once however often its key occurs.

    A left-semi join: Spark broadcasts the key list when its measured size is small and shuffles
    both sides otherwise; keys are never collected to the driver.
    """
    return records.join(keys.select(key_column).distinct(), key_column, "left_semi")
