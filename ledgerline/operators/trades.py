"""Trade events as one clean table: each event once, normalised, its listing alias resolved.

An alias is looked up in a table with one row per alias, however many entities own it, so a lookup never
multiplies events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.copies import first_known
from ledgerline.operators.joins import salted_join
from ledgerline.operators.refdata import clean_cell

#: Event columns that the clean table is made from, besides the stamp.
RAW_COLUMNS = ["event_type", "account", "side", "quantity", "price", "currency", "trade_date", "payload", "alias_a"]


def alias_owners(pointers: DataFrame) -> DataFrame:
    """``(alias_a, owners, entity_id)``: how many entities own each alias, and the owner if it is one."""
    owned = pointers.where(F.col("alias_type") == "alias_a").groupBy(F.col("alias").alias("alias_a")).agg(
        F.count_distinct("entity_id").alias("owners"), F.min("entity_id").alias("entity_id")
    )
    return owned.withColumn("entity_id", F.when(F.col("owners") == 1, F.col("entity_id")))


def alias_status(alias: Column, owners: Column) -> Column:
    """``missing``, ``unknown``, ``ambiguous`` (owned by several) or ``resolved``."""
    return (
        F.when(alias.isNull(), "missing").when(owners.isNull(), "unknown").when(owners > 1, "ambiguous").otherwise("resolved")
    )


def unify_events(stamped: DataFrame, pointers: DataFrame, records: DataFrame) -> DataFrame:
    """Stamped events (with ``RAW_COLUMNS``) normalised and resolved to their instrument's entity.

    Text is trimmed and empty text becomes null; types and currencies are upper-cased.  ``venue`` and
    ``broker`` come from the payload, null where it isn't a JSON object or doesn't have them.  The entity
    and its identifiers are given where exactly one entity owns the alias.
    """
    owners = alias_owners(pointers).join(records.select("entity_id", "isin", "cusip"), "entity_id", "left")
    payload = F.try_parse_json("payload")
    clean = stamped.select(
        "event_id", "event_key", "hlc_ms", F.upper(clean_cell(F.col("event_type"))).alias("event_type"),
        clean_cell(F.col("account")).alias("account"), "side", "quantity", "price",
        F.upper(clean_cell(F.col("currency"))).alias("currency"), "trade_date",
        F.try_variant_get(payload, "$.venue", "string").alias("venue"),
        F.try_variant_get(payload, "$.broker", "string").alias("broker"), clean_cell(F.col("alias_a")).alias("alias_a"),
    )
    found = salted_join(clean, owners, ["alias_a"], "left", spread_by=F.xxhash64("event_key"))
    return found.select(
        *clean.columns, alias_status(F.col("alias_a"), F.col("owners")).alias("alias_status"), "entity_id", "isin", "cusip"
    )


def alias_quality(events: DataFrame, pointers: DataFrame) -> DataFrame:
    """Per UTC day of the events' clocks, how many events have an alias that is missing, unknown, owned by
    several entities or resolved.  Events are counted per day and alias before any lookup."""
    day = F.to_date(F.timestamp_millis(F.any_value("clock_ms"))).alias("day")
    merged = events.groupBy("event_key").agg(day, first_known("alias_a"))
    counts = merged.groupBy("day", clean_cell(F.col("alias_a")).alias("alias_a")).agg(F.count(F.lit(1)).alias("events"))
    found = counts.join(alias_owners(pointers), "alias_a", "left")
    found = found.withColumn("status", alias_status(F.col("alias_a"), F.col("owners")))
    kinds = ["missing", "unknown", "ambiguous", "resolved"]
    of_kind = lambda kind: F.sum(F.when(F.col("status") == kind, F.col("events")).otherwise(0))
    days = found.groupBy("day").agg(F.sum("events").alias("events"), *[of_kind(k).alias(k) for k in kinds])
    return days.select("*", *[(F.col(k) / F.col("events")).alias(f"{k}_share") for k in kinds[:3]])
