"""Search-index field definitions flattened into a ``path -> type`` catalog, and compared over versions.

A definition is a JSON document of any depth: field names mapped to objects with ``type``, ``properties``
(child fields) and ``fields`` (sub-fields).  What counts depends on the order of the document, which
Spark's own JSON types don't keep, so an Arrow-batched function walks each definition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Catalog types counted as numeric.
NUMERIC_TYPES = ("integer", "long", "double", "float", "short", "byte", "scaled_float", "half_float")
# Container types, left out of the flattened catalog by default.
CONTAINER_TYPES = ("object", "nested")

FIELDS = "array<struct<path:string,type:string,sub:boolean>>"


def _text(value: Any) -> str:
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return text.encode("utf-8", "replace").decode()  # half of a surrogate pair is no character


def _entries(fields: dict, above: str = "") -> Iterator[tuple[str, str, bool]]:
    """(path, type, is a sub-field) in document order: an entry's own type, its properties, its sub-fields."""
    for name, entry in fields.items():
        if not isinstance(entry, dict):
            continue
        path = above + name
        if isinstance(entry.get("type"), str):
            yield path, entry["type"], False
        if isinstance(entry.get("properties"), dict):
            yield from _entries(entry["properties"], f"{path}.")
        if isinstance(entry.get("fields"), dict):
            for sub, declared in entry["fields"].items():
                if isinstance(declared, dict) and declared.get("type") is not None:
                    yield f"{path}.{sub}", declared["type"], True


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _fields(definition: str | None, containers: bool, subs_only: bool) -> list[dict] | None:
    """The typed paths of one definition, the last type of each; None if it isn't a JSON object."""
    try:
        fields = json.loads(definition or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(fields, dict):
        return None
    found = {}
    for path, kind, sub in _entries(fields):
        if (sub or not subs_only) and (containers or kind not in CONTAINER_TYPES):
            found[_text(path)] = {"path": _text(path), "type": _text(kind), "sub": sub}
    return list(found.values())


def typed_fields(definition: Column, containers: bool = False, subs_only: bool = False) -> Column:
    """The fields of a definition as an array of (path, type, sub), null if it isn't a JSON object."""

    @F.pandas_udf(FIELDS)
    def fields(definitions: pd.Series) -> pd.Series:
        return pd.Series([_fields(d, containers, subs_only) for d in definitions], dtype=object)

    return fields(definition)


def flatten_definitions(
    catalogs: DataFrame,
    definition: str = "definition",
    keys: tuple[str, ...] = ("schema_id", "index_name"),
    include_containers: bool = False,
    subs_only: bool = False,
) -> DataFrame:
    """One row per catalog and path: ``*keys, path, type, sub`` (``sub`` marks entries under ``fields``).

    Names are joined by '.', case and Unicode kept.  Of a key repeated in one JSON object the last value
    counts, and of a path that several entries give (a dotted key beside a nested one) the last type.
    With ``subs_only`` other entries are passed over first.
    """
    fields = typed_fields(F.col(definition), include_containers, subs_only)
    return catalogs.select(*keys, F.inline(fields))


def version_changes(catalogs: DataFrame) -> DataFrame:
    """What each catalog of an index adds, removes or retypes against the one before it.

    ``catalogs`` has ``schema_id`` (unique), ``index_name``, ``version``, ``updated_at`` and ``definition``;
    versions are taken by (version, updated_at, schema_id), those without a JSON object are passed over.
    Returns ``index_name, schema_id, previous_schema_id, path, change, old_type, new_type``.

    Only the versions' numbers are put in order per index; their fields meet by (catalog, path).
    """
    parsed = catalogs.withColumn("fields", typed_fields(F.col("definition"))).where(F.col("fields").isNotNull())
    order = Window.partitionBy("index_name").orderBy("version", "updated_at", "schema_id")
    steps = parsed.select(
        "index_name", "schema_id", F.lag("schema_id").over(order).alias("previous_schema_id")
    ).where(F.col("previous_schema_id").isNotNull())
    types = parsed.select(F.col("schema_id").alias("of"), F.inline("fields")).drop("sub")
    none = F.lit(None).cast("string")
    newer = steps.join(types, F.col("schema_id") == F.col("of")).withColumns({"old_type": none, "new_type": F.col("type")})
    older = steps.join(types, F.col("previous_schema_id") == F.col("of")).withColumns({"old_type": F.col("type"), "new_type": none})
    both = newer.unionByName(older).groupBy("index_name", "schema_id", "previous_schema_id", "path").agg(
        F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type")
    )
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("retyped")
    return both.where(~F.col("old_type").eqNullSafe(F.col("new_type"))).select(
        "index_name", "schema_id", "previous_schema_id", "path", change.alias("change"), "old_type", "new_type"
    )


def field_types(
    requests: DataFrame, catalog: DataFrame, field: str = "field", schema: str = "schema_id"
) -> DataFrame:
    """Each request row with ``type``, its field's catalog type (null when unknown); exact match."""
    cat = catalog.select(F.col(schema).alias("_schema"), F.col("path").alias("_path"), "type")
    joined = requests.join(
        cat, (requests[schema] == cat["_schema"]) & (requests[field] == cat["_path"]), "left"
    )
    return joined.drop("_schema", "_path")


def is_numeric(type_col: Column) -> Column:
    """True for the numeric catalog types; false for others and for unknown paths (never null)."""
    return F.coalesce(type_col.isin(*NUMERIC_TYPES), F.lit(False))
