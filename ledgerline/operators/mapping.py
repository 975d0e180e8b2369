"""Declarative record mapping: rules reshape flat rows into nested ones.

A rule is a mapping with the keys

* ``from``       a top-level source column (exact case), or
* ``value``      a constant, with an optional ``type`` (string, int, integer, long, double, float,
                 boolean, bool; the name ignores case and defaults to string),
* ``transform``  an optional transform (see :mod:`ledgerline.functions.transforms`), with an optional
                 ``args`` list,
* ``to``         one dotted target path or a list of them.

Rules apply in order to a tree of ``name -> column`` seeded from the input schema.  Later rules see
what earlier ones wrote.  Writing ``a.b`` into an existing struct ``a`` keeps its other fields and
their order and appends new ones; a null struct becomes a struct of null fields plus the new value.
When several rules write one target, the last wins.  When one rule writes a path and another a scalar
on its prefix, the nested target wins whatever the order, and the scalar write is dropped.  Both
cases warn.  The whole rule set renders as **one** ``select``: no shuffle, no per-rule re-analysis.

Lenient mode (the default) skips rules whose source is not an input column or whose keys do not
combine, with one warning naming them.  Strict mode raises instead, and lets a rule read a column an
earlier rule made.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.transforms import (
    plain_number,
    TransformError,
    Typed,
    apply_transform,
    parse_transform,
)


class MappingError(ValueError):
    """A rule set that cannot be applied."""


class MappingWarning(UserWarning):
    """A rule was skipped or overridden."""


# Constant type names (lower-cased) and the Spark type each gives.
CONSTANT_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
}

_INT_RANGE = (-(2**31), 2**31 - 1)
_LONG_RANGE = (-(2**63), 2**63 - 1)


def constant_literal(value: Any, type_name: str | None) -> Typed:
    """Parse a constant as its declared type; a bad type or value raises before any row is read."""
    key = "string" if type_name is None else str(type_name).strip().lower()
    if key not in CONSTANT_TYPES:
        raise MappingError(f"unsupported constant type '{type_name}'")
    dtype = CONSTANT_TYPES[key]
    text = "" if value is None else str(value)
    try:
        if isinstance(dtype, T.StringType):
            return Typed(F.lit(text), dtype)
        if isinstance(dtype, (T.IntegerType, T.LongType)):
            number = plain_number(text, int)
            low, high = _INT_RANGE if isinstance(dtype, T.IntegerType) else _LONG_RANGE
            if not low <= number <= high:
                raise ValueError("out of range")
            return Typed(F.lit(number).cast(dtype), dtype)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return Typed(F.lit(plain_number(text, float)).cast(dtype), dtype)
        low = text.strip().lower()
        if low not in ("true", "false"):
            raise ValueError("not a boolean")
        return Typed(F.lit(low == "true"), dtype)
    except ValueError as exc:
        raise MappingError(f"constant '{text}' is not a valid {key}") from exc


def split_target(path: Any) -> list[str]:
    """Split a dotted target; an empty path or an empty segment is refused."""
    if not isinstance(path, str) or path == "":
        raise MappingError(f"target path {path!r} is empty")
    parts = path.split(".")
    if any(p == "" for p in parts):
        raise MappingError(f"target path '{path}' has an empty segment")
    return parts


@dataclass(frozen=True)
class MappingRule:
    """One rule; ``to`` holds one or more dotted target paths."""

    to: tuple[str, ...]
    source: str | None = None
    value: Any = None
    has_value: bool = False
    type_name: str | None = None
    transform: str | None = None
    args: tuple[Any, ...] | None = None

    @staticmethod
    def of(rule: "MappingRule | Mapping[str, Any]") -> "MappingRule":
        if isinstance(rule, MappingRule):
            return rule
        to = rule.get("to")
        targets = tuple(to) if isinstance(to, (list, tuple)) else ((to,) if to is not None else ())
        args = rule.get("args")
        return MappingRule(
            to=targets,
            source=rule.get("from"),
            value=rule.get("value"),
            has_value="value" in rule and rule.get("value") is not None,
            type_name=rule.get("type"),
            transform=rule.get("transform"),
            args=tuple(args) if args is not None else None,
        )

    def combination_problem(self) -> str | None:
        """Why the keys do not form a rule, or None."""
        if not self.to:
            return "no target"
        if self.has_value and self.source is not None:
            return "both a source and a value"
        if self.has_value and self.transform is not None:
            return "a value with a transform"
        if self.type_name is not None and not self.has_value:
            return "a type without a value"
        if not self.has_value and self.source is None:
            if self.transform is None:
                return "neither a source nor a value"
            if parse_transform(self.transform, self.args).needs_source:
                return "a transform without a source"
        return None

    def describe(self) -> str:
        what = self.source if self.source is not None else repr(self.value)
        return f"{what} -> {', '.join(self.to)}"


@dataclass
class _Leaf:
    typed: Typed
    written: bool  # set by a rule, as opposed to an untouched input column


@dataclass
class _Branch:
    children: dict[str, Any] = field(default_factory=dict)
    given: int = 0  # how many of the children come first because the input has them

    def ordered(self) -> list[tuple[str, Any]]:
        """The input's fields, then new values, then new structs, so that a value written after a struct
        has the place it would have had before it."""
        items = list(self.children.items())
        return items[: self.given] + sorted(items[self.given :], key=lambda i: isinstance(i[1], _Branch))


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class _Tree:
    """Ordered ``name -> node`` tree of the output record."""

    def __init__(self, schema: T.StructType, case_sensitive: bool):
        self.case_sensitive = case_sensitive
        self.root: dict[str, Any] = {
            f.name: _Leaf(Typed(F.col(_quote(f.name)), f.dataType), False) for f in schema.fields
        }
        self.messages: list[str] = []

    def _key(self, level: dict[str, Any], name: str) -> str | None:
        if name in level:
            return name
        if not self.case_sensitive:
            low = name.lower()
            for key in level:
                if key.lower() == low:
                    return key
        return None

    @staticmethod
    def _expand(leaf: _Leaf) -> _Branch:
        """Turn an input struct into a branch of its fields, read with getField (null-safe)."""
        assert isinstance(leaf.typed.dtype, T.StructType)
        return _Branch(
            {
                f.name: _Leaf(Typed(leaf.typed.column.getField(f.name), f.dataType), False)
                for f in leaf.typed.dtype.fields
            },
            len(leaf.typed.dtype.fields),
        )

    def write(self, path: str, typed: Typed) -> None:
        parts = split_target(path)
        level = self.root
        for depth, seg in enumerate(parts[:-1]):
            key = self._key(level, seg)
            if key is None:
                level[seg] = _Branch()
                key = seg
            node = level[key]
            if isinstance(node, _Leaf):
                if isinstance(node.typed.dtype, T.StructType):
                    node = self._expand(node)
                else:
                    prefix = ".".join(parts[: depth + 1])
                    self.messages.append(
                        f"nested target '{path}' wins over the scalar target '{prefix}', which is dropped"
                    )
                    node = _Branch()
                level[key] = node
            level = node.children
        last = parts[-1]
        key = self._key(level, last)
        if key is None:
            level[last] = _Leaf(typed, True)
            return
        existing = level[key]
        if isinstance(existing, _Branch):
            self.messages.append(
                f"scalar target '{path}' is dropped because a nested target below it wins"
            )
            return
        if existing.written:
            self.messages.append(f"target '{path}' is written again; the last rule wins")
        level[key] = _Leaf(typed, True)

    def render(self, node: Any) -> Typed:
        if isinstance(node, _Leaf):
            return node.typed
        parts = [(name, self.render(child)) for name, child in node.ordered()]
        dtype = T.StructType([T.StructField(n, t.dtype, True) for n, t in parts])
        return Typed(F.struct(*[t.column.alias(n) for n, t in parts]), dtype)

    def read_top(self, name: str) -> Typed | None:
        node = self.root.get(name)
        return None if node is None else self.render(node)

    def resolve(self, dotted: str) -> Typed:
        """A field argument such as ``home`` or ``user.age``; unknown names raise."""
        parts = dotted.split(".")
        if any(p == "" for p in parts):
            raise MappingError(f"field '{dotted}' has an empty segment")
        node: Any = self.root.get(parts[0])
        if node is None:
            raise MappingError(f"unknown field '{dotted}'")
        typed = self.render(node) if isinstance(node, _Branch) else node.typed
        current: Any = node
        for seg in parts[1:]:
            if isinstance(current, _Branch) and seg in current.children:
                current = current.children[seg]
                typed = self.render(current)
                continue
            dtype = typed.dtype
            if isinstance(dtype, T.StructType) and seg in dtype.fieldNames():
                typed = Typed(typed.column.getField(seg), dtype[seg].dataType)
                current = _Leaf(typed, False)
                continue
            raise MappingError(f"unknown field '{dotted}'")
        return typed

    def select_list(self) -> list[Column]:
        return [self.render(node).column.alias(name) for name, node in self.root.items()]


def apply_mappings(
    df: DataFrame,
    rules: Iterable["MappingRule | Mapping[str, Any]"],
    *,
    strict: bool = False,
    case_sensitive: bool | None = None,
) -> DataFrame:
    """Apply ``rules`` in order; every row and input column is kept; no rules means no change."""
    parsed = [MappingRule.of(r) for r in rules]
    if not parsed:
        return df
    if case_sensitive is None:
        case_sensitive = (
            str(df.sparkSession.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"
        )
    tree = _Tree(df.schema, case_sensitive)
    input_columns = set(df.columns)
    missing: list[str] = []
    invalid: list[str] = []
    for rule in parsed:
        for target in rule.to:
            split_target(target)
        problem = rule.combination_problem()
        if problem is not None:
            if strict:
                raise MappingError(f"rule {rule.describe()} has {problem}")
            invalid.append(f"{rule.describe()} ({problem})")
            continue
        if rule.source is not None:
            known = rule.source in (tree.root if strict else input_columns)
            if not known:
                if strict:
                    raise MappingError(f"source column '{rule.source}' does not exist")
                if rule.source not in missing:
                    missing.append(rule.source)
                continue
        try:
            typed = _rule_value(rule, tree)
        except TransformError as exc:
            raise MappingError(f"rule {rule.describe()}: {exc}") from exc
        for target in rule.to:
            tree.write(target, typed)
    if missing or invalid:
        parts = []
        if missing:
            parts.append("missing source columns: " + ", ".join(missing))
        if invalid:
            parts.append("invalid rules: " + "; ".join(invalid))
        warnings.warn("skipped mapping rules with " + " and ".join(parts), MappingWarning, stacklevel=2)
    for message in dict.fromkeys(tree.messages):
        warnings.warn(message, MappingWarning, stacklevel=2)
    return df.select(*tree.select_list())


def _rule_value(rule: MappingRule, tree: _Tree) -> Typed:
    if rule.has_value:
        return constant_literal(rule.value, rule.type_name)
    source = tree.read_top(rule.source) if rule.source is not None else None
    if rule.transform is None:
        assert source is not None
        return source
    spec = parse_transform(rule.transform, rule.args)
    return apply_transform(spec, source, tree.resolve)


def process(df: DataFrame, rules: Sequence[Any], ruleset_id: str | None = None) -> DataFrame:
    """Apply one rule set leniently; the rule-set id is accepted for symmetry and not used."""
    return apply_mappings(df, rules)


class MappingProcessor:
    """A named mapping stage configured as ``{"type": ..., "id": ..., "mappings": [...]}``."""

    DEFAULT_NAME = "MappingProcessor"

    def __init__(self, config: Mapping[str, Any], *, strict: bool = False):
        if "mappings" not in config:
            raise MappingError("processor configuration is missing the 'mappings' key")
        self.config = dict(config)
        self.rules = [MappingRule.of(r) for r in config["mappings"] or []]
        self.strict = strict

    @property
    def name(self) -> str:
        return self.config.get("id") or self.DEFAULT_NAME

    def process(self, df: DataFrame) -> DataFrame:
        return apply_mappings(df, self.rules, strict=self.strict)

    __call__ = process


def run_processors(df: DataFrame, stages: Sequence[Any]) -> DataFrame:
    """Run stages in order, each one's output feeding the next (``df.transform`` chaining)."""
    return reduce(lambda acc, stage: acc.transform(stage.process if hasattr(stage, "process") else stage), stages, df)
