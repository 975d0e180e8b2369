"""Named column transforms used by mapping rules.

A transform is written ``name[:arg[:arg...]]`` (for example ``round:2`` or ``concat:a:b: ``), or
given as a name plus an ``args`` list.  Names ignore case.  Every transform becomes a built-in Spark
expression, so mapping stays inside whole-stage code generation.

Argument rules:

* transforms with one argument take the whole remainder after the first colon, so
  ``dateFormat:HH:mm:ss`` formats with ``HH:mm:ss``;
* ``replace`` and ``substring`` split the remainder on its first colon only;
* ``concat`` and ``coalesce`` split on every colon; the last item is the separator or the default;
* empty arguments and spaces are kept (``replace:-:`` deletes dashes, ``concat:a:b: `` joins with a
  space).
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ASCII white space: space, tab, newline, carriage return, form feed, vertical tab.
ASCII_WHITESPACE = " \t\n\r\f\u000b"
_WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"


class TransformError(ValueError):
    """A transform name, argument count or argument that cannot be used."""


@dataclass(frozen=True)
class Typed:
    """A column expression with the Spark type it evaluates to."""

    column: Column
    dtype: T.DataType


# Resolves a field argument (possibly dotted) to a typed column; raises when unknown.
FieldResolver = Callable[[str], Typed]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def plain_number(text: str, kind: type[int] | type[float]) -> int | float:
    """``int(text)`` or ``float(text)``, without the digit separators that Python allows in them."""
    if "_" in text:
        raise ValueError(f"'{text}' is not a number")
    return kind(text.strip())


def _num(text: str, name: str) -> float:
    try:
        value = plain_number(text, float)
    except ValueError as exc:
        raise TransformError(f"{name}: '{text}' is not a number") from exc
    if value != value or value in (float("inf"), float("-inf")):
        raise TransformError(f"{name}: '{text}' is not a finite number")
    return value


def _int(text: str, name: str) -> int:
    try:
        return plain_number(text, int)
    except ValueError as exc:
        raise TransformError(f"{name}: '{text}' is not an integer") from exc


def literal_of_type(value: object, dtype: T.DataType, what: str) -> Column:
    """A literal that fits ``dtype``; a default that does not fit is refused before any row is read."""
    text = "" if value is None else str(value)
    if isinstance(dtype, T.StringType):
        return F.lit(text)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(_int(text, what)).cast(dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.lit(_num(text, what)).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        _num(text, what)
        return F.lit(text.strip()).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        low = text.strip().lower()
        if low not in ("true", "false"):
            raise TransformError(f"{what}: '{text}' is not a boolean")
        return F.lit(low == "true")
    if isinstance(dtype, T.DateType):
        try:
            return F.lit(_dt.date.fromisoformat(text.strip()))
        except ValueError as exc:
            raise TransformError(f"{what}: '{text}' is not a yyyy-MM-dd date") from exc
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        try:
            parsed = _dt.datetime.fromisoformat(text.strip())
        except ValueError as exc:
            raise TransformError(f"{what}: '{text}' is not a timestamp") from exc
        return F.lit(parsed.isoformat(sep=" ")).cast(dtype)
    raise TransformError(f"{what}: no default can be given for type {dtype.simpleString()}")


def _need_string(src: Typed, name: str) -> Column:
    return src.column if isinstance(src.dtype, T.StringType) else src.column.cast("string")


def _need_number(src: Typed, name: str) -> Column:
    if not isinstance(src.dtype, _NUMERIC):
        raise TransformError(f"{name} needs a numeric source, got {src.dtype.simpleString()}")
    return src.column.cast("double")


# Names (lower-cased) -> canonical transform.  Two names exist for lower and upper case.
_ALIASES = {
    "tolowercase": "lower",
    "lowercase": "lower",
    "touppercase": "upper",
    "uppercase": "upper",
    "trim": "trim",
    "removespaces": "removespaces",
    "substring": "substring",
    "replace": "replace",
    "regexreplace": "regexreplace",
    "concat": "concat",
    "multiply": "multiply",
    "divide": "divide",
    "add": "add",
    "subtract": "subtract",
    "round": "round",
    "abs": "abs",
    "dateformat": "dateformat",
    "coalesce": "coalesce",
    "whennull": "whennull",
    "todate": "todate",
    "totimestamp": "totimestamp",
}

# How each transform splits its argument text: a fixed count (None = all colons) and whether
# arguments are optional.
_ARITY = {
    "lower": (0, 0),
    "upper": (0, 0),
    "trim": (0, 0),
    "removespaces": (0, 0),
    "abs": (0, 0),
    "multiply": (1, 1),
    "divide": (1, 1),
    "add": (1, 1),
    "subtract": (1, 1),
    "round": (1, 1),
    "dateformat": (1, 1),
    "whennull": (1, 1),
    "todate": (0, 1),
    "totimestamp": (0, 1),
    "substring": (2, 2),
    "replace": (2, 2),
    "regexreplace": (2, 2),
    "concat": (2, None),
    "coalesce": (1, None),
}


@dataclass(frozen=True)
class TransformSpec:
    """A parsed transform: canonical name and its arguments as text."""

    name: str
    args: tuple[str, ...]

    @property
    def needs_source(self) -> bool:
        return self.name != "concat"


def parse_transform(spec: str, args: Sequence[object] | None = None) -> TransformSpec:
    """Parse ``name:args`` (or a name plus an explicit ``args`` list) and check the argument count."""
    if not isinstance(spec, str) or not spec.strip():
        raise TransformError("a transform needs a name")
    head, sep, rest = spec.partition(":")
    key = head.strip().lower()
    if key not in _ALIASES:
        raise TransformError(f"unknown transform '{head}'")
    name = _ALIASES[key]
    low, high = _ARITY[name]
    if args is not None:
        if sep:
            raise TransformError(f"{head}: give arguments either after ':' or as a list, not both")
        parts = tuple("" if a is None else str(a) for a in args)
    elif not sep:
        parts = ()
    elif high == 1:
        parts = (rest,)
    elif high == 2:
        first, colon, second = rest.partition(":")
        parts = (first, second) if colon else (first,)
    else:
        parts = tuple(rest.split(":"))
    if len(parts) < low or (high is not None and len(parts) > high):
        want = f"{low}" if low == high else f"{low} to {high if high is not None else 'any'}"
        raise TransformError(f"{head} takes {want} argument(s), got {len(parts)}")
    return TransformSpec(name, parts)


def apply_transform(spec: TransformSpec, source: Typed | None, resolve: FieldResolver) -> Typed:
    """Build the expression for ``spec`` applied to ``source``.

    Bad numbers, ``divide:0`` and defaults that do not fit the source type are refused here, when the
    plan is built, rather than failing later inside a task.
    """
    n, a = spec.name, spec.args
    if spec.needs_source and source is None:
        raise TransformError(f"{n} needs a source column")
    s = source
    if n == "lower":
        return Typed(F.lower(_need_string(s, n)), T.StringType())
    if n == "upper":
        return Typed(F.upper(_need_string(s, n)), T.StringType())
    if n == "trim":
        return Typed(F.btrim(_need_string(s, n), F.lit(ASCII_WHITESPACE)), T.StringType())
    if n == "removespaces":
        return Typed(F.regexp_replace(_need_string(s, n), _WS_CLASS, ""), T.StringType())
    if n == "substring":
        start, length = _int(a[0], n), _int(a[1], n)
        if length < 0:
            raise TransformError("substring: length must not be negative")
        pos = start + 1 if start >= 0 else start
        return Typed(F.substring(_need_string(s, n), pos, length), T.StringType())
    if n == "replace":
        return Typed(F.replace(_need_string(s, n), F.lit(a[0]), F.lit(a[1])), T.StringType())
    if n == "regexreplace":
        try:
            re.compile(a[0])
        except re.error as exc:
            raise TransformError(f"regexReplace: bad pattern '{a[0]}'") from exc
        return Typed(F.regexp_replace(_need_string(s, n), a[0], a[1]), T.StringType())
    if n == "concat":
        fields, separator = a[:-1], a[-1]
        cols = [_need_string(resolve(f), n) for f in fields]
        return Typed(F.concat_ws(separator, *cols), T.StringType())
    if n in ("multiply", "divide", "add", "subtract"):
        x = _num(a[0], n)
        c = _need_number(s, n)
        if n == "multiply":
            out = c * F.lit(x)
        elif n == "divide":
            if x == 0:
                raise TransformError("divide:0 would divide by zero")
            out = c / F.lit(x)
        elif n == "add":
            out = c + F.lit(x)
        else:
            out = c - F.lit(x)
        return Typed(out, T.DoubleType())
    if n == "round":
        if not isinstance(s.dtype, _NUMERIC):
            raise TransformError("round needs a numeric source")
        return Typed(F.round(s.column, _int(a[0], n)), s.dtype)
    if n == "abs":
        if not isinstance(s.dtype, _NUMERIC):
            raise TransformError("abs needs a numeric source")
        return Typed(F.abs(s.column), s.dtype)
    if n == "dateformat":
        if not isinstance(s.dtype, (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType)):
            raise TransformError("dateFormat needs a date or timestamp source")
        return Typed(F.date_format(s.column, a[0]), T.StringType())
    if n == "coalesce":
        fallbacks, default = a[:-1], a[-1]
        cols = [resolve(f).column.cast(s.dtype) for f in fallbacks]
        lit = literal_of_type(default, s.dtype, "coalesce default")
        return Typed(F.coalesce(s.column, *cols, lit), s.dtype)
    if n == "whennull":
        return Typed(F.coalesce(s.column, literal_of_type(a[0], s.dtype, "whenNull default")), s.dtype)
    if n == "todate":
        c = _need_string(s, n)
        return Typed(F.try_to_date(c, a[0]) if a else F.try_to_date(c), T.DateType())
    if n == "totimestamp":
        c = _need_string(s, n)
        out = F.try_to_timestamp(c, F.lit(a[0])) if a else F.try_to_timestamp(c)
        return Typed(out, T.TimestampType())
    raise TransformError(f"unknown transform '{n}'")  # unreachable: names are checked on parse
