"""Filter values given as text: comma lists of terms, numbers and date ranges.

Each parser exists twice: as Column expressions, to parse a whole table of filter requests on the
executors, and as a small Python function, to parse one parameter when a job is planned.  Both give
the same values and the same error messages.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.transforms import ASCII_WHITESPACE

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


class FilterValueError(ValueError):
    """A raw filter value that cannot be parsed; the message names the field."""


def missing_message(field: str, kind: str) -> str:
    # The numeric parser has no colon after "field"; the other two have one.
    return f"Missing value for field {field}" if kind == "numeric" else f"Missing value for field: {field}"


# ---------------------------------------------------------------- Python, for one parameter


def _strip(text: str) -> str:
    return text.strip(ASCII_WHITESPACE)


@dataclass(frozen=True)
class Terms:
    values: tuple[str, ...]
    is_list: bool


def parse_terms(field: str, raw: str | None) -> Terms:
    """Comma list: items trimmed, empty ones dropped, ``*`` standing for a literal comma."""
    if raw is None:
        raise FilterValueError(missing_message(field, "terms"))
    if _strip(raw) == "":
        raise FilterValueError(f"Invalid value for field {field}")
    items = [_strip(p).replace("*", ",") for p in raw.split(",")]
    items = [i for i in items if i != ""]
    return Terms(tuple(items), "," in raw or len(items) > 1)


def parse_number(field: str, raw: str | None) -> float:
    """An optional sign and a decimal number, trimmed; NaN, infinities and separators are refused."""
    if raw is None:
        raise FilterValueError(missing_message(field, "numeric"))
    text = _strip(raw)
    if text == "":
        raise FilterValueError(f"Invalid value for field {field}")
    if not re.match(NUMBER_PATTERN, text):
        raise FilterValueError(f"Expected a numeric value for field: {field}")
    return float(text)


def parse_date_range(field: str, raw: str | None) -> tuple[_dt.date, _dt.date]:
    """Exactly two non-empty, trimmed, comma-separated yyyy-MM-dd dates."""
    if raw is None:
        raise FilterValueError(missing_message(field, "dates"))
    parts = [_strip(p) for p in raw.split(",")]
    error = FilterValueError(f"Expected two comma-separated date values for {field}")
    if len(parts) != 2 or any(not re.match(DATE_PATTERN, p) for p in parts):
        raise error
    try:
        return _dt.date.fromisoformat(parts[0]), _dt.date.fromisoformat(parts[1])
    except ValueError:
        raise error from None


# ---------------------------------------------------------------- Columns, for a table of requests


def _trim(c: Column) -> Column:
    return F.btrim(c, F.lit(ASCII_WHITESPACE))


def terms_items(raw: Column) -> Column:
    """array<string> of trimmed, non-empty items with ``*`` turned into a comma."""
    items = F.transform(F.split(raw, ",", -1), lambda x: F.replace(_trim(x), F.lit("*"), F.lit(",")))
    return F.filter(items, lambda x: x != F.lit(""))


def terms_error(field: Column, raw: Column) -> Column:
    return (
        F.when(raw.isNull(), F.concat(F.lit("Missing value for field: "), field))
        .when(_trim(raw) == "", F.concat(F.lit("Invalid value for field "), field))
    )


def number_value(raw: Column) -> Column:
    """The parsed number, or null when the text is not a plain decimal number."""
    text = _trim(raw)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def number_error(field: Column, raw: Column) -> Column:
    text = _trim(raw)
    return (
        F.when(raw.isNull(), F.concat(F.lit("Missing value for field "), field))
        .when(text == "", F.concat(F.lit("Invalid value for field "), field))
        .when(~text.rlike(NUMBER_PATTERN), F.concat(F.lit("Expected a numeric value for field: "), field))
    )


def _date_parts(raw: Column) -> Column:
    return F.transform(F.split(raw, ",", -1), _trim)


def _valid_date(text: Column) -> Column:
    return text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def date_bounds(raw: Column) -> tuple[Column, Column]:
    """(from, to) dates, both null unless the text is two valid dates."""
    parts = _date_parts(raw)
    ok = (F.size(parts) == 2) & _valid_date(F.get(parts, 0)) & _valid_date(F.get(parts, 1))
    return (
        F.when(ok, F.try_to_date(F.get(parts, 0), "yyyy-MM-dd")),
        F.when(ok, F.try_to_date(F.get(parts, 1), "yyyy-MM-dd")),
    )


def date_error(field: Column, raw: Column) -> Column:
    lo, _ = date_bounds(raw)
    return F.when(raw.isNull(), F.concat(F.lit("Missing value for field: "), field)).when(
        lo.isNull(), F.concat(F.lit("Expected two comma-separated date values for "), field)
    )
