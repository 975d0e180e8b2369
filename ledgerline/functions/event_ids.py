"""Event identifiers as column expressions.

An event ID is four upper-case hex fields joined by '-': clock time in ms (12 digits), counter (4),
publisher (4) and tie-breaker (12): 35 characters.  Time leads, so string order is
(time, counter, publisher, tie-breaker) order and a time range is an ID range.  The tie-breaker is
the first 12 hex digits of the MD5 of the event key, so a replayed or re-processed event always gets
the same ID.

The simpler time-first ID is 32 hex digits: 12 of clock time and the first 20 of the key's MD5.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_BITS, COUNTER_BITS, PUBLISHER_BITS = 48, 16, 16


def _hex(c: Column, digits: int, bits: int, what: str) -> Column:
    """Fixed-width upper-case hex; a value outside the field fails the task instead of being cut."""
    ok = (c >= 0) & (c < F.lit(1 << bits))
    return F.when(ok, F.lpad(F.hex(c.cast("long")), digits, "0")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} out of range: "), c.cast("string")))
    )


def key_digest(key: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of the MD5 of the key's UTF-8 bytes, upper case."""
    return F.upper(F.substring(F.md5(key.cast("binary")), 1, digits))


def event_id(hlc_ms: Column, counter: Column, publisher: Column, key: Column) -> Column:
    return F.concat_ws(
        "-",
        _hex(hlc_ms, 12, TIME_BITS, "clock time"),
        _hex(counter, 4, COUNTER_BITS, "counter"),
        _hex(publisher, 4, PUBLISHER_BITS, "publisher"),
        key_digest(key, 12),
    )


def event_id_from_parts(hlc_ms: Column, counter: Column, publisher: Column, tie_breaker: Column) -> Column:
    """Re-encode decoded parts; the tie-breaker is already 12 hex digits."""
    return F.concat_ws(
        "-",
        _hex(hlc_ms, 12, TIME_BITS, "clock time"),
        _hex(counter, 4, COUNTER_BITS, "counter"),
        _hex(publisher, 4, PUBLISHER_BITS, "publisher"),
        tie_breaker,
    )


def _from_hex(text: Column) -> Column:
    return F.conv(text, 16, 10).cast("long")


def decode_event_id(eid: Column) -> dict[str, Column]:
    """The parts of an ID: hlc_ms, event_time, counter, publisher_id and tie_breaker."""
    hlc_ms = _from_hex(F.substring(eid, 1, 12))
    return {
        "hlc_ms": hlc_ms,
        "event_time": F.timestamp_millis(hlc_ms),
        "counter": _from_hex(F.substring(eid, 14, 4)).cast("int"),
        "publisher_id": _from_hex(F.substring(eid, 19, 4)).cast("int"),
        "tie_breaker": F.upper(F.substring(eid, 24, 12)),
    }


def publisher_field(eid: Column) -> Column:
    """Characters 19 to 22 (1-based): the publisher in hex."""
    return F.substring(eid, 19, 4)


def day_bounds(day: _dt.date) -> tuple[str, str]:
    """The lowest and highest ID of one UTC day: time prefixes padded with 0s and Fs."""
    start = int(_dt.datetime.combine(day, _dt.time(), tzinfo=_dt.timezone.utc).timestamp() * 1000)
    return ms_bounds(start, start + 86_400_000 - 1)


def ms_bounds(first_ms: int, last_ms: int) -> tuple[str, str]:
    """ID bounds covering every event stamped from ``first_ms`` to ``last_ms`` inclusive."""
    return (
        f"{first_ms:012X}-0000-0000-000000000000",
        f"{last_ms:012X}-FFFF-FFFF-FFFFFFFFFFFF",
    )


def ulid(clock_ms: Column, key: Column) -> Column:
    """32 hex digits: clock time in 12, then the first 20 of the key's MD5."""
    return F.concat(_hex(clock_ms, 12, TIME_BITS, "clock time"), key_digest(key, 20))
