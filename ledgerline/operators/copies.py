"""Deliveries of the same event merged into one row.

A feed may deliver an event several times, and one copy may lack a value that another has.  Every job
that counts an event once takes each column from the first copy that knows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_known(column: str, order: str = "arrived_at") -> Column:
    """Aggregate: the first value of ``column`` that is not null, by ``order``; null if all are."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col(order))).alias(column)


def merged_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``event_key`` and ``columns``, one row per event; of events without ``arrived_at``, the smallest
    known value of each column counts."""
    timed = "arrived_at" in events.columns
    return events.groupBy("event_key").agg(*[first_known(c, "arrived_at" if timed else c) for c in columns])
