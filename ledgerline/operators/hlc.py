"""Hybrid-logical-clock (HLC) stamping of events from many publishers.

Per publisher, in emission order (``seq``), the first event gets ``hlc_ms = clock_ms`` and counter 0.
Each later event gets its own clock and counter 0 if its clock is ahead of the previous ``hlc_ms``;
otherwise it keeps the previous ``hlc_ms`` and adds 1 to the counter, a counter of 65536 carrying
into the millisecond.  Written as one number ``H = hlc_ms * 65536 + counter`` and ``C = clock_ms *
65536`` the rule is ``H[n] = max(C[n], H[n-1] + 1)``, whose closed form is

    H[n] = n + max(C[k] - k for k <= n)

a running maximum, which is associative.  So the recurrence is evaluated as a distributed scan: each
publisher's events are cut into chunks of at most ``CHUNK_SPAN`` sequence numbers, every chunk is
scanned by an ordinary window, and the per-chunk (count, maximum) summaries are combined with a
window over the much smaller summary table.  A publisher sending a third of all events is spread over
many tasks; nothing sequential runs on the driver or in one task.

Duplicate deliveries and replays share ``event_key``, ``publisher_id``, ``seq`` and ``clock_ms``;
they are collapsed first, in the same shuffle that the scan needs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.event_ids import event_id
from ledgerline.operators.copies import first_known
from ledgerline.operators.sequence import CHUNK_SPAN, chunk_of, join_on_keys, prior_chunks

COUNTER_SPAN = 1 << 16


def distinct_events(
    events: DataFrame,
    extra: Sequence[str] = (),
    publisher: str = "publisher_id",
    seq: str = "seq",
    span: int = CHUNK_SPAN,
) -> DataFrame:
    """One row per event, hash-partitioned by (publisher, chunk of seq).

    Columns: publisher, ``_chunk``, seq, event_key, clock_ms, first_arrived_at, copies, then ``extra``,
    each from the first copy that has a value.
    """
    spark = events.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = events.withColumn("_chunk", chunk_of(F.col(seq), span)).repartition(parts, publisher, "_chunk")
    # Grouping keys include (publisher, _chunk), so this aggregate and the window below reuse the
    # partitioning above instead of shuffling again.
    return keyed.groupBy(publisher, "_chunk", seq, "event_key").agg(
        F.any_value("clock_ms").alias("clock_ms"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.count(F.lit(1)).alias("copies"),
        *[first_known(c) for c in extra],
    )


def assign_hlc(
    distinct: DataFrame,
    publisher: str = "publisher_id",
    seq: str = "seq",
    clock: str = "clock_ms",
    state: str | None = None,
) -> DataFrame:
    """Add ``hlc_ms`` (long) and ``counter`` (int) to one-row-per-event input with a ``_chunk`` column.

    ``state`` optionally names a column holding the publisher's last ``H`` from earlier events (null
    for none): the scan then continues from it, ``H[n] = n + max(S, max(C[k] - k))``.
    """
    keys = [publisher, "_chunk"]
    w = Window.partitionBy(*keys).orderBy(seq)
    local = (
        distinct.withColumn("_j", F.row_number().over(w).cast("long"))
        .withColumn("_d", F.col(clock).cast("long") * F.lit(COUNTER_SPAN) - F.col("_j"))
        .withColumn("_run", F.max("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    summary = (
        local.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_m"), F.max("_d").alias("_dmax"))
        .withColumn("_offset", F.coalesce(F.sum("_m").over(prior_chunks([publisher])), F.lit(0)))
        .withColumn("_gmax", F.col("_dmax") - F.col("_offset"))
        .withColumn("_carry", F.max("_gmax").over(prior_chunks([publisher])))
        .select(*keys, "_offset", "_carry")
    )
    stamped = join_on_keys(local, summary, keys)
    floor = F.col("_carry") + F.col("_offset")
    if state is not None:
        floor = F.greatest(floor, F.col(state) + F.col("_offset"))
    h = F.col("_j") + F.greatest(F.col("_run"), floor)
    return (
        stamped.withColumn("_h", h)
        .withColumn("hlc_ms", F.shiftright("_h", 16))
        .withColumn("counter", F.col("_h").bitwiseAND(F.lit(COUNTER_SPAN - 1)).cast("int"))
        .drop("_j", "_d", "_run", "_offset", "_carry", "_h")
    )


def stamp(events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct events with ``hlc_ms``, ``counter`` and ``event_id``."""
    hlc = assign_hlc(distinct_events(events, extra))
    return hlc.withColumn(
        "event_id", event_id(F.col("hlc_ms"), F.col("counter"), F.col("publisher_id"), F.col("event_key"))
    ).drop("_chunk")


def with_priority_id(stamped: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add ``priority`` (null or unknown = 15) and ``priority_id``, whose publisher field is
    ``priority * 4096 + publisher_id % 4096`` so that priority decides ties of equal time and counter.

    Publisher IDs are 16 bits, so the publishers table has at most 65,536 rows and is broadcast.
    """
    prio = publishers.select("publisher_id", F.col("priority").alias("_prio"))
    joined = stamped.join(F.broadcast(prio), "publisher_id", "left")
    priority = F.coalesce(F.col("_prio"), F.lit(15)).cast("int")
    field = priority * 4096 + F.pmod(F.col("publisher_id"), F.lit(4096))
    return joined.withColumn("priority", priority).withColumn(
        "priority_id", event_id(F.col("hlc_ms"), F.col("counter"), field, F.col("event_key"))
    ).drop("_prio")
