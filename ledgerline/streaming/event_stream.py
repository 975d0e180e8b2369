"""Streaming HLC stamping and merging into the event store.

Events arrive as a stream.  Each micro-batch

1. keeps the first arrival of every event key in the batch (earliest ``arrived_at``, then ``seq``);
2. drops events that are stored already, so replays and backfills add nothing and never change an ID.
   An event's ID time is its clock time plus the lead that its publisher's clock values had at most, so
   only the store's files of those days are read;
3. stamps the rest per publisher in (``arrived_at``, ``seq``) order, starting from the publisher's last
   HLC value, with the closed form ``H[n] = n + max(S, max(C[k] - k for k <= n))``: arrivals are
   ranked per publisher by a range-partitioned sort and scanned in chunks like the batch stamper, so
   a publisher with most of a batch never lands in one task;
4. merges them with the stored events of their days into new sorted files, and writes the list of files
   that the store now consists of, with every publisher's clock, to a new folder for this attempt of the
   batch, and marks it committed.

A batch reads the list and clocks of the batch before it only, and the store is what the last committed
list names, so a batch that is retried after a failure or a restart gives exactly the same rows, counted
once.  Files that a later list no longer names stay where they are.  The clock table has at most 65,536
rows (16-bit publisher IDs) and is broadcast.  No watermark is used: late events are never dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.event_ids import event_id
from ledgerline.operators.hlc import assign_hlc
from ledgerline.operators.sequence import CHUNK_SPAN, chunk_of
from ledgerline.session import checkpoint_root
from ledgerline.sources.event_store import INDEX, read_files, read_index, scan_ids, store_day, write_files
from ledgerline.streaming.attempts import committed_attempts, mark_committed, new_attempt

STORE_COLUMNS = ["event_id", "event_key", "publisher_id", "seq", "hlc_ms", "counter", "first_arrived_at"]
STORE_SCHEMA = (
    "event_id string, event_key string, publisher_id int, seq long, hlc_ms long, counter int, first_arrived_at timestamp"
)
CLOCKS = "publisher_id int, last_h long, lead_ms long"


def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per event key: its earliest arrival (then lowest seq)."""
    first = F.min_by(
        F.struct("publisher_id", "seq", "clock_ms", "arrived_at"), F.struct("arrived_at", "seq")
    )
    return batch.groupBy("event_key").agg(first.alias("_f")).select(
        "event_key", "_f.publisher_id", "_f.seq", "_f.clock_ms", F.col("_f.arrived_at").alias("first_arrived_at")
    )


def rank_in_arrival_order(events: DataFrame) -> DataFrame:
    """Add ``_n``: each event's 1-based rank within its publisher by (first_arrived_at, seq).

    Computed from a range-partitioned sort and per-(partition, publisher) offsets, so a publisher
    with most of a batch is still spread over many tasks.  The offsets table has at most one row per
    partition plus one per publisher, so it is broadcast.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["publisher_id", "first_arrived_at", "seq"]
    ranged = (
        events.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid", "publisher_id").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("publisher_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).drop("_c")
    return (
        ranged.join(F.broadcast(offsets), ["_pid", "publisher_id"])
        .withColumn("_n", F.col("_before") + F.col("_mid") - F.col("_first") + 1)
        .drop("_pid", "_mid", "_first", "_before")
    )


def stamp_from_state(events: DataFrame, clocks: DataFrame, span: int = CHUNK_SPAN) -> DataFrame:
    """Stamp ``events`` per publisher in arrival order, continuing from ``clocks`` (publisher_id,
    last_h) where a publisher has one, with the same chunked scan as the batch stamper."""
    ranked = rank_in_arrival_order(events).withColumn("_chunk", chunk_of(F.col("_n"), span))
    ranked = ranked.join(F.broadcast(clocks.select("publisher_id", "last_h")), "publisher_id", "left")
    out = assign_hlc(ranked, seq="_n", state="last_h")
    out = out.withColumn("_h", F.shiftleft(F.col("hlc_ms"), 16) + F.col("counter")).withColumn(
        "event_id", event_id(F.col("hlc_ms"), F.col("counter"), F.col("publisher_id"), F.col("event_key"))
    )
    return out.select(*STORE_COLUMNS, "clock_ms", "_h")


class EventStoreMerger:
    """``foreachBatch`` handler that stamps arrivals and merges them into an event store folder.

    Every attempt of batch N writes ``batch_id=N/attempt=<id>/files`` (the days it changed), ``.../index``
    (all current files) and ``.../clocks`` (every publisher's last HLC value and largest lead) under
    ``root``, then marks the attempt committed; see :mod:`ledgerline.streaming.attempts`.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        arrivals = first_arrivals(batch)
        before = committed_attempts(spark, self.root, before=batch_id)[-1:]
        clocks, index = self._clocks(spark, before), self._index(spark, before)
        stored = read_files(index, STORE_SCHEMA, F.col("day").isin(_possible_days(arrivals, clocks)))
        arrivals = arrivals.join(stored.select("event_key"), "event_key", "left_anti")

        stamped = stamp_from_state(arrivals, clocks).checkpoint(eager=True)
        changed = [r.day for r in stamped.select(store_day().alias("day")).distinct().collect()]
        merged = read_files(index, STORE_SCHEMA, F.col("day").isin(changed)).unionByName(stamped.select(*STORE_COLUMNS))
        attempt = new_attempt(self.root, batch_id)
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        written = write_files(merged.repartitionByRange(parts, "event_id"), f"{attempt}/files")
        index.where(~F.col("day").isin(changed)).unionByName(written).write.parquet(f"{attempt}/index")
        lead = F.col("hlc_ms") - F.col("clock_ms")
        now = stamped.groupBy("publisher_id").agg(F.max("_h").alias("last_h"), F.max(lead).alias("lead_ms"))
        clocks.unionByName(now).groupBy("publisher_id").agg(
            F.max("last_h").alias("last_h"), F.max("lead_ms").alias("lead_ms")
        ).write.parquet(f"{attempt}/clocks")
        mark_committed(spark, attempt)

    def _index(self, spark: SparkSession, attempt: list[str]) -> DataFrame:
        return read_index(spark, f"{attempt[0]}/index") if attempt else spark.createDataFrame([], INDEX)

    def _clocks(self, spark: SparkSession, attempt: list[str]) -> DataFrame:
        if not attempt:
            return spark.createDataFrame([], CLOCKS)
        return spark.read.schema(CLOCKS).parquet(f"{attempt[0]}/clocks")

    def read_store(self, spark: SparkSession) -> DataFrame:
        """All stored events with ``position``, their rank by ID."""
        return scan_ids(self._index(spark, committed_attempts(spark, self.root)[-1:]), STORE_SCHEMA)


def _possible_days(arrivals: DataFrame, clocks: DataFrame) -> list[dt.date]:
    """The days under which the arrivals may be stored already."""
    day = lambda ms: F.to_date(F.timestamp_millis(ms))
    known = arrivals.join(F.broadcast(clocks), "publisher_id")
    days = F.sequence(day(F.col("clock_ms")), day(F.col("clock_ms") + F.col("lead_ms")))
    return [r.day for r in known.select(F.explode(days).alias("day")).distinct().collect()]


def run_event_stream(
    stream: DataFrame, merger: EventStoreMerger, checkpoint: str, available_now: bool = True
):
    """Start the merge stream; with ``available_now`` it processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(merger).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
