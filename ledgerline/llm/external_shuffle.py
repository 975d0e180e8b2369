"""Uniform random order for a data set that fits in no single machine, written as equal shards.

Pass one scatters records into buckets by a seeded hash of their key, so that each bucket holds a
uniform random part of the data and fits in memory.  Pass two shuffles each bucket with the
Fisher-Yates method, seeded by the bucket.  Buckets in a row, each in its own random order, are one
random order of all records; cut into equal runs they are the shards.  Reruns and retried tasks give
the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.scratch import Scratch

#: Text bytes and records that a bucket holds on average.
BUCKET_BYTES = 32 << 20
BUCKET_ROWS = 1 << 16
LEAST_BUCKETS = 64
#: Buckets that one task shuffles, one after another, once the data fills more than the session's partitions.
BUCKETS_PER_TASK = 16


def _fisher_yates(n: int, seed: list[int]) -> np.ndarray:
    """A uniform random order of ``n`` positions: each slot swaps with one at or after it."""
    order = np.arange(n)
    picks = np.random.default_rng(seed).integers(np.arange(n), n)
    for i, j in enumerate(picks.tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def shuffled_shards(docs: DataFrame, shards: int, *, seed: int = 0) -> DataFrame:
    """Write all rows of ``docs`` in random order to ``shards`` shards whose row counts differ by one at most.

    ``docs`` needs ``doc_id`` (never null) and ``text`` (may be null).  Rows of one id are told apart by their
    text, so reruns agree as long as rows equal in both are copies.  Every column is kept, and
    columns named ``shard`` or ``slot`` are replaced.  Returns the written table, partitioned on disk by
    ``shard`` (from 0), with each row's ``slot`` in its shard (from 0, without gaps).  An empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES), -(-rows // BUCKET_ROWS))
    records = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).alias("bucket"),
        F.col("doc_id").alias("key"), F.xxhash64("text").alias("tie"), F.struct(*columns).alias("record"),
    )
    # One small row per bucket: where the bucket starts in the order of all records.
    starts = records.groupBy("bucket").agg(F.count("*").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start")
    )

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("tie", "ascending")])
        order = _fisher_yates(len(table), [seed, table.column("bucket")[0].as_py()])
        return table.take(pa.array(order)).append_column("at", pa.array(np.arange(len(table))))

    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), buckets // BUCKETS_PER_TASK)
    shuffled = records.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(shuffle, StructType([*records.schema, StructField("at", LongType())]))
    placed = shuffled.join(F.broadcast(starts), "bucket").withColumn("position", F.col("start") + F.col("at"))
    # Shard s starts at position ceil(s * rows / shards), in whole numbers.
    placed = placed.withColumn("to", F.expr(f"cast(position * {shards} div {max(rows, 1)} as int)"))
    slot = F.expr(f"position - (`to` * {rows}L + {shards - 1}) div {shards}")
    return scratch.keep(placed.select("record.*", F.col("to").alias("shard"), slot.alias("slot")), by="shard")
