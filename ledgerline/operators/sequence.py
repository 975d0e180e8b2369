"""Ordered scans that never put one key's rows into a single task.

Several rules are sequential per key: a clock that carries the last value forward, running counts of
non-blank lines, cells filled from the row above.  A window partitioned by the key alone would send a
hot key (a third of all rows, say) to one task.  These helpers split every key into *chunks* of a
fixed span of its integer order column.  Because the order column is unique per key, a chunk holds at
most ``span`` rows.  Each chunk is scanned by an ordinary window; a small per-chunk summary is scanned
per key (its size is the number of chunks, ``span`` times smaller than the data) and joined back.

Also here: :func:`with_position`, a dense 1-based global rank over a total order, computed from a
range-partitioned sort plus per-partition offsets instead of a single-partition window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

CHUNK_SPAN = 1 << 16


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns.

    A plain equi-join makes Catalyst add ``IS NOT NULL`` filters to one side only, which gives the two
    branches of a scan-and-summary plan different subtrees, so Spark no longer reuses their common
    shuffle.  Null-safe equality adds no filter, and the shuffle is read once.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def chunk_of(order: Column, span: int = CHUNK_SPAN) -> Column:
    """The chunk number of an integer order value."""
    return F.floor(order / F.lit(span)).cast("long")


def chunk_window(keys: Sequence[str], order: str, chunk: str = "_chunk") -> Window:
    return Window.partitionBy(*keys, chunk).orderBy(order)


def prior_chunks(keys: Sequence[str], chunk: str = "_chunk") -> Window:
    """Frame over the earlier chunks of the same key, for the per-chunk summary."""
    return Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)


def _running(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str, span: int,
    combine: Callable[[str], Column], join: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add ``name``: the values of the key up to and including this row, combined per chunk and then with
    all chunks before."""
    c = df.withColumn("_chunk", chunk_of(F.col(order), span)).withColumn("_value", value.cast("long"))
    local = c.withColumn(
        "_local", combine("_value").over(chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = (
        c.groupBy(*keys, "_chunk")
        .agg(combine("_value").alias("_all"))
        .withColumn("_before", combine("_all").over(prior_chunks(keys)))
        .drop("_all")
    )
    out = join_on_keys(local, summary, [*keys, "_chunk"])
    return out.withColumn(name, join(F.col("_local"), F.col("_before")).cast("long")).drop(
        "_chunk", "_value", "_local", "_before"
    )


def running_count(
    df: DataFrame, keys: Sequence[str], order: str, flag: Column, name: str, span: int = CHUNK_SPAN
) -> DataFrame:
    """Add ``name``: the number of rows of the key up to and including this one where ``flag`` holds."""
    return _running(df, keys, order, flag, name, span, F.sum, lambda own, before: own + F.coalesce(before, F.lit(0)))


def running_max(
    df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str, span: int = CHUNK_SPAN
) -> DataFrame:
    """Add ``name``: the largest whole number ``value`` of the key up to and including this row."""
    return _running(df, keys, order, value, name, span, F.max, F.greatest)


def previous_value(
    df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, span: int = CHUNK_SPAN
) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order`` (null for the first)."""
    c = df.withColumn("_chunk", chunk_of(F.col(order), span))
    local = c.withColumn("_lag", F.lag(value).over(chunk_window(keys, order))).withColumn(
        "_first", F.row_number().over(chunk_window(keys, order)) == 1
    )
    summary = (
        c.groupBy(*keys, "_chunk")
        .agg(F.max_by(value, order).alias("_last"))
        .withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")))
        .drop("_last")
    )
    out = join_on_keys(local, summary, [*keys, "_chunk"])
    return out.withColumn(name, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_chunk", "_lag", "_first", "_carry"
    )


def fill_down(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], span: int = CHUNK_SPAN
) -> DataFrame:
    """Replace nulls in ``columns`` by the nearest non-null value above, per key in ``order``."""
    c = df.withColumn("_chunk", chunk_of(F.col(order), span))
    w = chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    local = c.select(
        *[F.col(x) for x in c.columns if x not in columns],
        *[F.last(x, ignorenulls=True).over(w).alias(x) for x in columns],
    )
    last_in_chunk = [
        F.max_by(F.col(x), F.when(F.col(x).isNotNull(), F.col(order))).alias(f"_last_{i}")
        for i, x in enumerate(columns)
    ]
    prior = prior_chunks(keys)
    summary = c.groupBy(*keys, "_chunk").agg(*last_in_chunk)
    summary = summary.select(
        *keys,
        "_chunk",
        *[F.last(f"_last_{i}", ignorenulls=True).over(prior).alias(f"_carry_{i}") for i in range(len(columns))],
    )
    out = join_on_keys(local, summary, [*keys, "_chunk"])
    return out.select(
        *[F.col(x) for x in df.columns if x not in columns],
        *[F.coalesce(F.col(x), F.col(f"_carry_{i}")).alias(x) for i, x in enumerate(columns)],
    ).select(*df.columns)


def with_position(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name``: the dense 1-based rank of each row in ``order`` (ties broken arbitrarily).

    The rows are range-partitioned and sorted, and each partition's rows are numbered locally.  The
    sorted rows are checkpointed so that the per-partition counts and the rows they number come from
    the same materialised partitions.  The offsets table has one row per partition, so broadcasting it
    is safe at any scale.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("_n")
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_mid", "_first", "_offset"
    )
