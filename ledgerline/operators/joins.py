"""Equi-joins that stay balanced when one key carries a large share of the rows.

A plain shuffle join sends every row of a key to one task; if a third of all events share one alias,
that task does a third of the work.  :func:`salted_join` finds the hot keys of the large side first
(an aggregate over the join key only, combined map-side), spreads each hot key's rows over as many
buckets as its row count asks for, and replicates only the matching small-side rows once per bucket.
Cold keys join as usual, and Spark's adaptive skew-join handling remains on as a second line of defence.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000


def hot_keys(df: DataFrame, keys: Sequence[str], rows_per_task: int, max_keys: int) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_task`` rows, heaviest first, and their ``_salts``: the
    number of tasks that their rows fill.  Null keys count as keys.

    At most ``max_keys`` are returned.  Any other key has at most a ``max_keys``-th of all rows, so with
    one per shuffle partition it fits a partition of average size and needs no salt.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_task)
    heaviest = counts.orderBy(F.desc("_rows")).limit(max_keys)
    return heaviest.select(*keys, F.ceil(F.col("_rows") / rows_per_task).alias("_salts"))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """``big.join(small, keys, how)`` for ``how`` in inner/left, with hot keys of ``big`` split.

    The hot keys are collected to the driver: at most one per shuffle partition, so the list is
    bounded whatever the data size.  With no hot key the join is left to Spark (broadcast or
    sort-merge, with adaptive skew handling).  Rows with a null key match nothing and are spread
    without replicating anything.  ``spread_by`` picks the bucket of a hot row (default: a hash of all
    of ``big``'s columns); it must be deterministic so that a retried task puts every row in the same
    bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    spark = big.sparkSession
    max_keys = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = hot_keys(big, keys, rows_per_task, max_keys)
    hot_rows = found.collect()
    if not hot_rows:
        return big.join(small, list(keys), how)
    hot = F.broadcast(spark.createDataFrame(hot_rows, found.schema))
    spread = spread_by if spread_by is not None else F.xxhash64(*[F.col(c) for c in big.columns])
    no_key = F.lit(False)
    for key in keys:
        no_key = no_key | F.col(key).isNull()
    salts = F.when(no_key, F.lit(max_keys)).otherwise(F.coalesce("_salts", F.lit(1)))
    big_salted = big.join(hot, list(keys), "left").withColumn("_salt", F.pmod(spread, salts)).drop("_salts")
    small_salted = (
        small.join(hot, list(keys), "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_salts", F.lit(1)) - 1)))
        .drop("_salts")
    )
    return big_salted.join(small_salted, [*keys, "_salt"], how).drop("_salt")
