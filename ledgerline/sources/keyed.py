"""Tables stored for loads by key: Parquet in hash buckets, sorted by key within each.

A load finds the buckets of its keys first and reads no other; within a bucket, the statistics of the
sorted row groups skip most of the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_keyed(table: DataFrame, key: str, path: str, buckets: int = BUCKETS) -> None:
    """Write ``table`` under a new folder, one sub-folder per bucket of ``key``."""
    (
        table.withColumn("bucket", _bucket(key, buckets))
        .repartition("bucket")
        .sortWithinPartitions("bucket", key)
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .parquet(path)
    )


def load_keyed(spark: SparkSession, path: str, keys: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows of a keyed table whose ``key`` is among those of ``keys``, each once.

    Only bucket numbers reach the driver.  ``buckets`` is the number the table was written with.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    needed = [r.bucket for r in wanted.select(_bucket(key, buckets).alias("bucket")).distinct().collect()]
    stored = spark.read.parquet(path).where(F.col("bucket").isin(needed))
    return stored.drop("bucket").join(wanted, key, "left_semi")
