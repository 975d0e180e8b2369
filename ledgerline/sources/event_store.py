"""The event store: Parquet files in ID order, each within one UTC day, and an index of them.

``<store>/files/day=…/`` holds the events and ``<store>/index`` one row per file with its day, its first
and last ID and its number of rows.  Event IDs lead with the time, so files don't overlap.  Readers pick
files from the index and list no folder.  Because a file is sorted, a row's place in it and the counts of
the files before it give its rank by ID without sorting anything again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

INDEX = "path string, day date, first_id string, last_id string, rows long"


def store_day() -> Column:
    """The UTC day that an event is stored under."""
    return F.to_date(F.timestamp_millis(F.col("hlc_ms")))


def write_files(ranged: DataFrame, folder: str) -> DataFrame:
    """Write events, range-partitioned by ``event_id``, to a new folder and return the index of its files."""
    spark = ranged.sparkSession
    (
        ranged.withColumn("day", store_day())
        .sortWithinPartitions("day", "event_id")
        .write.mode("errorifexists")
        .partitionBy("day")
        .parquet(folder)
    )
    schema = StructType().add("event_id", "string").add("day", DateType())
    # File names come as URIs; readers take plain paths.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path")
    return spark.read.schema(schema).parquet(folder).groupBy(path, "day").agg(
        F.min("event_id").alias("first_id"), F.max("event_id").alias("last_id"), F.count(F.lit(1)).alias("rows")
    )


def write_store(ranged: DataFrame, store: str) -> None:
    """Write a whole store: its files, then their index."""
    write_files(ranged, f"{store}/files").write.mode("errorifexists").parquet(f"{store}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX).parquet(path)


def read_files(index: DataFrame, schema: StructType | str, *conditions: Column) -> DataFrame:
    """Events of the indexed files that meet all ``conditions`` on the index columns."""
    spark = index.sparkSession
    chosen = reduce(DataFrame.where, conditions, index)
    paths = [r.path for r in chosen.select("path").toLocalIterator()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def scan_ids(index: DataFrame, schema: StructType | str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Events with IDs from ``first`` to ``last``, both included and compared as text, with ``position``,
    the rank by ID within the selection.  Files outside the range are not opened."""
    start, stop = F.lit(first or ""), F.lit(last or "~")
    stored = read_files(index, schema, F.col("last_id") >= start, F.col("first_id") <= stop)
    if not stored.inputFiles():
        return stored.withColumn("position", F.lit(None).cast("long"))
    picked = stored.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    ).where(F.col("event_id").between(start, stop))
    # One row per file of the selection.
    earlier = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        picked.groupBy("_file").agg(F.min("event_id").alias("_first"), F.min("_row").alias("_skipped"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("_file", (F.col("_before") - F.col("_skipped")).alias("_offset"))
    )
    return picked.join(offsets, "_file").withColumn("position", F.col("_row") + F.col("_offset") + 1).drop(
        "_file", "_row", "_offset"
    )
