"""Continuous feed ingestion.

The stream carries the inbox listing (``file_path, source, size_bytes, modified_at``) as files arrive.
However many arrive at once, they are ingested in parts of at most ``files_per_part``, oldest first by
``(modified_at, file_path)``, each by the batch ingestion of :mod:`ledgerline.plans.feeds`.  If one part is
not enough, the lines of all waiting files are first written in that order, so no part scans the whole table.

A part writes its outputs to a folder of its own and is committed when all are there; only then are they
moved to the output root, where each object has its key.  Spark's checkpoint records which arrivals each
micro-batch took, and the committed parts tell which of its files are done.  So a stream that is stopped
or fails at any point resumes with the first file that is not, and leaves every output once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.feeds import INGEST_COLUMNS, OUTPUTS, FeedTables, ingest_batch
from ledgerline.session import checkpoint_root, fresh_output_dir
from ledgerline.streaming.attempts import (
    committed_attempts, mark_committed, new_attempt, read_committed, release, remove_folder,
)

FILES_PER_PART = 1_000


def _age() -> Column:
    """A file's time as a number; files without one come first."""
    return F.coalesce(F.unix_micros("modified_at"), F.lit(-(1 << 63)))


class FeedBatchIngestor:
    """``foreachBatch`` handler: ingest the inbox files of one micro-batch, a part at a time."""

    def __init__(
        self, lines: DataFrame, sources: DataFrame, outcomes: DataFrame, out_root: str, files_per_part: int = FILES_PER_PART
    ):
        self.lines = lines
        self.sources = sources
        self.outcomes = outcomes
        self.out_root = out_root.rstrip("/")
        self.files_per_part = files_per_part
        self.parts_root = f"{self.out_root}/_parts"

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        checkpoint_root(spark)
        listing = files.select("file_path", "source", "size_bytes", "modified_at").dropDuplicates(["file_path"]).checkpoint()
        self._release_last(spark)
        sorted_lines = None
        while True:
            done = read_committed(spark, self.parts_root, "outcomes")
            waiting = listing if done is None else listing.join(done.select("file_path"), "file_path", "left_anti")
            # At most files_per_part rows; as literals their names reach the scan of the lines table,
            # so its statistics (or partitions) skip every other file's lines.
            part = waiting.orderBy("modified_at", "file_path").limit(self.files_per_part).collect()
            if not part:
                break
            own = spark.createDataFrame(part, waiting.schema)
            if sorted_lines is None and len(part) == self.files_per_part:
                sorted_lines = fresh_output_dir(spark, "feed-lines")
                self._sort_lines(waiting, sorted_lines)
            lines = self.lines
            if sorted_lines is not None:
                ends = own.agg(F.min(_age()), F.max(_age())).first()
                lines = spark.read.parquet(sorted_lines).where(F.col("_age").between(*ends)).select(self.lines.columns)
            lines = lines.where(F.col("file_path").isin([r.file_path for r in part]))
            attempts = committed_attempts(spark, self.parts_root)
            published = spark.read.schema("object_key string").json(f"{self.out_root}/manifest") if attempts else None
            attempt = new_attempt(self.parts_root, batch_id, len(attempts))
            result = ingest_batch(FeedTables(own, lines, self.sources, self.outcomes), attempt, published)
            result.write.parquet(f"{attempt}/outcomes")
            mark_committed(spark, attempt)
            self._release_last(spark)
        if sorted_lines is not None:
            remove_folder(spark, sorted_lines)

    def _sort_lines(self, waiting: DataFrame, folder: str) -> None:
        """Write the lines of all waiting files in the order of ingestion, so that a part reads only its own."""
        order = ["_age", "file_path", "line_no"]
        aged = self.lines.join(waiting.select("file_path", _age().alias("_age")), "file_path")
        parts = int(self.lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        aged.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(folder)

    def _release_last(self, spark: SparkSession) -> None:
        """Move the outputs of the last committed part into place; those before it were moved already."""
        for attempt in committed_attempts(spark, self.parts_root)[-1:]:
            release(spark, attempt, OUTPUTS, self.out_root)

    def read_outcomes(self, spark: SparkSession) -> DataFrame:
        out = read_committed(spark, self.parts_root, "outcomes")
        if out is None:
            raise RuntimeError("no micro-batch has committed yet")
        return out.select(*INGEST_COLUMNS)


def run_feed_stream(
    listing_stream: DataFrame, ingestor: FeedBatchIngestor, checkpoint: str, available_now: bool = True
):
    """Start the ingestion stream; with ``available_now`` it drains the backlog and stops."""
    writer = listing_stream.writeStream.foreachBatch(ingestor).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def listing_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The inbox listing as a stream of Parquet files, oldest first, ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(folder)
    )
