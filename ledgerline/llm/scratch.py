"""Intermediate tables of one run, written to the shared folder that the session names.

A written table cuts the lineage, survives lost executors and gives the planner real sizes.  Unlike a
checkpoint it does not carry the planner's constraints along, which pile up over the rounds of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import fresh_output_dir


class Scratch:
    """Writes tables under a new folder of its own; ``drop`` removes one that no later step reads."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.made = spark, fresh_output_dir(spark, name), 0

    def keep(self, table: DataFrame, by: str | None = None) -> DataFrame:
        """Write ``table``, into one folder per value of ``by`` if given, and return it as read back."""
        self.made += 1
        path = f"{self.root}/{self.made}"
        table.write.parquet(path, partitionBy=by)
        kept = self.spark.read.schema(table.schema).parquet(path)
        kept.scratch_path = path
        return kept

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(table.scratch_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
