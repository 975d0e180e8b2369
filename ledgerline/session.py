"""Session settings shared by the jobs: UTC time, checkpoint and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "ledgerline.output.dir"


def use_utc(spark: SparkSession) -> None:
    """All jobs read and write instants in UTC; day boundaries are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder used to cut lineage.

    Taken from the context, else from ``spark.checkpoint.dir``.  Only a local-mode session with
    neither set gets a fresh temporary folder; on a cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables: ``ledgerline.output.dir`` or a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/outputs"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the output root for one run of one job (created by the
    first write into it)."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"
