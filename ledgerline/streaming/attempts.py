"""Micro-batch outputs that appear once, however often a batch is retried.

Each attempt at part ``P`` of micro-batch ``N`` writes into a new folder
``<root>/batch_id=N/part=P/attempt=<id>`` and, when all of its outputs are written, an empty
``_COMMITTED`` marker file.  Readers take, for every part, exactly one committed attempt (the first by
attempt ID), so a part that ran twice is counted once, and a half-written attempt is never read.
:func:`release` moves a committed attempt's outputs to where their users look for them.  All listing goes
through the Hadoop FileSystem API, so any shared file system works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def new_attempt(root: str, batch_id: int, part: int = 0) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}/part={part}/attempt={uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def remove_folder(spark: SparkSession, made: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, path = _fs(spark, made)
    fs.delete(path, True)


def mark_committed(spark: SparkSession, attempt: str) -> None:
    fs, marker = _fs(spark, f"{attempt}/{MARKER}")
    fs.create(marker, False).close()


def committed_attempts(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """One committed attempt folder per part (of batches ``< before`` when given), in order."""
    fs, markers = _fs(spark, f"{root.rstrip('/')}/batch_id=*/part=*/attempt=*/{MARKER}")
    chosen: dict[tuple[int, int], str] = {}
    for status in fs.globStatus(markers) or []:
        path = status.getPath().getParent().toString()
        batch, part = (int(folder.split("=")[1]) for folder in path.split("/")[-3:-1])
        if (before is None or batch < before) and path < chosen.get((batch, part), "~"):
            chosen[batch, part] = path
    return [chosen[key] for key in sorted(chosen)]


def read_committed(spark: SparkSession, root: str, sub: str, before: int | None = None) -> DataFrame | None:
    """The Parquet output ``sub`` of the chosen attempts, or None when no batch has committed."""
    folders = [f"{a}/{sub}" for a in committed_attempts(spark, root, before)]
    if not folders:
        return None
    return spark.read.parquet(*folders)


def release(spark: SparkSession, attempt: str, outputs: list[str], to: str) -> None:
    """Move the files of an attempt's ``outputs`` to the same places below ``to``.

    What an interrupted call has moved is no longer in the attempt, so a repeated call moves the rest.
    """
    for output in outputs:
        fs, source = _fs(spark, f"{attempt}/{output}")
        fs.mkdirs(_fs(spark, f"{to}/{output}")[1])
        files = fs.listFiles(source, True) if fs.exists(source) else None
        while files is not None and files.hasNext():
            path = files.next().getPath()
            if path.getName().startswith(("_", ".")) or "/_" in path.toString().split(attempt)[-1]:
                continue
            _, target = _fs(spark, to + path.toString().split(attempt, 1)[-1])
            fs.mkdirs(target.getParent())
            if not fs.rename(path, target):
                raise RuntimeError(f"could not move {path} to {target}")
