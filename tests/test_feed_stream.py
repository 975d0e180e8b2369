"""Continuous ingestion in bounded parts: an interrupted part leaves every output once."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

from ledgerline.plans import feeds
from ledgerline.streaming import feed_stream
from ledgerline.streaming.feed_stream import FeedBatchIngestor


def _objects(root: Path) -> Counter:
    """How often each object's content was published, by its folder; names of part files differ between runs."""
    found = Counter()
    for output in feeds.OUTPUTS:
        for file in (root / output).rglob("*"):
            hidden = any(p.startswith(("_", ".")) for p in file.relative_to(root).parts)
            if file.is_file() and not hidden and file.stat().st_size and output in ("clean", "rejects"):
                name = file.relative_to(root) if output == "clean" else file.parent.relative_to(root)
                found[str(name), file.read_bytes()] += 1
    return found


@pytest.mark.parametrize("step", ["mark_committed", "release"])
def test_interrupted_part_leaves_every_output_once(spark, data_root, tmp_path, monkeypatch, step):
    tables = feeds.feed_tables(spark, os.path.join(data_root, "odd"))
    expected = feeds.ingest_batch(tables, str(tmp_path / "batch"))
    half = -(-tables.inbox.count() // 2)
    ingestor = FeedBatchIngestor(tables.lines, tables.sources, tables.outcomes, str(tmp_path / "stream"), half)
    with monkeypatch.context() as broken:
        def stop(*_):
            raise InterruptedError

        broken.setattr(feed_stream, step, stop)
        with pytest.raises(InterruptedError):
            ingestor(tables.inbox, 0)
    ingestor(tables.inbox, 0)
    ingestor(tables.inbox, 0)  # as after a stop between the last part and the stream's own checkpoint
    outcomes = ingestor.read_outcomes(spark)
    assert Counter(map(tuple, outcomes.collect())) == Counter(map(tuple, expected.collect()))
    assert _objects(tmp_path / "stream") == _objects(tmp_path / "batch")
    for output in ("errors", "archive", "manifest", "archive_listing"):
        read = lambda root: Counter(tuple(r) for r in spark.read.text(f"{tmp_path}/{root}/{output}").where("value NOT LIKE 'file_path%'").select("value").collect())
        assert read("stream") == read("batch")
    parts = {str(p.parent) for p in (tmp_path / "stream" / "_parts").rglob("_COMMITTED")}
    assert len(parts) == 2


def test_parts_do_not_scan_the_lines_of_all_files(spark, data_root, tmp_path):
    tables = feeds.feed_tables(spark, os.path.join(data_root, "odd"))
    read = spark.sparkContext.accumulator(0)

    def count(rows):
        for row in rows:
            read.add(1)
            yield row

    lines = spark.createDataFrame(tables.lines.rdd.mapPartitions(count), tables.lines.schema)
    third = -(-tables.inbox.count() // 3)
    ingestor = FeedBatchIngestor(lines, tables.sources, tables.outcomes, str(tmp_path / "stream"), third)
    ingestor(tables.inbox, 0)
    assert len(list((tmp_path / "stream" / "_parts").rglob("_COMMITTED"))) == 3
    # Once to find the order and once to write it.
    assert read.value <= 2 * tables.lines.count()
