"""The event store's files, index and range scans, and copies of events merged into one row."""

# Every event below is made up for the tests.

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ledgerline.functions.event_ids import day_bounds
from ledgerline.operators.copies import merged_events
from ledgerline.operators.refdata import distinct_event_aliases
from ledgerline.plans import events
from ledgerline.sources.event_store import read_index, scan_ids

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def store(spark, sf01, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("event store") / "a+b")
    written = events.build_event_store(events.stamped_events(spark, sf01, events.STORE_COLUMNS_FROM_EVENTS), path)
    return path, written.select("event_id", "event_key", "hlc_ms").toPandas().sort_values("event_id"), written.schema


def test_files_are_sorted_and_hold_one_day(spark, store):
    path, written, _ = store
    index = read_index(spark, f"{path}/index").toPandas().sort_values("first_id")
    assert index.rows.sum() == len(written)
    assert (index.last_id[:-1].to_numpy() < index.first_id[1:].to_numpy()).all()
    for file in index.head(40).itertuples():
        ids = pq.read_table(file.path.removeprefix("file:"), columns=["event_id"]).column(0).to_pylist()
        assert ids == sorted(ids) and (ids[0], ids[-1], len(ids)) == (file.first_id, file.last_id, file.rows)
        assert {dt.date.fromtimestamp(int(i[:12], 16) / 1000) for i in ids} == {file.day}


def test_range_scans_rank_rows_and_open_only_files_in_range(spark, store):
    path, written, schema = store
    index, ids = read_index(spark, f"{path}/index"), written.event_id.tolist()
    for first, last in [(ids[7], ids[-9]), (None, None), (ids[50], ids[50]), day_bounds(dt.date(2024, 5, 31)), ("~", None)]:
        scan = scan_ids(index, schema, first, last)
        wanted = [i for i in ids if (first or "") <= i <= (last or "~")]
        assert sorted((r.position, r.event_id) for r in scan.collect()) == list(enumerate(wanted, 1))
    day = scan_ids(index, schema, *day_bounds(dt.date(2024, 5, 31)))
    assert 0 < len(day.inputFiles()) < 4


def test_copies_are_merged_column_by_column(spark):
    rows = [
        ("a", T0 + dt.timedelta(seconds=2), "late", 2.0), ("a", T0, None, 1.0), ("a", T0 + dt.timedelta(seconds=1), " soon ", None),
        ("b", T0, None, None),
    ]
    copies = spark.createDataFrame(rows, "event_key string, arrived_at timestamp, alias_a string, price double")
    found = {tuple(r) for r in merged_events(copies, ["alias_a", "price"]).collect()}
    assert found == {("a", " soon ", 1.0), ("b", None, None)}
    assert {tuple(r) for r in distinct_event_aliases(copies).collect()} == {("a", "soon"), ("b", None)}
