"""Plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from ledgerline.plans import events, feeds, filtering, refdata


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [events.hlc_assign, events.publisher_clock_drift, refdata.fill_down, refdata.enrich_lines, feeds.feed_framed_lines],
    ids=lambda f: f.__name__,
)
def test_no_single_partition_exchange(spark, sf01, job):
    # A window or sort over all rows in one task would not survive a hot key at scale.
    assert "SinglePartition" not in _plan(job(spark, sf01))


def test_hlc_windows_are_partitioned_by_publisher_and_chunk(spark, sf01):
    plan = _plan(events.hlc_assign(spark, sf01))
    assert "hashpartitioning(publisher_id" in plan and "_chunk" in plan


def test_projection_prunes_columns_at_the_scan(spark, sf01):
    plan = _plan(filtering.filter_terms(spark, sf01))
    assert "ReadSchema: struct<event_key:string,currency:string>" in plan


def test_one_publisher_is_picked_in_the_scan(spark, sf01):
    from ledgerline.plans.events import BUSIEST_PUBLISHER, stamped_publisher

    plan = stamped_publisher(spark, sf01, BUSIEST_PUBLISHER)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(publisher_id,{int(BUSIEST_PUBLISHER, 16)})" in plan
