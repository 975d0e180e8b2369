"""Every library job runs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import accounts, events, feeds, filtering, monitoring, refdata, trades

JOBS = [
    (m, n)
    for m in (accounts, filtering, events, refdata, feeds, monitoring, trades)
    for n in dir(m)
    if n.upper() + "_SQL" in dir(m)
] + [(refdata, "listing_maps"), (refdata, "canonical_export_json"), (refdata, "canonical_export_flat"),
     (refdata, "lookup_alias"), (feeds, "feed_framed_lines"), (feeds, "feed_ingest_batch")]


@pytest.mark.parametrize("module,job", JOBS, ids=[n for _, n in JOBS])
def test_job_runs_on_odd_rows(spark, data_root, module, job):
    root = os.path.join(data_root, "odd")
    df = getattr(module, job)(spark, root)
    assert df.count() >= 0
