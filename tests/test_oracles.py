"""Every job that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import accounts, events, feeds, filtering, monitoring, refdata, trades
from oracle import assert_same

MODULES = [accounts, filtering, events, refdata, feeds, monitoring, trades]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_")
]


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, sf01, module, job):
    df = getattr(module, job)(spark, sf01)
    assert_same(df, sf01, getattr(module, job.upper() + "_SQL"))
