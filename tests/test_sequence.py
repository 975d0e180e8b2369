"""The chunked scans equal their one-pass definitions, whatever the chunk span."""

# Every row below is made up for the tests.

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.sequence import fill_down, previous_value, running_count


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for order in range(300):
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b"])
        value = rng.choice([None, None, "x", "y", "z"]) if rng.random() < 0.8 else None
        rows.append((key, order * 2 + rng.randint(0, 1), value, rng.randint(0, 5)))
    return rows


@pytest.mark.parametrize("span", [1, 3, 16, 1 << 16])
def test_chunked_scans_equal_one_pass(spark, span):
    rows = _rows(span)
    df = spark.createDataFrame(rows, "k string, o long, v string, n int")
    counted = {(r.k, r.o): r.c for r in running_count(df, ["k"], "o", F.col("v").isNotNull(), "c", span).collect()}
    prev = {(r.k, r.o): r.p for r in previous_value(df, ["k"], "o", "n", "p", span).collect()}
    filled = {(r.k, r.o): r.v for r in fill_down(df, ["k"], "o", ["v"], span).collect()}
    seen, last_n, last_v = {}, {}, {}
    for k, o, v, n in sorted(rows, key=lambda r: (r[0], r[1])):
        seen[k] = seen.get(k, 0) + (v is not None)
        assert counted[(k, o)] == seen[k]
        assert prev[(k, o)] == last_n.get(k)
        last_n[k] = n
        if v is not None:
            last_v[k] = v
        assert filled[(k, o)] == last_v.get(k)
