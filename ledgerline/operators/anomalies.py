"""Settlement monitoring: flag unusual settlement days per account.

Events are de-duplicated first (one row per event key).  Settlement events are those typed
SETTLE_INSTR, SETTLE_CONF or FAIL, after trimming and upper-casing the type.  Per account and trade
date the job counts instructions, confirmations and fails, and compares the day's fails with the
account's own baseline (mean and population standard deviation of its daily fails).  A day is
flagged with one or more reasons:

* ``FAIL_SPIKE``        at least ``min_spike_fails`` fails and a z-score of at least ``z_limit``;
* ``HIGH_FAIL_RATE``    at least ``min_events`` settlement events, half or more of them fails;
* ``CONFIRMATION_GAP``  at least ``min_events`` instructions and fewer confirmations than half of them.

Everything is two aggregations and one join on the account; the per-account baseline is an
aggregate, so a very busy account is combined map-side rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.copies import merged_events

SETTLEMENT_TYPES = ("SETTLE_INSTR", "SETTLE_CONF", "FAIL")


def settlement_days(events: DataFrame) -> DataFrame:
    """Per (account, trade_date): instructions, confirmations and fails of distinct events."""
    distinct = merged_events(events, ["account", "trade_date", "event_type"])
    kind = F.upper(F.trim(F.col("event_type")))
    settled = distinct.withColumn("_kind", kind).where(F.col("_kind").isin(*SETTLEMENT_TYPES))
    return settled.groupBy("account", "trade_date").agg(
        F.count_if(F.col("_kind") == "SETTLE_INSTR").alias("instructions"),
        F.count_if(F.col("_kind") == "SETTLE_CONF").alias("confirmations"),
        F.count_if(F.col("_kind") == "FAIL").alias("fails"),
    )


def flag_settlement_days(
    days: DataFrame, z_limit: float = 3.0, min_spike_fails: int = 2, min_events: int = 4
) -> DataFrame:
    """Flagged days with their counts, fail rate, the account's baseline and the reasons."""
    baseline = days.groupBy("account").agg(
        F.avg(F.col("fails").cast("double")).alias("baseline_fails"),
        F.stddev_pop(F.col("fails").cast("double")).alias("_std"),
    )
    joined = days.join(baseline, days["account"].eqNullSafe(baseline["account"])).drop(baseline["account"])
    events = F.col("instructions") + F.col("confirmations") + F.col("fails")
    z = F.when(F.col("_std") > 0, (F.col("fails") - F.col("baseline_fails")) / F.col("_std"))
    rate = F.col("fails") / events
    reasons = F.array_compact(
        F.array(
            F.when((F.col("fails") >= min_spike_fails) & (z >= z_limit), F.lit("FAIL_SPIKE")),
            F.when((events >= min_events) & (rate >= 0.5), F.lit("HIGH_FAIL_RATE")),
            F.when(
                (F.col("instructions") >= min_events) & (F.col("confirmations") * 2 < F.col("instructions")),
                F.lit("CONFIRMATION_GAP"),
            ),
        )
    )
    out = joined.select(
        "account",
        "trade_date",
        "instructions",
        "confirmations",
        "fails",
        rate.alias("fail_rate"),
        "baseline_fails",
        z.alias("z_score"),
        reasons.alias("reasons"),
    )
    return out.where(F.size("reasons") > 0)
