"""Operations monitoring over trade events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.anomalies import flag_settlement_days, settlement_days
from ledgerline.session import use_utc
from ledgerline.sources.tables import read_table


def settlement_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """Accounts' settlement days with fail spikes, high fail rates or missing confirmations."""
    use_utc(spark)
    return flag_settlement_days(settlement_days(read_table(spark, root, "trade_events")))


SETTLEMENT_ANOMALY_DETECTION_SQL = """
WITH d AS (SELECT event_key, any_value(account) AS account, any_value(trade_date) AS trade_date,
                  upper(trim(any_value(event_type))) AS kind
           FROM trade_events GROUP BY event_key),
s AS (SELECT account, trade_date, count(*) FILTER (WHERE kind = 'SETTLE_INSTR') AS instructions,
             count(*) FILTER (WHERE kind = 'SETTLE_CONF') AS confirmations,
             count(*) FILTER (WHERE kind = 'FAIL') AS fails
      FROM d WHERE kind IN ('SETTLE_INSTR', 'SETTLE_CONF', 'FAIL') GROUP BY account, trade_date),
b AS (SELECT account, avg(fails::DOUBLE) AS baseline_fails, stddev_pop(fails::DOUBLE) AS sd FROM s GROUP BY account),
j AS (SELECT s.*, b.baseline_fails,
             CASE WHEN b.sd > 0 THEN (s.fails - b.baseline_fails) / b.sd END AS z_score,
             s.fails / (s.instructions + s.confirmations + s.fails) AS fail_rate
      FROM s JOIN b ON s.account IS NOT DISTINCT FROM b.account),
r AS (SELECT *, list_filter([
         CASE WHEN fails >= 2 AND z_score >= 3 THEN 'FAIL_SPIKE' END,
         CASE WHEN instructions + confirmations + fails >= 4 AND fail_rate >= 0.5 THEN 'HIGH_FAIL_RATE' END,
         CASE WHEN instructions >= 4 AND confirmations * 2 < instructions THEN 'CONFIRMATION_GAP' END],
         lambda x: (x IS NOT NULL)) AS reasons FROM j)
SELECT account, trade_date, instructions, confirmations, fails, fail_rate, baseline_fails, z_score, reasons
FROM r WHERE len(reasons) > 0
"""
