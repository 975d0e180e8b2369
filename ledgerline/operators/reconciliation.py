"""Cash reconciliation: what delivered trades should have moved against what was reported to move.

Amounts are exact decimals (up to 12 places) until the balances are rounded.  Movements are added up per
account, currency and day before balances run over the days, so an account with most of all movements has
no more rows there than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.transforms import ASCII_WHITESPACE

TRADE_SOURCES, CASH_SOURCE = ("trades_eu", "trades_us"), "cash"
AMOUNT, BALANCE = "decimal(38,12)", "decimal(38,2)"


def _field(name: str) -> Column:
    """A field of a delivered row by its column's name; null if its source has no such column or it is empty."""
    value = F.get("values", F.array_position("expected_columns", F.lit(name)).cast("int") - 1)
    return F.when(F.array_contains("expected_columns", name) & (value != ""), value)


def cash_movements(clean: DataFrame, sources: DataFrame) -> DataFrame:
    """``(account, currency, balance_date, expected, reported)``: one row per delivered trade or movement.

    ``clean`` has the valid rows of feed files (``source``, ``fields``), ``sources`` their column names, one
    row per source.  Rows of a source that agree in every trimmed field count once, so a file delivered
    again changes nothing.  A sale brings quantity times price in, a purchase takes it out.
    """
    values = F.transform("fields", lambda f: F.btrim(f, F.lit(ASCII_WHITESPACE))).alias("values")
    used = clean.where(F.col("source").isin(*TRADE_SOURCES, CASH_SOURCE)).select("source", values).distinct()
    named = used.join(F.broadcast(sources.select("source", "expected_columns")), "source")
    worth = _field("quantity").cast("decimal(10,0)") * _field("price").cast("decimal(27,12)")
    expected = F.when(_field("side") == "S", worth).when(_field("side") == "B", -worth)
    traded = F.col("source") != CASH_SOURCE
    day = F.when(traded, F.coalesce(_field("settle_date"), _field("trade_date"))).otherwise(_field("value_date"))
    return named.select(
        F.coalesce(_field("account"), F.lit("")).alias("account"), _field("currency").alias("currency"),
        day.cast("date").alias("balance_date"), F.when(traded, expected).cast(AMOUNT).alias("expected"),
        F.when(~traded, _field("amount")).cast(AMOUNT).alias("reported"),
    )


def reconcile(movements: DataFrame) -> DataFrame:
    """Both running balances on every day that either side moves, their difference and whether it is a break."""
    keys = ["account", "currency", "balance_date"]
    none = F.lit(0).cast(AMOUNT)
    days = movements.groupBy(*keys).agg(
        *[F.coalesce(F.sum(side), none).alias(side) for side in ("expected", "reported")]
    )
    so_far = Window.partitionBy("account", "currency").orderBy("balance_date").rowsBetween(Window.unboundedPreceding, 0)
    balances = days.select(
        *keys, *[F.round(F.sum(s).over(so_far), 2).cast(BALANCE).alias(f"{s}_balance") for s in ("expected", "reported")]
    )
    difference = (F.col("reported_balance") - F.col("expected_balance")).cast(BALANCE)
    return balances.withColumn("difference", difference).withColumn(
        "status", F.when(F.col("difference") == 0, "matched").otherwise("break")
    )
