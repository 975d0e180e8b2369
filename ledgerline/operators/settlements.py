"""Settlement instructions matched to their outcomes, and the chance that a settlement fails.

Matching is first in, first out: an outcome settles the oldest open instruction that agrees with it.  It
needs no pairs of candidates.  Within a group of agreeing events in time order, let ``D`` be the outcomes
less the instructions so far.  Whenever ``D`` reaches a new maximum above zero, an outcome found nothing
open.  So an outcome matches if ``D`` before it is below its maximum ``U`` so far, and it is the match of
number ``outcomes - U``, which is also the number of its instruction.  Counts and maxima run over chunks
of each group, so a group with most of all events is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.copies import first_known
from ledgerline.operators.refdata import clean_cell
from ledgerline.operators.sequence import CHUNK_SPAN, running_count, running_max, with_position

INSTRUCTION, OUTCOMES = "SETTLE_INSTR", {"SETTLE_CONF": "settled", "FAIL": "failed"}
AGREE_ON = ("account", "alias_a", "side", "quantity")
FEATURES = 1 << 18
PRIOR = 20


def settlement_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``event_key``, ``kind``, ``at`` and ``columns`` of every distinct instruction, confirmation and fail."""
    merged = events.groupBy("event_key").agg(
        F.any_value("clock_ms").alias("clock_ms"), first_known("event_type"), *[first_known(c) for c in columns]
    )
    text = [c for c, kind in events.select(*columns).dtypes if kind == "string"]
    rows = merged.select(
        "event_key", F.upper(clean_cell(F.col("event_type"))).alias("kind"), F.timestamp_millis("clock_ms").alias("at"),
        *[(clean_cell(F.col(c)) if c in text else F.col(c)).alias(c) for c in columns],
    )
    return rows.where(F.col("kind").isin(INSTRUCTION, *OUTCOMES))


def match_settlements(events: DataFrame, agree_on: Sequence[str] = AGREE_ON, span: int = CHUNK_SPAN) -> DataFrame:
    """Every settlement instruction with its outcome, and every outcome without an instruction.

    ``status`` is ``settled`` or ``failed`` for matched instructions, ``open`` for those without an outcome
    and ``unexpected`` for outcomes that found no open instruction.  Events agree if the columns
    ``agree_on`` are equal and not null; at the same instant, instructions come first.
    """
    keys = list(agree_on)
    rows = settlement_events(events, keys)
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    instructs = F.col("kind") == INSTRUCTION
    ranked = with_position(rows.where(known).withColumn("_late", ~instructs), [*keys, "at", "_late", "event_key"], "_at")
    step = F.when(instructs, -1).otherwise(1)
    counted = running_count(ranked, keys, "_at", instructs, "_in", span)
    counted = running_count(counted, keys, "_at", ~instructs, "_out", span)
    before = F.col("_out") - F.col("_in") - step
    counted = running_max(counted, keys, "_at", before, "_missed", span)
    turn = F.when(instructs, F.col("_in")).when(before < F.col("_missed"), F.col("_out") - F.col("_missed"))
    columns = [*keys, "event_key", "kind", "at"]
    unknown = rows.where(~known).select(*columns, F.lit(None).cast("long").alias("turn"))
    numbered = counted.select(*columns, turn.alias("turn")).unionByName(unknown)

    given = numbered.where(instructs).select(*keys, "turn", F.col("event_key").alias("instruction"), F.col("at").alias("instructed_at"))
    came = numbered.where(~instructs).select(*keys, "turn", F.col("event_key").alias("outcome"), "kind", F.col("at").alias("outcome_at"))
    status = F.when(F.col("instruction").isNull(), "unexpected").when(F.col("outcome").isNull(), "open")
    for kind, name in OUTCOMES.items():
        status = status.when(F.col("kind") == kind, name)
    return given.join(came, [*keys, "turn"], "full").select(
        "instruction", "outcome", status.alias("status"), *keys, "instructed_at", "outcome_at"
    )


def fail_probabilities(events: DataFrame, learn_before: dt.datetime) -> DataFrame:
    """``(event_key, outcome_at, failed, fail_probability)`` of the settlements that came out at
    ``learn_before`` or later, by a logistic regression on those before.

    The model sees who settled what through whom: account, listing, side, currency, broker and the order
    of magnitude of the quantity, hashed into a fixed number of weights.  Missing and new values count for
    nothing.  Its penalty weighs as much as ``PRIOR`` settlements, so a value seen a few times moves little.
    Without earlier settlements every probability is one half.
    """
    outcomes = settlement_events(events, ["account", "alias_a", "side", "currency", "quantity", "payload"])
    magnitude = F.floor(F.log10(F.when(F.col("quantity") > 0, F.col("quantity")))).cast("string")
    outcomes = outcomes.where(F.col("kind") != INSTRUCTION).select(
        "event_key", F.col("at").alias("outcome_at"), (F.col("kind") == "FAIL").alias("failed"), "account", "alias_a", "side",
        "currency", magnitude.alias("magnitude"), F.try_variant_get(F.try_parse_json("payload"), "$.broker", "string").alias("broker"),
    )
    seen = ["account", "alias_a", "side", "currency", "magnitude", "broker"]
    hashed = FeatureHasher(inputCols=seen, outputCol="features", numFeatures=FEATURES).transform(outcomes)
    past, later = hashed.where(F.col("outcome_at") < learn_before), hashed.where(F.col("outcome_at") >= learn_before)
    result = ["event_key", "outcome_at", "failed"]
    count = past.count()
    if not count:
        return later.select(*result, F.lit(0.5).alias("fail_probability"))
    fit = LogisticRegression(labelCol="label", regParam=PRIOR / count, standardization=False, maxIter=50)
    model = fit.fit(past.select("features", F.col("failed").cast("double").alias("label")))
    scored = model.transform(later)
    return scored.select(*result, F.get(vector_to_array("probability"), F.lit(1)).alias("fail_probability"))
