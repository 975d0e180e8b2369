"""Mix sources to target weights, in fixed-length blocks of tokens, with DataFrame functions only.

1. Each source's documents, in order of their ids, are one stream of tokens, cut into blocks of equal
   length.  Running sums over bounded chunks place the documents, so no source sits in one task.
2. A source's target, in blocks, is its number of slots.  Each slot draws its output shard at random, so
   the source counts of every shard are multinomial.
3. A pseudorandom permutation of the source's block indexes says which block fills which slot; a source
   that is repeated runs through all its blocks before any comes again.
4. Blocks join their slots by index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.sequence import running_count

BLOCK = 128
_TOKEN = r"[^\x20\x09-\x0D]+"
_ROUNDS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times all tokens by
    weight.  A target stops at ``most`` times its source's size; what is over goes to the others by weight
    until none is above.  That is one level for all sources: taken by rising ratio of cap to weight,
    sources are capped while the level, shared by those after them, is above their ratio.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(table, F.pmod(place, F.lit(len(weights))))).withColumn(
        "cap", F.col("source_size") * most
    )
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    ranked = ranked.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    shared = F.coalesce(open_level.over(everything)["level"], F.lit(float("inf")))
    return ranked.select("source", "source_size", F.least("cap", F.col("weight") * shared).alias("target"))


def _permuted(index: Column, side: Column, source: Column, seed: int) -> Column:
    """A pseudorandom permutation of 0 to side * side - 1: two digits, each shifted by a hash of the other."""
    high, low = F.floor(index / side).cast("long"), F.pmod(index, side)
    for turn in range(_ROUNDS):
        high, low = low, F.pmod(high + F.pmod(F.xxhash64(F.lit(seed + turn), source, low), side), side)
    return high * side + low


def mix_sources(
    docs: DataFrame, *, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    shards: int = 64, block: int = BLOCK, seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents, and the documents with their sizes and targets.

    ``docs`` needs ``doc_id`` (unique, never null), ``source`` (null is a source) and ``text`` (null and blank
    have size 0).  The first table has one row per document piece and slot: ``doc_id``, ``source``,
    ``start`` and ``stop`` (token positions in the document), ``shard``, ``slot`` and ``copy`` (0 for a token's
    first time in the mix).  The second has ``doc_id``, ``size``, ``source_size``, ``target``.  Reruns agree.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_TOKEN)), F.lit(0)).cast("long").alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.greatest(F.ceil(F.col("source_size") / block), F.lit(1)).cast("long")
    sources = source_targets(sizes, weights, share, most).withColumn("blocks", blocks).withColumn(
        # As many slots per block as the target has tokens per token of the source.
        "slots", F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long")
    )
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    placed = running_count(sized, ["source"], "doc_id", F.col("size"), "end")
    documents = placed.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    start = F.col("end") - F.col("size")
    first, last = F.floor(start / block), F.floor((F.col("end") - 1) / block)
    pieces = (
        documents.where("size > 0").withColumn("index", F.explode(F.sequence(first, last)))
        .select(
            "doc_id", "source", "index",
            (F.greatest(start, F.col("index") * block) - start).alias("start"),
            (F.least("end", (F.col("index") + 1) * block) - start).alias("stop"),
        )
    )
    step = 1 << 12
    side = F.ceil(F.sqrt("blocks")).cast("long")
    # Slot numbers of one pass over a source run through the whole square; places beyond the last
    # block stay empty, and the last, partial pass covers the same share of the square as of the blocks.
    whole, rest = F.floor(F.col("slots") / F.col("blocks")), F.pmod("slots", "blocks")
    last_pass = F.ceil(rest * side * side / F.col("blocks"))
    slots = (
        sources.where("slots > 0").select("source", "blocks", side.alias("side"), (whole * side * side + last_pass).cast("long").alias("places"))
        .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("places") - 1, F.lit(step).cast("long"))))
        .repartition("source", "from")
        .withColumn("slot", F.explode(F.sequence("from", F.least(F.col("from") + step, "places") - 1)))
        .select(
            "source", "slot", F.floor(F.col("slot") / (F.col("side") * F.col("side"))).cast("int").alias("copy"),
            _permuted(F.pmod("slot", F.col("side") * F.col("side")), F.col("side"), F.col("source"), seed).alias("index"),
            F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shards)).cast("int").alias("shard"),
        )
    )
    filled = slots.withColumnsRenamed({"source": "of", "index": "at"})
    # Slots come from a table of sources, which the planner takes for small; there is one per block.
    mixed = pieces.join(filled.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("index") == F.col("at")))
    return mixed.drop("of", "at", "index"), documents.select("doc_id", "size", "source_size", "target")


def taken_tokens(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """The documents with ``taken``: how many of their tokens the mix holds, repeats counted."""
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("stop") - F.col("start")).alias("taken"))
    return documents.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def mixed_documents(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The mix as documents: one row per document and copy, its text made of the tokens taken, in order.

    All columns of ``docs`` are kept; ``n_chars``, where present, follows the text.  A document of which
    nothing was taken is left out, and so are null, empty and blank texts.  Columns may have any names.
    """
    parts = pieces.groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("parts"))
    # Both sides are named, so that columns of the caller cannot clash with those of the mix.
    words, taken = F.regexp_extract_all("old.text", F.lit(_TOKEN), F.lit(0)), F.col("mix.parts")
    n_taken = F.aggregate(taken, F.lit(0).cast("long"), lambda n, p: n + p["stop"] - p["start"])
    cut = F.transform(taken, lambda p: F.slice(words, p["start"].cast("int") + 1, (p["stop"] - p["start"]).cast("int")))
    whole = (F.size(taken) > 0) & (n_taken == F.regexp_count("old.text", F.lit(_TOKEN)))
    text = F.when(whole, F.col("old.text")).otherwise(F.array_join(F.flatten(cut), " "))
    joined = docs.alias("old").join(parts.alias("mix"), "doc_id").select(
        *[text.alias(c) if c == "text" else F.col(f"old.`{c}`") for c in docs.columns]
    )
    return joined.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else joined
