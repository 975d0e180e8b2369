"""Remove passages of many words that already stand in an earlier document.

Seed and extend.  Winnowing picks from every window of words the run with the smallest hash as its
anchor, so equal windows have equal anchors, and neighbouring windows mostly share one.

1. Anchors join documents: those that occur in two documents or more are kept in a filter of bounded
   size.  It may let others pass, which costs work but changes nothing.
2. Around each such seed the match is extended both ways: all windows that the anchor stands for are
   compared as whole word sequences, and each takes the first document that has it.
3. Windows that an earlier document has are removed; neighbouring ones join to maximal passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bit_filter import BitFilter, filled, part_of
from ledgerline.llm.words import SPACED, Words, sequence_hashes, slices, split_words, window_starts

SEED_WORDS = 8
FILTER_BYTES = 64 << 20
PART_DOCS = 2000
_POSITION_BITS = np.uint64(28)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start and row of each window of words, and the hash of its anchor."""
    starts, rows = window_starts(words.first, window)
    seeds = sequence_hashes(words.hashes, SEED_WORDS)
    if not len(starts):
        return starts, rows, np.zeros(0, np.uint64)
    low = (np.uint64(1) << _POSITION_BITS) - np.uint64(1)
    ranked, size, reach = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64), 1, window - SEED_WORDS + 1
    while 2 * size <= reach:
        ranked = np.minimum(ranked[:-size], ranked[size:])
        size *= 2
    chosen = np.minimum(ranked[starts], ranked[starts + reach - size])
    return starts, rows, seeds[(chosen & low).astype(np.int64)]


def _shared_anchors(docs: DataFrame, window: int) -> BitFilter:
    parts = max(32, -(-docs.count() // PART_DOCS))

    def scan(batches):
        for piece in slices(batches, "text"):
            words = split_words(piece.column("text"), SPACED)
            _, rows, anchors = _anchors(words, window)
            change = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])[: len(rows)])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(rows[change])), pa.array(anchors[change].view(np.int64))], names=["doc_id", "anchor"]
            )

    def fill(table: pa.Table) -> pa.Table:
        keys = table.column("anchor").to_numpy().view(np.uint64)
        part = int(part_of(keys[:1], parts)[0])
        return pa.table({"part": pa.array([part], pa.int32()), "bits": pa.array([filled([(keys, 0)], FILTER_BYTES // parts)], pa.binary())})

    shared = (
        docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, anchor long").groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    )
    part = F.pmod(F.shiftrightunsigned("anchor", 33), F.lit(parts))
    bits = {r.part: bytes(r.bits) for r in shared.groupBy(part).applyInArrow(fill, "part int, bits binary").toLocalIterator()}
    return BitFilter([bits.get(p, bytes(8)) for p in range(parts)])


def remove_repeats(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """Cut every word covered by a window of words that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (unique, never null) and ``text``; words are separated by white space and
    compared as written.  Windows are judged on the input, not on what is left of it.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words left joined by one space.  Texts shorter than a window
    lose nothing; null and blank texts have no words and give an empty text.
    """
    seeds = docs.sparkSession.sparkContext.broadcast(_shared_anchors(docs, window))

    def extend(batches):
        for piece in slices(batches, "text"):
            words = split_words(piece.column("text"), SPACED)
            starts, rows, anchors = _anchors(words, window)
            seeded = np.flatnonzero(seeds.value.holds(anchors, 0))
            whole = sequence_hashes(words.hashes, window)[starts[seeded]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole.view(np.int64)), piece.column("doc_id").take(pa.array(rows[seeded])),
                 pa.array((starts - words.first[:-1][rows])[seeded].astype(np.int32))],
                names=["passage", "doc_id", "start"],
            )

    def cut(batches):
        for piece in slices(batches, "text"):
            words = split_words(piece.column("text"), SPACED)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            lists = piece.column("starts")
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            at = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)
            edges[at.astype(np.int64)] += 1
            edges[at.astype(np.int64) + window] -= 1
            left = np.cumsum(edges)[:-1] <= 0
            rows = words.rows()
            text = words.data.tobytes()
            begin, end = words.begin.tolist(), words.end.tolist()
            bounds = np.searchsorted(np.flatnonzero(left), words.first).tolist()
            kept = np.flatnonzero(left).tolist()
            texts = [b" ".join([text[begin[k] : end[k]] for k in kept[a:b]]).decode() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(words.counts().astype(np.int64)),
                 pa.array(np.bincount(rows, ~left, piece.num_rows).astype(np.int64)), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    source = docs.select("doc_id", "text")
    passages = source.mapInArrow(extend, "passage long, doc_id long, start int")
    firsts = (
        source.mapInArrow(extend, "passage long, doc_id long, start int").groupBy("passage")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("passage", "first")
    )
    repeated = passages.join(firsts.hint("merge"), "passage").where("doc_id > first")
    covered = repeated.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))
    return source.join(covered.hint("merge"), "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
