"""Benchmark decontamination: find and remove passages of test items from training documents.

Every run of ``window`` words of a test item (or the whole item, if it is shorter) is hashed into a
sorted table that is broadcast; tasks slide over whole documents and look each run up.  A hit is
verified with a second, independent hash of the same words.  The broadcast table is bounded: items are
cut into groups of at most ``MAX_WINDOWS`` runs each, and with more than one group the documents are
scanned once per group, so a benchmark of any size works and no run is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import ALPHANUMERIC, mix, sequence_hashes, slices, split_words, window_starts

#: Runs in one broadcast table; with three 8-byte columns it stays under 100 MB.
MAX_WINDOWS = 4_000_000
_SECOND = np.uint64(0xA24BAED4963EE407)


def _item_windows(window: int):
    """A scan of test items that returns the hashes of their runs of words."""

    def scan(batches):
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC)
            counts = words.counts()
            found = []
            for n in np.unique(np.minimum(counts[counts > 0], window)):
                starts, rows = window_starts(words.first, int(n))
                if n < window:
                    starts, rows = starts[counts[rows] == n], rows[counts[rows] == n]
                first, second = sequence_hashes(words.hashes, int(n)), sequence_hashes(mix(words.hashes ^ _SECOND), int(n))
                found.append((rows, np.full(len(rows), n), first[starts], second[starts]))
            if found:
                rows, sizes, first, second = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(rows)), pa.array(sizes, pa.int32()),
                     pa.array(first.view(np.int64)), pa.array(second.view(np.int64))],
                    names=["item_id", "n", "first", "second"],
                )

    return scan


class _Runs:
    """The runs of one length: hashes in order, each with the items that hold it."""

    def __init__(self, first: np.ndarray, second: np.ndarray, items: np.ndarray):
        order = np.lexsort((items, second, first))
        self.first, self.second, self.items = first[order], second[order], items[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.first & np.uint64((1 << 22) - 1)] = True

    def lookup(self, first: np.ndarray, second) -> tuple[np.ndarray, np.ndarray]:
        """Positions that hit and the item of each hit; ``second`` gives the second hash of positions."""
        maybe = np.flatnonzero(self.seen[first & np.uint64((1 << 22) - 1)])
        low = np.searchsorted(self.first, first[maybe], "left")
        times = np.searchsorted(self.first, first[maybe], "right") - low
        at = np.repeat(maybe, times)
        entry = np.repeat(low, times) + np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
        right = self.second[entry] == second(at)
        return at[right], self.items[entry[right]]


def _scan(runs: dict[int, _Runs]):
    """A scan of documents that returns hit spans and the items found, per document."""

    def scan(batches) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC)
            other = mix(words.hashes ^ _SECOND)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            found_rows, found_items = [], []
            for n, table in runs.items():
                starts, rows = window_starts(words.first, n)
                first, second = sequence_hashes(words.hashes, n), sequence_hashes(other, n)
                at, items = table.lookup(first[starts], lambda i: second[starts[i]])
                hit = np.unique(starts[at])
                edges[hit] += 1
                edges[hit + n] -= 1
                found_rows.append(rows[at])
                found_items.append(items)
            hit = np.cumsum(edges)[:-1] > 0
            pairs = np.unique(np.stack([np.concatenate(found_rows), np.concatenate(found_items)]), axis=1)
            row_of = words.rows()
            opens = np.flatnonzero(hit & ~(np.roll(hit, 1) & (np.roll(row_of, 1) == row_of) & (np.arange(len(hit)) > 0)))
            closes = np.flatnonzero(hit & ~(np.roll(hit, -1) & (np.roll(row_of, -1) == row_of) & (np.arange(len(hit)) < len(hit) - 1)))
            base = words.first[:-1][row_of[opens]]
            spans = pa.StructArray.from_arrays(
                [pa.array(opens - base, pa.int32()), pa.array(closes + 1 - base, pa.int32())], names=["start", "stop"]
            )
            rows = np.arange(part.num_rows + 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts().astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(row_of[opens], rows), pa.int32()), spans),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], rows), pa.int32()), pa.array(pairs[1], pa.int64()))],
                names=["doc_id", "n_words", "spans", "items"],
            )

    return scan


_SCANNED = "doc_id long, n_words long, spans array<struct<start:int, stop:int>>, items array<long>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """Where test items occur in documents.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``benchmark`` needs ``item_id`` and ``text``.  Words
    are runs of letters, digits and non-ASCII characters with A-Z in lower case.  Returns one row per
    document: ``doc_id``, ``n_words``, ``spans`` (word ranges inside any occurrence, in order, not
    overlapping) and ``items`` (the ids found, distinct).  Null and empty texts have no words; test items
    without words or without an id are never found; repeated items count once.
    """
    spark = docs.sparkSession
    hashed = (
        benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
        .mapInArrow(_item_windows(window), "item_id long, n int, first long, second long").distinct()
    )
    parts = max(1, -(-hashed.count() // MAX_WINDOWS))
    scans = None
    for part in range(parts):
        own = hashed.where(F.pmod(F.xxhash64("item_id", "first"), F.lit(parts)) == part).toArrow()
        n, first, second, items = (own.column(c).to_numpy() for c in ("n", "first", "second", "item_id"))
        runs = {
            int(k): _Runs(first[n == k].view(np.uint64), second[n == k].view(np.uint64), items[n == k]) for k in np.unique(n)
        } or {window: _Runs(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))}
        table = spark.sparkContext.broadcast(runs)
        found = docs.select("doc_id", "text").mapInArrow(lambda b, t=table: _scan(t.value)(b), _SCANNED)
        scans = found if scans is None else scans.unionByName(found)
    if parts == 1:
        return scans
    last = lambda done: F.try_element_at(done, F.lit(-1))
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.expr("cast(array() as array<struct<start:int, stop:int>>)"),
        lambda done, s: F.when(
            last(done)["stop"] >= s["start"],
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["stop"], s["stop"]).alias("stop"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return scans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), merged.alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )


def remove_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every hit span cut out of ``text``; other columns and all other text stay as they are.

    A document that consists of hits alone keeps an empty text.  ``n_chars``, where present, follows.  Null and
    empty texts stay as they are, equal texts are cut alike, and columns may have any names.
    """

    def cut(batches):
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), ALPHANUMERIC)
            texts = []
            sizes = [len((t or "").encode()) for t in part.column("text").to_pylist()]
            ends = np.cumsum(sizes)
            for i, spans in enumerate(part.column("spans").to_pylist()):
                kept, at = [], ends[i] - sizes[i]
                for s in spans or []:
                    kept.append(words.data[at : words.begin[words.first[i] + s["start"]]].tobytes())
                    at = words.end[words.first[i] + s["stop"] - 1]
                kept.append(words.data[at : ends[i]].tobytes())
                texts.append(b"".join(kept).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "cut_text"])

    hit = found.where(F.size("spans") > 0).select("doc_id", "spans")
    cleaned = docs.select("doc_id", "text").join(hit, "doc_id").mapInArrow(cut, "doc_id long, cut_text string")
    # Both sides are named, so that columns of the caller cannot clash with the new text.
    changed = {"text": F.coalesce("new.cut_text", "old.text"), "n_chars": F.coalesce(F.length("new.cut_text").cast("long"), "old.n_chars")}
    return docs.alias("old").join(cleaned.alias("new"), "doc_id", "left").select(
        *[changed.get(c, F.col(f"old.`{c}`")).alias(c) for c in docs.columns]
    )
