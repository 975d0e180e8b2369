"""Text scores from a bigram model whose counts live in a log-frequency Bloom filter.

A count ``c`` is stored as its level ``1 + floor(log(c) / log(BASE))``: the n-gram is added once for each
level up to its own, and asking level after level until one is missing gives the count back, rounded.
Tasks count n-grams over all training texts, one part of the hash range each, and fill one part of the
filter each.  The filter grows with the corpus, so its answers are as precise at any size.  It is broadcast
in ranges of bounded size, one after another: each pass over the texts adds the levels of its own n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bit_filter import BitFilter, filled, part_of
from ledgerline.llm.scratch import Scratch
from ledgerline.llm.words import SPACED_FOLDED, mix, slices, split_words

BASE = 1.5
#: Bytes of the filter, and distinct words with exact counts, in one broadcast; more take more passes.
FILTER_BYTES = 128 << 20
MAX_WORDS = 6_000_000
#: Documents whose n-grams one task counts, on average, and n-grams held before they are passed on.
PART_DOCS = 2000
HELD = 2_000_000
#: Occurrences of a context after which its own statistics weigh as much as the word's overall share.
TRUST = 4.0
_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9FB21C651E98DF25)


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all rows (words, then an end), the row of each, and the pair with the token before."""
    words = split_words(text, SPACED_FOLDED)
    tokens = np.insert(words.hashes, words.first[1:], _END)
    before = np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)
    return tokens, np.repeat(np.arange(len(text)), words.counts() + 1), mix(before * _PAIR + tokens)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counted(parts: int):
    """A scan that returns n-gram counts packed by part of the hash range."""

    def packed(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        rows = []
        for n, keys in enumerate(held, 1):
            keys, counts = _summed(np.concatenate(keys), np.ones(sum(map(len, keys)), np.int64))
            part = part_of(keys, parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(edges)):
                own = order[edges[p] : edges[p + 1]]
                rows.append((int(p), n, keys[own].tobytes(), counts[own].astype(np.uint32).tobytes()))
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            names=["part", "n", "keys", "counts"],
        )

    def scan(batches):
        held, size = [[], []], 0
        for piece in slices(batches, "text"):
            tokens, _, pairs = _tokens(piece.column("text"))
            held[0].append(tokens)
            held[1].append(pairs)
            size += len(tokens)
            if size >= HELD:
                yield from packed(held)
                held, size = [[], []], 0
        if size:
            yield from packed(held)

    return scan


def _levels(keys: np.ndarray, counts: np.ndarray, n: int) -> list[tuple[np.ndarray, int]]:
    level = 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(int)
    return [(keys[level >= j], 2 * j + n) for j in range(1, int(level.max(initial=0)) + 1)]


def _looked_up(table: BitFilter, keys: np.ndarray, n: int, highest: int) -> np.ndarray:
    """The last level that holds each key, 0 for none."""
    level, alive = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for j in range(1, highest + 1):
        alive = alive[table.holds(keys[alive], 2 * j + n)]
        level[alive] = j
    return level


def _rounded(level: np.ndarray) -> np.ndarray:
    """The middle of the counts of each level."""
    level = level.astype(float)
    return np.where(level > 0, np.maximum(1, (BASE ** (level - 1) + BASE**level - 1) / 2), 0)


def train(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """The filter's bits and the exact word counts, packed in one row per part, and the number of parts."""
    parts = max(32, -(-docs.count() // PART_DOCS))

    def merge(table: pa.Table) -> pa.Table:
        entries, words = [], (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for n in (1, 2):
            own = table.filter(pc.equal(table.column("n"), n))
            keys = np.frombuffer(b"".join(own.column("keys").to_pylist()), np.uint64)
            counts = np.frombuffer(b"".join(own.column("counts").to_pylist()), np.uint32).astype(np.int64)
            keys, counts = _summed(keys, counts)
            words = (keys, counts) if n == 1 else words
            entries += _levels(keys, counts, n)
        return pa.table({
            "part": pa.array([table.column("part")[0].as_py()], pa.int32()), "bits": pa.array([filled(entries)], pa.binary()),
            "highest": pa.array([max(tag // 2 for _, tag in entries)], pa.int32()),
            "keys": [words[0].tobytes()], "counts": [words[1].tobytes()], "distinct": [len(words[0])], "total": [int(words[1].sum())],
        })

    return scratch.keep(
        docs.select("text").mapInArrow(_counted(parts), "part int, n int, keys binary, counts binary").groupBy("part")
        .applyInArrow(merge, "part int, bits binary, highest int, keys binary, counts binary, distinct long, total long")
    ), parts


def _range(rows: DataFrame, parts: int) -> tuple[BitFilter, int, np.ndarray, np.ndarray]:
    """One range of the model, for a broadcast: filter, highest level, and its words in order with their counts.

    Rows arrive one partition at a time and are copied to their place at once.
    """
    sizes = rows.select("part", "highest", "distinct", F.octet_length("bits").alias("size")).collect()
    lengths = [8] * parts
    for row in sizes:
        lengths[row.part] = row.size
    words = np.zeros(sum(row.distinct for row in sizes), [("key", np.uint64), ("count", np.int64)])

    def arriving() -> Iterator[tuple[int, bytes]]:
        at = 0
        for row in rows.select("part", "bits", "keys", "counts").toLocalIterator():
            own = words[at : at + len(row["keys"]) // 8]
            own["key"], own["count"] = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row.counts, np.int64)
            at += len(own)
            yield row.part, row.bits

    table = BitFilter.streamed(lengths, arriving())
    words.sort(order="key")
    return table, max((row.highest for row in sizes), default=0), words["key"].copy(), words["count"].copy()


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows where ``held_out`` is false.

    ``docs`` needs ``doc_id`` (unique) and ``text``; words are separated by white space, A-Z in lower
    case, and each text ends with an end token (null and empty texts hold that alone).  Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram score from exact counts) and ``score``: each word's probability is the
    share of its context it follows, mixed with its overall share.  Without training texts all words are
    unknown and equally improbable.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    merged, parts = train(marked.where("not held_out"), scratch)
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("total"), F.col("distinct"), F.octet_length("bits"))]
    total, distinct, size = merged.agg(*sums).first()
    passes = min(parts, max(1, -(-distinct // MAX_WORDS), -(-size // FILTER_BYTES)))
    for turn in range(passes):
        model = spark.sparkContext.broadcast(_range(merged.where(F.col("part") % passes == turn), parts))

        def scan(batches, model=model, first=turn == 0, last=turn == passes - 1):
            table, highest, known, times = model.value
            for piece in slices(batches, "text"):
                n = piece.num_rows
                tokens, rows, pairs = _tokens(piece.column("text"))
                distinct_tokens, inverse = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(known, distinct_tokens), max(len(known) - 1, 0))
                count = np.where(known[at] == distinct_tokens, times[at], 0) if len(known) else np.zeros(len(distinct_tokens), int)
                count = count[inverse]
                n_known, gain = np.bincount(rows, count > 0, n).astype(np.int64), np.bincount(rows, np.log10(count + 1.0), n)
                levels = np.stack([_looked_up(table, distinct_tokens, 1, highest)[inverse], _looked_up(table, pairs, 2, highest)], axis=1)
                if not first:
                    n_known, gain = n_known + piece.column("n_known").to_numpy(), gain + piece.column("gain").to_numpy()
                    levels += np.frombuffer(b"".join(piece.column("levels").to_pylist()), np.uint8).reshape(-1, 2)
                n_tokens = np.bincount(rows, minlength=n)
                if last:
                    word, follows = _rounded(levels[:, 0]), _rounded(levels[:, 1])
                    # Every text ends with the end token, so the last one also stands before the first text.
                    context, share = np.roll(word, 1), (word + 1) / (total + distinct + 1)
                    score = np.log10((np.minimum(follows, context) + TRUST * share) / (context + TRUST))
                    more = {"n_tokens": pa.array(n_tokens.astype(np.int64)), "score": pa.array(np.bincount(rows, score, n))}
                else:
                    edges = np.concatenate([[0], 2 * np.cumsum(n_tokens)]).astype(np.int32)
                    packed = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(edges), pa.py_buffer(levels.tobytes())])
                    more = {"text": piece.column("text"), "levels": packed}
                yield pa.RecordBatch.from_pydict({
                    "doc_id": piece.column("doc_id"), "held_out": piece.column("held_out"), "n_known": pa.array(n_known), "gain": pa.array(gain), **more,
                })

        schema = "doc_id long, held_out boolean, n_known long, gain double, "
        more = "n_tokens long, score double" if turn == passes - 1 else "text string, levels binary"
        done = scratch.keep(marked.mapInArrow(scan, schema + more))
        # The scores are written, so that no later step needs this range, not even after a lost executor.
        model.destroy()
        if turn:
            scratch.drop(marked)
        marked = done
    base = F.col("gain") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return marked.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )
