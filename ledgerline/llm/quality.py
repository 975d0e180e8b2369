"""Text quality grades from ordinal regression on hashed text.

A document's grade is toxic (0), poor (1) or good (2).  One weight vector over hashed words and symbols
scores a text; two ordered thresholds turn the score into the probability of each grade (a cumulative
link model), hence an expected grade and the tail probability of being good, which selects documents.

The model is fitted on a bounded sample of labelled documents; scoring reads whole texts of all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import ALPHANUMERIC, SPACED, Alphabet, mix, slices, split_words

BUCKETS = 1 << 18
#: Labelled documents the model is fitted on, at most, chosen by a hash of their ids.
SAMPLE = 24_000
#: Documents of the sample that must hold a word before it gets a weight.
LEAST_DOCS = 3
_SYMBOLS = Alphabet([b for b in range(128) if chr(b).isalnum() or b <= 32] + list(range(128, 256)), fold_case=False)
_REPEATED, _CAPITALS = np.uint64(11), np.uint64(12)


def _shares(rows: np.ndarray, keys: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct key of a row with its occurrences per word, up to one half, doubled."""
    if not len(rows):
        return rows, keys, np.zeros(0)
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])]))
    times = np.diff(np.append(first, len(rows)))
    rows, keys = rows[first], keys[first]
    return rows, keys, np.minimum(1, 2 * times / np.maximum(n_words[rows], 1))


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, bucket, value)`` triples: which words a text holds, and how dense its symbol runs,
    repeated neighbours and capital words are."""
    words, symbols, spaced = (split_words(text, a) for a in (ALPHANUMERIC, _SYMBOLS, SPACED))
    held_rows, held, _ = _shares(words.rows(), words.hashes, words.counts())
    rows = spaced.rows()
    same = np.flatnonzero((spaced.hashes[1:] == spaced.hashes[:-1]) & (rows[1:] == rows[:-1])) + 1 if len(rows) else rows
    capital = (spaced.data >= 65) & (spaced.data <= 90)
    letters = np.concatenate([[0], np.cumsum(capital)])
    loud = np.flatnonzero(letters[spaced.end] - letters[spaced.begin] > 1)
    style_rows, style, dense = _shares(
        np.concatenate([symbols.rows(), rows[same], rows[loud]]),
        np.concatenate([mix(symbols.hashes), np.full(len(same), _REPEATED), np.full(len(loud), _CAPITALS)]), spaced.counts(),
    )
    keys = (np.concatenate([mix(held), mix(style + np.uint64(1))]) % np.uint64(BUCKETS)).astype(np.int32)
    return np.concatenate([held_rows, style_rows]), keys, np.concatenate([np.ones(len(held)), dense])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: np.ndarray, keys: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """The probability, per row, that the grade is above each threshold."""
        score = np.bincount(rows, self.weights[keys] * values, n)
        return _sigmoid(score[:, None] - self.thresholds)


def fit_ordinal(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, *, steps: int = 3000, group: int = 64, seed: int = 0) -> OrdinalModel:
    """Fit shared weights and ordered thresholds to the features and grade (0, 1, 2) of each text.

    Adaptive gradient steps over small groups of texts, as many for any number of texts; small weights are
    drawn to zero.
    """
    levels = 2
    sizes = np.array([len(k) for k, _ in texts])
    keys = np.concatenate([k for k, _ in texts])
    values = np.concatenate([v for _, v in texts]).astype(np.float64)
    values[np.bincount(keys, minlength=BUCKETS)[keys] < LEAST_DOCS] = 0
    starts = np.cumsum(sizes) - sizes
    weights, pace = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2)
    share = np.array([(grades > j).mean() for j in range(levels)]).clip(1e-3, 1 - 1e-3)
    thresholds = -np.log(share / (1 - share))
    random = np.random.default_rng(seed)
    for turn in range(max(1, steps * group // len(grades))):
        order = random.permutation(len(grades))
        for low in range(0, len(order), group):
            own = order[low : low + group]
            rows = np.repeat(np.arange(len(own)), sizes[own])
            at = np.repeat(starts[own], sizes[own]) + np.arange(len(rows)) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
            used, inverse = np.unique(keys[at], return_inverse=True)
            score = np.bincount(rows, weights[keys[at]] * values[at], len(own))
            # The slope of the log likelihood of the grade's interval, for its upper and lower bound.
            above = _sigmoid(score[:, None] - thresholds)
            edges = np.concatenate([np.ones((len(own), 1)), above, np.zeros((len(own), 1))], 1)
            grade, row = grades[own], np.arange(len(own))
            upper, lower = edges[row, grade], edges[row, grade + 1]
            slope = 1 - upper - lower
            slopes = np.bincount(inverse, slope[rows] * values[at], len(used)) / len(own)
            pace[used] += slopes**2
            step = 0.3 / np.sqrt(pace[used])
            moved = weights[used] + step * slopes
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * 1e-3, 0)
            inside = np.maximum(upper - lower, 1e-9)
            for j in range(levels):
                pull = np.where(grade == j, above[:, j] * (1 - above[:, j]) / inside, 0) - np.where(grade == j + 1, above[:, j] * (1 - above[:, j]) / inside, 0)
                thresholds[j] += 0.3 / np.sqrt(turn + 1) * pull.mean()
            thresholds = np.sort(thresholds)
    return OrdinalModel(weights, thresholds)


def train(docs: DataFrame, grades: DataFrame, *, sample: int = SAMPLE) -> OrdinalModel | None:
    """Fit the model on at most ``sample`` rows of ``grades(doc_id, grade)`` that have a document."""

    def scan(batches):
        for piece in slices(batches, "text"):
            rows, keys, values = features(piece.column("text"))
            order = np.argsort(rows, kind="stable")
            edges = pa.array(np.searchsorted(rows[order], np.arange(piece.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("grade"), pa.ListArray.from_arrays(edges, pa.array(keys[order])),
                 pa.ListArray.from_arrays(edges, pa.array(values[order].astype(np.float32)))],
                names=["doc_id", "grade", "keys", "values"],
            )

    chosen = (
        grades.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    table = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(scan, "doc_id long, grade int, keys array<int>, values array<float>").toArrow().sort_by("doc_id")
    )
    if not len(table):
        return None
    texts = []
    for chunk in table.to_batches():
        keys, values = chunk.column("keys"), chunk.column("values")
        ends = np.cumsum(pc.list_value_length(keys).to_numpy())[:-1]
        texts += zip(np.split(keys.flatten().to_numpy(), ends), np.split(values.flatten().to_numpy(), ends))
    return fit_ordinal(texts, table.column("grade").to_numpy())


def grade_texts(docs: DataFrame, grades: DataFrame, *, least: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """Grade every row of ``docs`` by a model fitted to ``grades(doc_id, grade)``, grades being 0, 1 or 2.

    Returns ``doc_id``, ``expected_grade``, ``tail_probability`` (that the grade is 2) and ``kept`` (it is at
    least ``least``).  Null and empty texts have no features and get the grade that the thresholds alone give.
    Repeated labels count once, with the lowest grade; without any label nothing is known and all is kept.
    """
    model = train(docs, grades, sample=sample)
    if model is None:
        unknown = F.lit(None).cast("double")
        return docs.select("doc_id", unknown.alias("expected_grade"), unknown.alias("tail_probability"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for piece in slices(batches, "text"):
            above = shared.value.above(*features(piece.column("text")), piece.num_rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(above.sum(1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= least)],
                names=["doc_id", "expected_grade", "tail_probability", "kept"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, expected_grade double, tail_probability double, kept boolean"
    )


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """``labels(doc_id, quality, toxic)`` as grades: toxic 0, poor 1, good 2; unlabelled rows are null."""
    grade: Column = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
