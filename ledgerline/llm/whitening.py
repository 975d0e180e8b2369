"""Whitening of embeddings with a covariance found by polarisation.

No products of two dimensions are summed.  One pass adds up the squared centred value of every dimension
and of every sum of two dimensions; since ``Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b)``, differences of
these variances give every covariance.  All sums are whole numbers of any size, so the covariance matrix
is exact before its eigenvectors are taken.

Values are centred on the whole number next to their mean, which keeps squares small and exact; what is
left of the mean after that is taken out of the finished sums without rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

#: Rows and entries handled at once in a task.
ROWS, ENTRIES = 1 << 10, 1 << 20
#: Squares of sums of two entries below this limit can be added up over ``ROWS`` rows in 64 bits.
SMALL = 1 << 25
#: Entries from here on (2**40 after scaling) count as broken, like infinite ones.
LARGEST = 1 << 40
OUTPUT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to a bounded number of entries, with their vectors as a matrix."""
    step = max(1, min(ROWS, ENTRIES // width))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _exact(values: np.ndarray, limit: int) -> np.ndarray:
    """The same whole numbers, as Python's unbounded ones if any reaches ``limit``."""
    return values.astype(object) if len(values) and np.abs(values).max() >= limit else values


def _totals(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], whole: bool) -> list:
    """Sums over all rows of the values that ``measure`` sums up over a matrix of rows.

    Each task sends one row per value, so what reaches the driver depends on the width only.
    """

    def parts(batches):
        total = None
        for _, rows in _matrices(batches, width):
            own = measure(rows).astype(object if whole else float)
            total = own if total is None else total + own
        if total is not None:
            part = pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0)) if whole else pa.array(total)
            yield pa.record_batch({"at": pa.array(range(len(total)), pa.int32()), "part": part})

    kind = "decimal(38,0)" if whole else "double"
    sums = vectors.mapInArrow(parts, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("total"))
    return [int(r.total) if whole else r.total for r in sorted(sums.collect())]


def _squares(rows: np.ndarray) -> np.ndarray:
    """For each dimension its sum of squares, then those of its sums with every later dimension."""
    rows = _exact(rows, SMALL)
    return np.concatenate([
        np.concatenate([
            (rows[:, i : i + 1] ** 2).sum(0), ((rows[:, i : i + 1] + rows[:, i + 1 :]) ** 2).sum(0),
        ])
        for i in range(rows.shape[1])
    ])


def _covariance(squares: list[int], sums: list[int], n: int) -> np.ndarray:
    """The covariance matrix from the totals of ``_squares`` and the dimensions' own sums, rounded once."""
    width = len(sums)
    spread, at = {}, 0
    for i in range(width):
        for j in range(i, width):
            total = sums[i] if i == j else sums[i] + sums[j]
            spread[i, j] = n * squares[at] - total * total
            at += 1
    matrix = np.empty((width, width))
    for i, j in spread:
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = twice / (2 * n * n)
    return matrix


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers); other columns are ignored.  Null
    vectors take no part, nor do vectors with a null entry or one of 2**40 or more, nor those of another
    length than the commonest one (the longest of equally common ones).  The components are fitted to
    each distinct vector once, so copies don't pull them; every row gets its result, copies and null ids
    included.

    Returns one row per vector and component, numbered from 1 by falling variance: ``n`` (distinct
    vectors), ``deviation`` (the vector's exact squared distance from the mean, times n squared; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from the identity at
    most).  Directions without variance give no component, so an empty table or one of equal vectors
    gives no rows.
    """
    spark = vectors.sparkSession
    sound = ~F.exists("vector", lambda x: x.isNull() | (F.abs(x) >= LARGEST)) & (F.size("vector") > 0)
    usable = vectors.where(sound).select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    distinct = Scratch(spark, "whitening").keep(usable.select("vector").distinct())
    lengths = distinct.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], OUTPUT)
    width, n = common.width, common.n
    usable, distinct = (t.where(F.size("vector") == width) for t in (usable, distinct))

    sums = _totals(distinct, width, lambda rows: _exact(rows, LARGEST * 2).sum(0), whole=True)
    middle = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    covariance = _covariance(_totals(distinct, width, lambda rows: _squares(rows - middle), whole=True), rest, n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    used = int((variances[:components] > width * np.finfo(float).eps * max(variances[0], 0)).sum())
    if not used:
        return spark.createDataFrame([], OUTPUT)
    scaled = axes[:, :used] / np.sqrt(variances[:used])
    offset = np.array([r / n for r in rest])
    explained = variances[:used] / np.trace(covariance)

    def project(rows: np.ndarray) -> np.ndarray:
        return (rows - middle - offset) @ scaled

    def products(rows: np.ndarray) -> np.ndarray:
        white = project(rows)
        return (white.T @ white).ravel()

    found = np.array(_totals(distinct, width, products, whole=False)).reshape(used, used) / n
    error = float(np.abs(found - np.eye(used)).max())
    exact_rest, most = np.array(rest, object), max(abs(r) for r in rest)

    def whitened(batches):
        for batch, rows in _matrices(batches, width):
            near = rows - middle
            small = (n * int(np.abs(near).max()) + most) ** 2 * width < 1 << 63
            apart = ((n * near - np.array(rest)) if small else (n * near.astype(object) - exact_rest)) ** 2
            deviation = [d if d < 1 << 63 else None for d in apart.sum(1).tolist()]
            size = len(rows)
            each = np.repeat(np.arange(size), used)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").cast(pa.int64()).take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), size)),
                "n": pa.array(np.full(size * used, n)),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(each)),
                "whitened": pa.array(project(rows).ravel()),
                "explained": pa.array(np.tile(explained, size)),
                "identity_error": pa.array(np.full(size * used, error)),
            })

    return usable.mapInArrow(whitened, OUTPUT)


def whole_vectors(table: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``(vec_id, vector)`` with each entry ``x`` of ``embedding`` as ``floor(scale * x) + offset``; a vector
    that is null or holds a null, infinite, undefined or huge entry (2**39 or more once scaled) becomes null."""
    broken = F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) >= float(LARGEST // 2))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + offset)
    return table.select("vec_id", F.when(~broken, whole).alias("vector"))
