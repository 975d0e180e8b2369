"""Exact top-k search by inner product with a ball tree per shard.

Vectors are hashed into shards of bounded size and queries into blocks of bounded size; a task holds one
shard and one block.  In a task, the shard is split into a ball tree, and nodes are visited in order of
their upper bound ``q . centre + |q| * radius``.  A node is skipped for every query whose current k-th
score is above that bound.  One shard is searched first and its k-th scores start all the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch

SHARD_ROWS = 1 << 16
QUERY_ROWS = 1 << 12
LEAF = 256


def _ball_tree(points: np.ndarray, rows: np.ndarray, leaves: list) -> None:
    """Split rows in two along the direction of two far points until a leaf is small."""
    if len(rows) > LEAF:
        own = points[rows]
        far = own[((own - own[0]) ** 2).sum(1).argmax()]
        along = own @ (own[((own - far) ** 2).sum(1).argmax()] - far)
        order = np.argsort(along, kind="stable")
        for half in np.array_split(rows[order], 2):
            _ball_tree(points, half, leaves)
        return
    own = points[rows]
    centre = own.mean(0)
    leaves.append((rows, centre, np.sqrt(((own - centre) ** 2).sum(1).max())))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _search(k: int):
    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        wanted, points = _matrix(queries.column("vector")), _matrix(shard.column("vector"))
        query_ids, ids = queries.column("query_id").to_numpy(), shard.column("vec_id").to_numpy()
        floor = queries.column("floor").to_numpy(zero_copy_only=False).astype(np.float64)
        leaves: list = []
        _ball_tree(points, np.arange(len(points)), leaves)
        centres, radii = np.stack([c for _, c, _ in leaves]), np.array([r for *_, r in leaves])
        # The margin covers rounding of the bound; scores themselves are exact whole numbers.
        reach = np.sqrt((wanted**2).sum(1))
        bounds = wanted @ centres.T + reach[:, None] * radii * (1 + 1e-9) + 1e-6 * (1 + reach[:, None])
        scores = np.full((len(wanted), k), -np.inf)
        found = np.full((len(wanted), k), np.iinfo(np.int64).max)
        for leaf in np.argsort(-bounds.max(0)):
            rows = leaves[leaf][0]
            open_ = np.flatnonzero(bounds[:, leaf] >= np.fmax(scores[:, -1], floor))
            if not len(open_):
                continue
            new = wanted[open_] @ points[rows].T
            new[query_ids[open_][:, None] == ids[rows][None, :]] = -np.inf
            both = np.concatenate([scores[open_], new], 1)
            names = np.concatenate([found[open_], np.broadcast_to(ids[rows], new.shape)], 1)
            scores[open_], found[open_] = _best(both, names, k)
        row, column = np.nonzero(np.isfinite(scores))
        return pa.table({
            "query_id": query_ids[row], "vec_id": found[row, column], "score": scores[row, column].astype(np.int64),
        })

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` (unique, never null) and ``vector`` (array of whole numbers; null vectors and
    vectors with a null take no part).  A query is never its own result and is compared with vectors of
    its own length only.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id, and a query with fewer than ``k`` others gets those.  Scores are exact below 2**53.
    """
    scratch = Scratch(vectors.sparkSession, "top-k")
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0)
    rows = vectors.where(usable).select("vec_id", "vector", F.size("vector").alias("width"))
    asked = scratch.keep(
        queries.where(usable).select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("width"))
    )
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    shard_of = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block_of = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")

    def searched(first: int, last: int, floors: DataFrame) -> DataFrame:
        every = lambda low, high: F.explode(F.sequence(F.lit(low), F.lit(high - 1)))
        left = floors.withColumn("block", block_of).withColumn("shard", every(first, last))
        right = rows.withColumn("shard", shard_of).where(F.col("shard").between(first, last - 1)).withColumn("block", every(0, blocks))
        keys = ("width", "shard", "block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            _search(k), "query_id long, vec_id long, score long"
        )

    found = searched(0, 1, asked.withColumn("floor", F.lit(None).cast("double")))
    if shards > 1:
        found = scratch.keep(found)
        floors = found.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor")
        )
        found = found.unionByName(searched(1, shards, asked.join(floors, "query_id", "left")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(table: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with each component ``x`` of ``embedding`` as ``floor(scale * x)``; a vector
    that is null or holds a null, infinite or undefined component becomes null."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select("vec_id", F.when(~broken, whole).alias("vector"))
