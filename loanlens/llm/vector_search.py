"""Nearest vectors by inner product, through projections to a few dimensions.

Vectors get one more coordinate that brings all to the same length, which turns
the largest inner product into the smallest distance. Gaussian projections then
map them to ``dims`` dimensions. For any pair the squared projected distance
over the squared true one follows a chi-square distribution with ``dims``
degrees of freedom, whatever the data.

Rows are dealt into blocks, each indexed by a kd-tree over its projections. A
query takes the tree's cells by projected distance and verifies their vectors
with exact products. It stops once the next cell lies so far out that a vector
nearer than the worst answer so far would, with probability ``sure``, have
appeared earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.distributions import gammaincc

RESULT = "query_id long, vec_id long, score double"


def chi_square_quantile(p: float, dims: int) -> float:
    low, high = 0.0, 10.0 * dims + 100
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - gammaincc(dims / 2, middle / 2) < p else (low, middle)
    return high


def cells_of(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Leaves of a kd-tree: rows split at the median of their widest dimension until ``size`` or fewer are left."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        widest = int(np.argmax(own.max(0) - own.min(0)))
        split = np.argpartition(own[:, widest], len(rows) // 2)
        open_ += [rows[split[:len(rows) // 2]], rows[split[len(rows) // 2:]]]
    return leaves


class Block:
    """The vectors of one block with their tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, dims: int, stop: float, cell: int, seed: int):
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, dims))
        points = np.column_stack([vectors, rest]) @ self.directions
        leaves = cells_of(points, cell)
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum([len(leaf) for leaf in leaves])
        self.low = np.array([points[leaf].min(0) for leaf in leaves])
        self.high = np.array([points[leaf].max(0) for leaf in leaves])
        self.longest, self.stop = longest, stop

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows found, ties to the smaller id."""
        point = query @ self.directions[:-1]
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        reach = (outside ** 2).sum(1)
        order = np.argsort(reach)
        ids, scores = self.ids[:0], np.empty(0)
        constant = (query ** 2).sum() + self.longest ** 2
        step, at = 8, 0
        while at < len(order):
            if len(ids) == k and reach[order[at]] > self.stop * max(constant - 2 * scores[-1], 0):
                break
            rows = np.concatenate([np.arange(self.ends[c - 1] if c else 0, self.ends[c]) for c in order[at:at + step].tolist()])
            at += step
            # Summed row by row, so that equal vectors get equal scores.
            new = (self.vectors[rows] * query).sum(1)
            use = self.ids[rows] != query_id
            if len(ids) == k:
                use &= new >= scores[-1]
            ids, scores = np.append(ids, self.ids[rows[use]]), np.append(scores, new[use])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and all its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(rows: DataFrame, is_query: Column, k: int = 20, dims: int = 12, sure: float = 0.95, block_rows: int = 20_000,
           query_rows: int = 5_000, cell: int = 64, seed: int = 7) -> DataFrame:
    """The ``k`` rows of ``rows`` (vec_id, embedding) nearest to each row that ``is_query`` marks.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision. Vectors that are not ``usable`` take no part, and a query
    meets only vectors of its own length. A row isn't its own answer. Of rows
    that repeat a vec_id, any one counts.
    """
    vectors = (rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
               .where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])
               .withColumn("size", F.size("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, asked, longest = vectors.agg(F.count("*"), F.count_if("asks"), F.max(norm)).first()
    blocks, shares = max(1, -(-n // block_rows)), max(1, -(-asked // query_rows))
    stop = chi_square_quantile(sure, dims)

    def deal(share_of: int, others: int, own: str, other: str, source: DataFrame) -> DataFrame:
        """Each row once in its own share, for each share of the other side."""
        return (source.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(share_of)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    def run(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(held):
            block = Block(held["vec_id"].to_numpy(), np.stack(held["vector"].to_numpy()), longest, dims, stop, cell, seed)
            for query_id, vector in zip(queries["vec_id"], queries["vector"]):
                ids, scores = block.nearest(query_id, vector, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "share"]
    columns = ["vec_id", "vector", *keys]
    queries = deal(shares, blocks, "share", "block", vectors.where("asks")).select(columns)
    held = deal(blocks, shares, "block", "share", vectors).select(columns)
    found = queries.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(run, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
