"""Exact top-k search by inner product with vector-approximation cells.

Every vector has a coarse copy in which each component is the number of its
cell. Scanning the copies bounds all scores from both sides. The exact vectors
are then read in order of their upper bounds, and reading stops as soon as the
kth best score found is certain. A task keeps the best results of each query as
it goes, so later vectors are mostly settled by their cells alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.workers import map_batches

CELL = 2
QUERIES_AT_ONCE = 20_000
SCAN_CELLS = 4_000_000
NONE = np.iinfo(np.int64).min


def scaled(vector: str = "embedding", by: int = 64) -> Column:
    """Components as whole numbers, ``floor(by * x)``; null if the vector or a component is null or not finite."""
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * by).cast("long")))


class TopScores:
    """The best ``k`` scores of each query over the vectors seen so far; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.zeros((len(queries), k), dtype=np.int64)
        # Inside its cell a component is at most CELL - 1 above the cell's floor.
        self.above = (CELL - 1) * np.maximum(queries, 0).sum(axis=1)
        self.below = (CELL - 1) * np.minimum(queries, 0).sum(axis=1)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        cells = np.floor_divide(vectors, CELL).astype(np.float64)
        rows = max(1, SCAN_CELLS // max(1, len(ids)))
        for start in range(0, len(self.queries), rows):
            part = slice(start, start + rows)
            floors = CELL * (self.queries[part].astype(np.float64) @ cells.T)
            for q, floor in enumerate(floors, start):
                self._refine(q, floor, ids, vectors)

    def _refine(self, q: int, floor: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Reads exact vectors in order of their upper bounds until no other can be among the best."""
        certain = self.scores[q, -1]
        if certain == NONE:
            # Rows with the query's own id are no results, however many they are.
            others = floor[ids != self.query_ids[q]]
            if len(others) > self.k:
                certain = np.partition(others, -self.k)[-self.k] + self.below[q]
        near = np.flatnonzero(floor + self.above[q] >= certain)
        near = near[ids[near] != self.query_ids[q]]
        near = near[np.argsort(-floor[near], kind="stable")]
        at, step = 0, 4 * self.k
        while at < len(near) and floor[near[at]] + self.above[q] >= self.scores[q, -1]:
            chosen = near[at : at + step]
            scores = np.concatenate([self.scores[q], vectors[chosen] @ self.queries[q]])
            known = np.concatenate([self.ids[q], ids[chosen]])
            best = np.lexsort((known, -scores))[: self.k] if NONE not in scores else np.lexsort((known, -scores.astype(np.float64)))[: self.k]
            self.scores[q], self.ids[q] = scores[best], known[best]
            at, step = at + step, 2 * step


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Vectors and ids that are
    null take no part, and vectors of another length than the query's don't meet it. Rows with the
    query's own id are left out. Where queries share an id, one of them is searched for.
    A vector that is repeated among the rows to search is found as often. Other columns are left out, and
    without queries or vectors there are no rows.

    Queries go to the tasks in blocks of about ``queries_at_once``; for each block all vectors are
    read where they lie, and a task returns ``k`` rows per query.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // queries_at_once))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        part = _scan(vectors.where(usable).select("vec_id", "vector"), rows, k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _scan(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    sent = vectors.sparkSession.sparkContext.broadcast(dict(_by_length(queries.combine_chunks().to_batches())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {n: TopScores(ids, matrix, k) for n, (ids, matrix) in sent.value.items()}
        for batch in batches:
            for n, (ids, matrix) in _by_length([batch]):
                if n in best:
                    best[n].add(ids, matrix)
        for found in best.values():
            query, place = np.nonzero(found.scores != NONE)
            columns = [found.query_ids[query], found.ids[query, place], found.scores[query, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return map_batches(vectors, search, "query_id long, vec_id long, score long")


def _by_length(batches: list[pa.RecordBatch]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Ids and matrix of the vectors of each length."""
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            yield n, (ids[rows], lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n))
