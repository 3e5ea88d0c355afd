"""Exact top-k search by inner product over an impact-ordered index.

Every component of a vector is a sum of signed powers of two, and each of them is
a posting of the component's dimension with that power as its impact.  Postings of
equal dimension, sign and impact form a segment.  Segments are processed in
descending impact, those of one impact together for all queries at hand.  What is left
of each vector bounds what its score can still change by (Cauchy-Schwarz) and at
least halves with every power; only when these bounds prove that few vectors can
belong to the top k does processing stop.  Those few are then scored exactly.

Each block of vectors is indexed once, and all queries stream past its index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mlweave.llm.blocks import meet, part_count, usable
from mlweave.tables import load

BLOCK = 1 << 14
ENOUGH = 8
"""Stop once a query has at most this many times k possible members."""


class ImpactIndex:
    """Posting segments of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        rest = vectors.astype(np.float64)
        #: Impact, segments of that impact (a signed column for each dimension)
        #: and norms of what is left after them.
        self.levels: list[tuple[float, np.ndarray, np.ndarray]] = []
        impact = 2.0 ** np.frexp(np.abs(rest).max(initial=0))[1]
        while rest.any():
            segments = np.sign(rest) * (np.abs(rest) >= impact / 2)
            rest -= impact * segments
            self.levels.append((impact, segments.astype(np.int8),
                                np.sqrt((rest ** 2).sum(axis=1))))
            impact /= 2

    def possible(self, queries: np.ndarray, k: int, barred: np.ndarray) -> np.ndarray:
        """Which vectors (columns) can be among the k best of each query (rows).

        ``barred`` marks pairs that take no part.
        """
        scores = np.zeros((len(self.vectors), len(queries)))
        weights = queries.astype(np.float64)
        norms = np.sqrt((weights ** 2).sum(axis=1)) * (1 + 1e-9)
        can = ~barred
        k = min(k, len(self.vectors))
        for impact, segments, rest in self.levels:
            scores += segments @ (impact * weights.T)
            slack = norms[:, None] * rest[None, :] + 1e-6 * (1 + np.abs(scores.T))
            low = np.where(barred, -np.inf, scores.T - slack)
            kth = -np.partition(-low, k - 1, axis=1)[:, k - 1]
            can = ~barred & (scores.T + slack >= kth[:, None])
            if (can.sum(axis=1) <= ENOUGH * k).all():
                break
        return can

    def top(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
            k: int) -> list[np.ndarray]:
        """Exact best k for each query, ties to smaller ids: arrays of query
        id, vector id and score."""
        can = self.possible(queries, k, query_ids[:, None] == ids[None, :])
        found = []
        for row, members in enumerate(can):
            chosen = np.flatnonzero(members)
            score = self.vectors[chosen] @ queries[row]
            best = np.lexsort((ids[chosen], -score))[:k]
            found.append(np.stack([np.full(len(best), query_ids[row]),
                                   ids[chosen][best], score[best]]))
        return [np.concatenate(x) for x in zip(*found, strict=True)]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables hold ``id`` (long) and ``vector`` (array of long).  Returns
    ``query_id, rank`` (from 1)``, vec_id, score``; ties go to smaller ids.  A
    query is never its own neighbour.  Vectors are compared with queries of
    their length only; null ids, null and empty vectors take no part.  Of rows
    that repeat an id, the one with the smallest vector counts.
    """
    vectors = usable(vectors)
    queries = usable(queries).groupBy("id").agg(F.min("vector").alias("vector")) \
        .withColumn("width", F.size("vector"))
    cores = vectors.sparkSession.sparkContext.defaultParallelism

    def indexed(rows: pa.RecordBatch, matrix: np.ndarray) -> tuple[np.ndarray, ImpactIndex]:
        return np.asarray(rows["id"]), ImpactIndex(matrix)

    def search(held: tuple[np.ndarray, ImpactIndex], asking: pa.RecordBatch,
               matrix: np.ndarray) -> list[tuple]:
        ids, index = held
        return list(zip(*index.top(matrix, np.asarray(asking["id"]), ids, k), strict=True))

    found = meet(vectors, queries, part_count(vectors.count(), block, cores),
                 "query_id long, vec_id long, score long", indexed, search)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(table: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """Whole-number vectors, ``floor(scale * x)``; vectors that are null or
    hold a null or non-finite component are left out."""
    x = F.col(f"`{vector_col}`").cast("array<double>")
    whole = F.transform(x, lambda v: F.floor(v * scale))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.where(~bad).select(F.col(f"`{id_col}`").cast("long").alias("id"),
                                    whole.alias("vector"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one, against the
    whole ``embeddings`` table: a sample of neighbourhoods for judging them."""
    vectors = quantised(load(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("id % 100 = 0"))
