"""Mining hard negatives: vectors of another label that score nearly as high as
an anchor's true neighbours.

Scores are inner products of whole-number vectors and must be exact.  Matrix
multiplication is fast in single precision, which holds whole numbers up to
2**24 only; so the matrices are reduced modulo several small primes, multiplied
modulo each of them without rounding, and the signed scores are put together
again by the Chinese remainder theorem.

Every anchor meets all vectors block by block.  The first pass finds each anchor's positives, the second the negatives
whose scores lie in a window below each positive's.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from mlweave.llm.blocks import meet, part_count, usable
from mlweave.llm.staging import staged

BLOCK = 1 << 16
"""Vectors that a task holds at once."""
_EXACT = 1 << 24
_LARGEST = 1 << 56


def residue_primes(width: int, bound: int) -> list[int]:
    """Primes for exact products of vectors of ``width`` components whose
    scores lie within ``bound``: sums of centred residues stay below 2**24, and
    the primes' product exceeds twice the bound."""
    half = math.isqrt((_EXACT - 1) // max(width, 1))
    found: list[int] = []
    at = 2 * half + 1
    while math.prod(found) <= 2 * bound:
        if at < 3:
            raise ValueError(f"vectors of {width} components are too long for exact scores")
        if all(at % d for d in range(3, math.isqrt(at) + 1, 2)):
            found.append(at)
        at -= 2
    return found


def residues(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Components modulo ``prime``, centred on 0, in single precision."""
    rest = matrix % prime
    return (rest - prime * (rest > prime // 2)).astype(np.float32)


def joined(parts: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The signed whole numbers with the given remainders."""
    value = parts[0].astype(np.int64) % primes[0]
    done = primes[0]
    for part, prime in zip(parts[1:], primes[1:], strict=True):
        step = (part.astype(np.int64) - value) % prime * pow(done, -1, prime) % prime
        value += done * step
        done *= prime
    return value - done * (value > done // 2)


class ScoredBlock:
    """A block of labelled vectors, ready to be multiplied."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bound: int):
        self.ids, self.labels = ids, labels
        self.primes = residue_primes(vectors.shape[1], bound)
        self.parts = [residues(vectors, p).T.copy() for p in self.primes]

    def scores(self, asks: np.ndarray) -> np.ndarray:
        """Exact inner products of every row of ``asks`` with the block."""
        return joined([residues(asks, p) @ part
                       for p, part in zip(self.primes, self.parts, strict=True)], self.primes)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids, in order."""
    open_ = np.arange(len(scores))
    if len(scores) > k:
        open_ = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return open_[np.lexsort((ids[open_], -scores[open_]))[:k]]


def _top(df: DataFrame, group: list[str], score: str, member: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), member)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5,
                   negatives: int = 10, window: tuple[int, int] = (30, 90),
                   block: int = BLOCK) -> DataFrame:
    """For every anchor and each of its positives, the highest-scored vectors of
    other labels whose score is ``window`` percent of the positive's score.

    Both tables hold ``id`` (long), ``label`` (long) and ``vector`` (array of
    long).  An anchor's positives are its best ``positives`` other vectors of the
    same label.  Returns ``anchor_id, positive_id, rank`` (from 1)``,
    negative_id, positive_score, negative_score``; ties go to smaller ids.

    Rows without an id, a label or a vector take no part.  Of rows that repeat an
    id the first by label and vector counts.  Anchors meet vectors of their own
    length only.
    """
    vectors = usable(vectors, "label")
    first = Window.partitionBy("id").orderBy("label", "vector")
    anchors = (usable(anchors, "label").withColumn("place", F.row_number().over(first))
               .where("place = 1").drop("place"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)
    n, longest = vectors.unionByName(anchors).agg(F.count("*"), F.max(squares)).first()
    # By Cauchy-Schwarz no score exceeds the largest squared length.
    bound = math.ceil((longest or 0) * (1 + 1e-9)) + 1
    if bound > _LARGEST:
        raise ValueError("components are too large for exact scores")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = part_count(n, block, cores)

    def prepared(rows: pa.RecordBatch, matrix: np.ndarray) -> ScoredBlock:
        return ScoredBlock(np.asarray(rows["id"]), np.asarray(rows["label"]), matrix, bound)

    def near(held: ScoredBlock, asking: pa.RecordBatch, matrix: np.ndarray) -> list[tuple]:
        rows = []
        for anchor, label, scores in zip(asking["id"].to_pylist(), asking["label"].to_pylist(),
                                         held.scores(matrix), strict=True):
            own = np.flatnonzero((held.labels == label) & (held.ids != anchor))
            rows += [(anchor, int(held.ids[i]), int(scores[i]))
                     for i in own[best(scores[own], held.ids[own], positives)]]
        return rows

    found = staged(_top(meet(
        vectors, anchors, parts, "anchor_id long, positive_id long, positive_score long",
        prepared, near), ["anchor_id"], "positive_score", "positive_id", positives)
        .drop("rank"), "positives")

    def below(held: ScoredBlock, asking: pa.RecordBatch, matrix: np.ndarray) -> list[tuple]:
        rows = []
        for anchor, label, goals, scores in zip(
                asking["id"].to_pylist(), asking["label"].to_pylist(),
                asking["goals"].to_pylist(), held.scores(matrix), strict=True):
            others = np.flatnonzero(held.labels != label)
            percent = 100 * scores[others]
            for goal in goals:
                inside = others[(percent >= window[0] * goal) & (percent <= window[1] * goal)]
                rows += [(anchor, goal, int(held.ids[i]), int(scores[i]))
                         for i in inside[best(scores[inside], held.ids[inside], negatives)]]
        return rows

    # Positives with equal scores share a window.
    goals = found.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("goals"))
    asking = anchors.join(goals, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    under = _top(meet(
        vectors, asking, parts,
        "anchor_id long, positive_score long, negative_id long, negative_score long",
        prepared, below), ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return found.join(under, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def quantised_labels(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", scale: int = 256) -> DataFrame:
    """``id, label, vector`` with whole-number vectors, ``floor(scale * x)``;
    rows with a null label or a null or non-finite component are left out."""
    x = F.col(f"`{vector_col}`").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.where(~bad & F.col(f"`{label_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{label_col}`").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def embedding_negatives(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives of every ``every``-th embedding (by ``vec_id``) among all
    of them, to train an encoder on what it confuses."""
    rows = quantised_labels(embeddings)
    return hard_negatives(rows, rows.where(F.col("id") % every == 0))
