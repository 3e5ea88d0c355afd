"""Full-batch gradient descent without intercept, scaling or early stop.

Step ``t`` (1-based) uses step size ``1 / sqrt(t)`` from zero weights:

* least squares: ``w <- w - h * mean((w.x - y) * x)``
* linear SVM:    ``w <- w * (1 - reg * h) + h * mean(z * x if z * w.x < 1
  else 0)`` with ``z = 2 * label - 1``

For least squares the mean gradient is ``(X'X w - X'y) / n``, so one pass over
the data gives ``X'X`` and ``X'y`` and every step is then a small matrix
product.  The SVM's gradient depends on which rows are inside the margin, so
each step is one pass over the rows, which are packed into a few long arrays
per partition once.  Partial results are summed on the executors; what reaches
the Spark driver is as large as the result, whatever the number of partitions.
"""

from __future__ import annotations

import math
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.plans.own_models import DescentLinearModel


def _partition_gram(width: int):
    def run(batches):
        total = np.zeros((width, width + 1))
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(np.float64)
            y = pdf["y"].to_numpy(dtype=np.float64)
            total += x.T @ np.column_stack([x, y])
            n += len(pdf)
        # One row per row of [X'X | X'y], and one for the number of rows.
        yield pd.DataFrame({"i": np.arange(width + 1, dtype=np.int32),
                            "part": [*total.tolist(), [float(n)]]})
    return run


def gram(df: DataFrame, x: str, y: str, width: int) -> tuple:
    """``(X'X, X'y, n)`` of a dense double-array column in one pass."""
    parts = df.select(F.col(x).alias("x"), F.col(y).alias("y")).mapInPandas(
        _partition_gram(width), "i int, part array<double>")
    rows = {r.i: r.total.toArray() for r in parts.groupBy("i").agg(
        Summarizer.sum(array_to_vector("part")).alias("total")).collect()}
    if not rows:
        return np.zeros((width, width)), np.zeros(width), 0
    both = np.stack([rows[i] for i in range(width)])
    return both[:, :width], both[:, width], int(rows[width][0])


def least_squares_descent(df: DataFrame, x: str = "x", y: str = "label",
                          width: int | None = None, steps: int = 100
                          ) -> DescentLinearModel:
    """Least-squares weights after ``steps`` full-batch descent steps."""
    width = width or len(df.select(x).first()[0])
    xtx, xty, n = gram(df, x, y, width)
    w = np.zeros(width)
    if n:
        for t in range(1, steps + 1):
            w = w - (1.0 / math.sqrt(t)) * (xtx @ w - xty) / n
    return DescentLinearModel([float(v) for v in w], "least_squares")


def least_squares_exact(df: DataFrame, x: str = "x", y: str = "label",
                        width: int | None = None) -> DescentLinearModel:
    """Converged least-squares weights: the solution of ``X'X w = X'y``."""
    width = width or len(df.select(x).first()[0])
    xtx, xty, _ = gram(df, x, y, width)
    w = np.linalg.solve(xtx, xty)
    return DescentLinearModel([float(v) for v in w], "least_squares")


# Most rows per partition of the packed descent input, and per packed row.
ROWS_PER_PARTITION = 200_000
ROWS_PER_PACK = 20_000


def _partitions(rows: int, cores: int) -> int:
    """A pack each as long as there are cores, since every step waits for the
    largest partition; then full partitions."""
    return max(1, min(cores, math.ceil(rows / ROWS_PER_PACK)),
               math.ceil(rows / ROWS_PER_PARTITION))


def _packed(rows) -> list[tuple[np.ndarray, ...]]:
    """The rows of a partition end to end: sign of the label, row number of
    each entry, its index and its value."""
    packs = []
    while some := list(islice(rows, ROWS_PER_PACK)):
        lengths = [len(r.indices) for r in some]
        packs.append((
            np.array([r.z for r in some], np.float64),
            np.repeat(np.arange(len(some)), lengths),
            np.fromiter(chain.from_iterable(r.indices for r in some), np.int64),
            np.fromiter(chain.from_iterable(r.vals for r in some), np.float64)))
    return packs


def _hinge_gradient(weights: np.ndarray, pack: tuple[np.ndarray, ...]) -> np.ndarray:
    """The sum of ``z * x`` over the rows inside the margin."""
    z, row, idx, val = pack
    margin = np.bincount(row, weights=val * weights[idx], minlength=len(z))
    pull = np.where(z * margin < 1, z, 0.0)
    return np.bincount(idx, weights=pull[row] * val, minlength=len(weights))


def svm_descent(df: DataFrame, width: int, steps: int = 100,
                reg: float = 0.01) -> DescentLinearModel:
    """Linear SVM weights after ``steps`` full-batch hinge-loss steps.

    ``df`` holds ``label`` (0/1), ``indices`` (0-based) and ``vals``.  The
    packed arrays are cached as they are, so that a step is one short job with
    no query to plan: every partition sums its gradient in NumPy, the partial
    sums are added in a tree on the executors, and the Spark driver updates
    the weights.
    """
    rows = df.select((F.col("label") * 2 - 1).alias("z"), "indices", "vals")
    n = rows.count()
    data = (rows.repartition(_partitions(n, df.sparkSession.sparkContext.defaultParallelism))
            .rdd.mapPartitions(_packed).persist())
    try:
        w = np.zeros(width)
        for t in range(1, steps + 1):
            h = 1.0 / math.sqrt(t)
            grad = data.treeAggregate(
                np.zeros(width), lambda total, pack, w=w: total + _hinge_gradient(w, pack),
                lambda one, other: one + other)
            w = w * (1 - reg * h) + h * grad / max(n, 1)
        return DescentLinearModel([float(v) for v in w], "svm")
    finally:
        data.unpersist()
