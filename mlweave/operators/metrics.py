"""Evaluation metrics as one-row aggregations over scored rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean_squared_error(label="label", prediction="prediction") -> Column:
    """Mean of (label - prediction)^2, as an aggregate column."""
    return F.avg(F.pow(_col(label) - _col(prediction), 2))


def accuracy(label="label", prediction="prediction") -> Column:
    """Share of rows predicted right (micro-averaged precision)."""
    return F.avg((_col(label) == _col(prediction)).cast("double"))


def classification_error(label="label", prediction="prediction") -> Column:
    """Share of rows predicted wrong."""
    return F.avg((_col(label) != _col(prediction)).cast("double"))


def area_under_roc(df: DataFrame, score: str, label: str = "label") -> float:
    """Exact ROC area of a real-valued score: every distinct score is a
    threshold and tied scores count half (no binning)."""
    return float(BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC",
        numBins=0).evaluate(df))


def ranking_metrics(top: DataFrame, relevant: DataFrame, k: int) -> dict:
    """Mean precision and recall at ``k`` over users with a relevant item.

    ``top`` holds (user_id, movie_id) rows of each user's top-``k`` list and
    ``relevant`` the (user_id, movie_id) pairs that count as hits.  Users
    without a list count with no hits.  Everything is joins and grouped
    counts; no user's items are gathered into one array.
    """
    hits = (top.select("user_id", "movie_id")
            .join(relevant.select("user_id", "movie_id"),
                  ["user_id", "movie_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("_hits")))
    per_user = (relevant.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_relevant"))
                .join(hits, "user_id", "left"))
    h = F.coalesce(F.col("_hits"), F.lit(0))
    row = per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(h / F.lit(float(k))).alias("precision"),
        F.avg(h / F.col("_relevant")).alias("recall")).first()
    return {"n_users": row.n_users, "precision": row.precision,
            "recall": row.recall}
