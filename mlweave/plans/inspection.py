"""Looking into fitted models: which classes are confused, which threshold to
choose, which movies are alike and which users are served badly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.operators.current import current_ratings
from mlweave.operators.split import mark_test
from mlweave.plans import als, descent, inputs
from mlweave.plans.supervised import fit_logistic, multiclass_split
from mlweave.session import work_root

# Movies per block when all are compared with all.
MOVIES_PER_BLOCK = 4096


def confusion_table(scored: DataFrame, num_classes: int) -> DataFrame:
    """Rows per pair of true and predicted class, all pairs included, with
    their shares of the class's rows and of its predictions."""
    classes = scored.sparkSession.range(num_classes).select(F.col("id").cast("int"))
    pairs = classes.toDF("label").crossJoin(classes.toDF("prediction"))
    counts = scored.groupBy(F.col("label").cast("int").alias("label"),
                            F.col("prediction").cast("int").alias("prediction")
                            ).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n_rows")

    def share(column: str):
        total = F.sum("n_rows").over(Window.partitionBy(column))
        return F.when(total > 0, n / total)
    return (pairs.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("n", F.lit(0)).alias("n_rows"))
            .select("*", share("label").alias("share_of_label"),
                    share("prediction").alias("share_of_prediction")))


def multiclass_confusion_table(spark: SparkSession, source_dir: str,
                               num_classes: int = 10, fraction: float = 0.4,
                               seed: int = 11) -> DataFrame:
    """Test rows per true and predicted class of the logistic regression."""
    data = multiclass_split(spark, source_dir, num_classes, fraction, seed)
    model = fit_logistic(data.where(~F.col("in_test")))
    return confusion_table(model.transform(data.where(F.col("in_test"))),
                           num_classes)


def roc_curve(scored: DataFrame, score: str, label: str = "label") -> DataFrame:
    """One point per distinct score, taken as the threshold: threshold,
    true_positives, false_positives, tpr, fpr.

    Scores are dealt out in ranges; each range adds the totals of those above
    it, so no task sees all scores.
    """
    work_root(scored.sparkSession)
    points = (scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("p"),
        F.count_if(F.col(label) != 1).alias("n"))
        .repartitionByRange(F.desc("threshold"))
        .withColumn("part", F.spark_partition_id()).checkpoint())
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per range.
    sums = points.groupBy("part").agg(F.sum("p").alias("ps"), F.sum("n").alias("ns")).select(
        "part", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above")
                  for c in ("ps", "ns")],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in ("ps", "ns")])
    so_far = Window.partitionBy("part").orderBy(F.desc("threshold"))
    return (points.join(sums, "part")
            .withColumn("true_positives", F.sum("p").over(so_far) + F.col("ps_above"))
            .withColumn("false_positives", F.sum("n").over(so_far) + F.col("ns_above"))
            .select("threshold", "true_positives", "false_positives",
                    F.when(F.col("ps_all") > 0, F.col("true_positives") / F.col("ps_all"))
                    .alias("tpr"),
                    F.when(F.col("ns_all") > 0, F.col("false_positives") / F.col("ns_all"))
                    .alias("fpr")))


def svm_roc_curve(spark: SparkSession, source_dir: str, steps: int = 100,
                  fraction: float = 0.4, seed: int = 11) -> DataFrame:
    """The ROC curve of the linear SVM's margins on its test rows."""
    data = mark_test(inputs.binary_input(spark, source_dir), ["line_id"],
                     fraction, seed)
    width = data.agg(F.max("num_features")).first()[0] or 0
    model = descent.svm_descent(data.where(~F.col("in_test")), width, steps)
    margin = model.margin_sparse(F.col("indices"), F.col("vals"))
    return roc_curve(data.where("in_test").select("label", margin.alias("margin")),
                     "margin")


def _nearest_in_block(k: int):
    def run(table: pa.Table) -> pa.Table:
        own = np.asarray(table["asks"])
        ids = table["id"].to_numpy()
        x = np.stack(table["features"].to_pylist())
        x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
        near = x[own] @ x[~own].T
        near[ids[own][:, None] == ids[~own][None, :]] = -np.inf
        rows = []
        for movie, scores in zip(ids[own], near):
            best = np.lexsort((ids[~own], -scores))[:k]
            rows += [(movie, ids[~own][j], scores[j]) for j in best if scores[j] > -2]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in
                         enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        names=["movie_id", "similar_movie_id", "similarity"])
    return run


def most_similar(factors: DataFrame, k: int = 10) -> DataFrame:
    """For every row of ``id, features`` the ``k`` others with the highest
    cosine, ties to smaller ids.  Blocks of rows meet block by block."""
    blocks = max(1, -(-factors.count() // MOVIES_PER_BLOCK))
    placed = factors.select("id", "features",
                            F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("b"))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    cells = placed.select("id", "features", F.lit(True).alias("asks"),
                          F.col("b").alias("row"), others.alias("col")).unionByName(
        placed.select("id", "features", F.lit(False).alias("asks"),
                      others.alias("row"), F.col("b").alias("col")))
    found = cells.groupBy("row", "col").applyInArrow(
        lambda key, table: _nearest_in_block(k)(table),
        "movie_id bigint, similar_movie_id bigint, similarity double")
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def als_similar_movies(spark: SparkSession, source_dir: str, k: int = 10,
                       params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """The ``k`` movies with the most similar factors for every rated movie."""
    pairs, codes = als.coded_training(tables.load(spark, source_dir, "ratings"))
    factors = als.fit(pairs, params).itemFactors.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("features").cast("array<double>").alias("features"))
    if codes.items is not None:
        named = codes.items.select(F.col("code").cast("bigint").alias("code"),
                                   F.col("id").alias("movie"))
        factors = factors.join(named, F.col("id") == F.col("code")).select(
            F.col("movie").alias("id"), "features")
    return most_similar(factors, k)


def als_segment_quality(spark: SparkSession, source_dir: str,
                        fraction: float = 0.4, seed: int = 11,
                        params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Held-out error per country and signup year of the users."""
    ratings = tables.load(spark, source_dir, "ratings")
    cur = current_ratings(ratings).select("user_id", "movie_id", "rating")
    pairs = als.IdCodes.for_pairs(cur, ratings).encode(
        mark_test(cur, ["user_id", "movie_id"], fraction, seed)).persist()
    model = als.fit(pairs.where("not in_test").select("user", "item", "rating"), params)
    scored = (model.setPredictionCol("prediction").setColdStartStrategy("nan")
              .transform(pairs))
    ok = F.col("in_test") & ~F.isnan("prediction")
    off = F.when(ok, F.col("prediction").cast("double") - F.col("rating"))
    per_user = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(off).alias("scored"),
        F.sum(off).alias("off"), F.sum(off * off).alias("squared"))
    country = F.upper(F.trim("country"))
    segments = tables.load(spark, source_dir, "users").select(
        "user_id", F.when(country != "", country).alias("country"),
        F.year("signup_date").cast("int").alias("signup_year"))
    n = F.sum("scored")
    return per_user.join(segments, "user_id", "left").groupBy("country", "signup_year").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"),
        n.alias("n_scored"), F.when(n > 0, F.sum("squared") / n).alias("mse"),
        F.when(n > 0, F.sum("off") / n).alias("bias"))


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "als_segment_quality",
    "als_similar_movies",
    "multiclass_confusion_table",
    "svm_roc_curve",
)
