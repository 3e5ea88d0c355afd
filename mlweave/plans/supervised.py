"""Supervised jobs: naive Bayes, logistic regression, linear SVM, linear
and isotonic regression.

Every job marks its test rows with a hash of ``line_id`` and the seed, so
the split is the same on any layout, fits on the training rows, scores the
rows it reports on once, writes metrics, a text report and the model, and
checks that the reloaded model predicts the same.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators.metrics import (accuracy, area_under_roc,
                                       mean_squared_error)
from mlweave.operators.split import mark_test
from mlweave.plans import descent, inputs
from mlweave.plans.own_models import DescentLinearModel, LabeledNaiveBayesModel
from mlweave.session import new_run_dir
from mlweave.sinks import models as model_io
from mlweave.sinks.reports import (number_text, prediction_line,
                                   write_counted_report)

PREDICTION_COLUMNS = ["line_id", "label", "in_test", "prediction"]


def _only_test(col: Column) -> Column:
    return F.when(F.col("in_test"), col)


def _finish(spark: SparkSession, out_dir: str, rows: DataFrame,
            metrics: DataFrame) -> DataFrame:
    rows.write.parquet(f"{out_dir}/predictions")
    metrics.write.parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/predictions")


def _same_or_fail(a: DataFrame, b: DataFrame, key: str, col: str) -> None:
    x = a.select(key, F.col(col).alias("_a"))
    y = b.select(key, F.col(col).alias("_b"))
    if x.join(y, key, "full").where(~F.col("_a").eqNullSafe(F.col("_b"))) \
            .limit(1).count():
        raise AssertionError("reloaded model predicts differently")


# ------------------------------------------------------------ naive Bayes

def fit_naive_bayes(train: DataFrame, smoothing: float = 1.0
                    ) -> LabeledNaiveBayesModel:
    """Multinomial naive Bayes on ``label, features``; keeps the sorted label
    list so predicted indices map back to labels."""
    labels = sorted(r.label for r in train.select("label").distinct().collect())
    index = F.array_position(F.array(*[F.lit(v) for v in labels]),
                             F.col("label")) - 1
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial",
                       labelCol="_index").fit(
        train.withColumn("_index", index.cast("double")))
    return LabeledNaiveBayesModel(model, labels)


def naive_bayes_job(spark: SparkSession, source_dir: str,
                    out_dir: str | None = None, fraction: float = 0.4,
                    seed: int = 11) -> DataFrame:
    """60/40 split of count vectors; fit, predict test rows, report accuracy
    and a prediction report; save the model with its labels and reload."""
    out_dir = out_dir or new_run_dir(spark, "naive_bayes")
    data = mark_test(inputs.counts_input(spark, source_dir), ["line_id"],
                     fraction, seed).persist()
    try:
        model = fit_naive_bayes(data.where(~F.col("in_test")))
        scored = model.predict(data.where(F.col("in_test")))
        rows = data.where(~F.col("in_test")).select(
            "line_id", "label", "in_test",
            F.lit(None).cast("double").alias("prediction")).unionByName(
            scored.select(*PREDICTION_COLUMNS))
        metrics = scored.agg(accuracy().alias("accuracy"))
        result = _finish(spark, out_dir, rows, metrics)
        test = result.where("in_test")
        write_counted_report(test, prediction_line(F.col("label"),
                             F.col("prediction")), f"{out_dir}/report",
                             "test length", ["line_id"])
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        _same_or_fail(scored, again.predict(data.where(F.col("in_test"))),
                      "line_id", "prediction")
    finally:
        data.unpersist()
    return result


def naive_bayes_parameters(spark: SparkSession, source_dir: str,
                           smoothing: float = 1.0) -> DataFrame:
    """Log priors and log term probabilities of multinomial naive Bayes on
    all count vectors, computed by aggregation: one row per (class,
    feature)."""
    data = inputs.counts_input(spark, source_dir)
    per_term = (data.select("label", F.posexplode("x").alias("feature", "v"))
                .groupBy("label", "feature").agg(F.sum("v").alias("s_cj")))
    per_class = data.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    lam = F.lit(float(smoothing))
    terms = per_term.groupBy("label").agg(F.sum("s_cj").alias("s_c"),
                                          F.count(F.lit(1)).alias("width"))
    # One row: all points and the number of classes.
    totals = per_class.agg(F.sum("n_c").alias("n"),
                           F.count(F.lit(1)).alias("classes"))
    joined = (per_term.join(per_class.join(terms, "label").crossJoin(totals),
                            "label"))
    return joined.select(
        "label", F.col("feature").cast("int").alias("feature"),
        F.log((F.col("n_c") + lam) / (F.col("n") + F.col("classes") * lam))
        .alias("log_prior"),
        F.log((F.col("s_cj") + lam) / (
            F.col("s_c") + F.col("width") * lam)).alias("log_theta"))


# ---------------------------------------------------- logistic regression

def multiclass_split(spark: SparkSession, source_dir: str, num_classes: int,
                     fraction: float, seed: int) -> DataFrame:
    """The multi-class points with ``in_test`` and the classes declared."""
    data = mark_test(inputs.multiclass_input(spark, source_dir), ["line_id"],
                     fraction, seed)
    nominal = {"ml_attr": {"type": "nominal", "num_vals": num_classes,
                           "name": "label"}}
    return data.withColumn("label", F.col("label").alias("label",
                                                         metadata=nominal))


def fit_logistic(train: DataFrame, regularisation: float = 0.0):
    """Multinomial logistic regression without intercept; warns if it stops
    before it has converged.  ``regularisation`` weighs the squared weights
    themselves, whatever the spread of their features."""
    lr = LogisticRegression(family="multinomial", fitIntercept=False,
                            maxIter=100, regParam=regularisation, tol=1e-6,
                            standardization=regularisation == 0)
    model = lr.fit(train)
    if model.summary.totalIterations >= lr.getMaxIter():
        warnings.warn("logistic regression stopped before it converged",
                      stacklevel=2)
    return model


def logistic_regression_job(spark: SparkSession, source_dir: str,
                            out_dir: str | None = None, num_classes: int = 10,
                            fraction: float = 0.4, seed: int = 11) -> DataFrame:
    """Multinomial logistic regression without intercept on sparse points;
    report micro-averaged precision and predictions; save and reload."""
    out_dir = out_dir or new_run_dir(spark, "logistic_regression")
    data = multiclass_split(spark, source_dir, num_classes, fraction,
                            seed).persist()
    try:
        model = fit_logistic(data.where(~F.col("in_test")))
        scored = (model.setProbabilityCol("").setRawPredictionCol("")
                  .transform(data.where(F.col("in_test"))))
        rows = data.where(~F.col("in_test")).select(
            "line_id", "label", "in_test",
            F.lit(None).cast("double").alias("prediction")).unionByName(
            scored.select(*PREDICTION_COLUMNS))
        metrics = scored.agg(accuracy().alias("precision"))
        result = _finish(spark, out_dir, rows, metrics)
        write_counted_report(result.where("in_test"), prediction_line(
            F.col("label"), F.col("prediction")), f"{out_dir}/report",
            "test length", ["line_id"])
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        _same_or_fail(scored, again.setProbabilityCol("").setRawPredictionCol("")
                      .transform(data.where(F.col("in_test"))),
                      "line_id", "prediction")
    finally:
        data.unpersist()
    return result


# ------------------------------------------------------------- linear SVM

def svm_job(spark: SparkSession, source_dir: str, out_dir: str | None = None,
            steps: int = 100, fraction: float = 0.4, seed: int = 11
            ) -> DataFrame:
    """Linear SVM by full-batch descent on a hash split; raw margins of the
    test rows, ROC area, margin report, save and reload."""
    out_dir = out_dir or new_run_dir(spark, "svm")
    data = mark_test(inputs.binary_input(spark, source_dir), ["line_id"],
                     fraction, seed).persist()
    try:
        width = data.agg(F.max("num_features")).first()[0] or 0
        model = descent.svm_descent(data.where(~F.col("in_test")), width, steps)
        margin = model.margin_sparse(F.col("indices"), F.col("vals"))
        rows = data.select("line_id", "label", "in_test",
                           _only_test(margin).alias("margin"))
        rows.write.parquet(f"{out_dir}/predictions")
        result = spark.read.parquet(f"{out_dir}/predictions")
        test = result.where("in_test")
        auc = area_under_roc(test, "margin")
        spark.createDataFrame([(auc,)], "area_under_roc double") \
            .write.parquet(f"{out_dir}/metrics")
        write_counted_report(test, prediction_line(F.col("label"),
                             F.col("margin")), f"{out_dir}/report",
                             "test length", ["line_id"])
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        if again.weights != model.weights:
            raise AssertionError("reloaded SVM weights differ")
    finally:
        data.unpersist()
    return result


def svm_sgd_weights(spark: SparkSession, source_dir: str, steps: int = 100
                    ) -> DataFrame:
    """SVM weights after full-batch descent on all binary points."""
    data = inputs.binary_input(spark, source_dir)
    width = data.agg(F.max("num_features")).first()[0] or 0
    model = descent.svm_descent(data, width, steps)
    return spark.createDataFrame(list(enumerate(model.weights)),
                                 "feature int, weight double")


# ------------------------------------------------------ linear regression

def linear_regression_job(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None, steps: int = 100
                          ) -> DataFrame:
    """Least squares by full-batch descent on all regression points; predict
    them, report training MSE and the prediction report; save and reload."""
    out_dir = out_dir or new_run_dir(spark, "linear_regression")
    data = inputs.regression_input(spark, source_dir).persist()
    try:
        model = descent.least_squares_descent(data, steps=steps)
        rows = data.select("line_id", "label",
                           model.margin_dense(F.col("x")).alias("prediction"))
        metrics = rows.agg(mean_squared_error().alias("mse"))
        result = _finish(spark, out_dir, rows, metrics)
        write_counted_report(result, prediction_line(F.col("label"),
                             F.col("prediction")), f"{out_dir}/report",
                             "parsedData length", ["line_id"])
        model_io.save_model(spark, model, f"{out_dir}/model")
        if model_io.load_model(spark, f"{out_dir}/model").weights != model.weights:
            raise AssertionError("reloaded regression weights differ")
    finally:
        data.unpersist()
    return result


def _weights_table(spark: SparkSession, model: DescentLinearModel) -> DataFrame:
    return spark.createDataFrame(list(enumerate(model.weights)),
                                 "feature int, weight double")


def linear_regression_sgd_weights(spark: SparkSession, source_dir: str,
                                  steps: int = 100) -> DataFrame:
    """Least-squares weights after full-batch descent on all points."""
    model = descent.least_squares_descent(
        inputs.regression_input(spark, source_dir), steps=steps)
    return _weights_table(spark, model)


def linear_least_squares_weights(spark: SparkSession, source_dir: str
                                 ) -> DataFrame:
    """Converged least-squares weights (normal equations, no intercept)."""
    return _weights_table(spark, descent.least_squares_exact(
        inputs.regression_input(spark, source_dir)))


# ---------------------------------------------------- isotonic regression

def fit_isotonic(train: DataFrame):
    """Non-decreasing weighted least-squares curve of label on feature.

    Rows of one feature value enter as their weighted mean, which gives the
    same curve and keeps a frequent value from filling one task."""
    weight = F.sum("weight")
    train = train.groupBy("feature").agg(
        (F.sum(F.col("label") * F.col("weight")) / weight).alias("label"),
        weight.alias("weight"))
    return IsotonicRegression(isotonic=True, featuresCol="feature",
                              labelCol="label", weightCol="weight").fit(train)


def isotonic_regression_job(spark: SparkSession, source_dir: str,
                            out_dir: str | None = None, fraction: float = 0.4,
                            seed: int = 11) -> DataFrame:
    """Hash split of weighted points; fit the monotone curve on training
    rows, predict test rows, report test MSE and predictions; save and
    reload."""
    out_dir = out_dir or new_run_dir(spark, "isotonic")
    data = mark_test(inputs.weighted_input(spark, source_dir), ["line_id"],
                     fraction, seed).persist()
    try:
        model = fit_isotonic(data.where(~F.col("in_test")))
        scored = model.setPredictionCol("prediction").transform(
            data.where(F.col("in_test")))
        rows = data.where(~F.col("in_test")).select(
            "line_id", "label", "feature", "in_test",
            F.lit(None).cast("double").alias("prediction")).unionByName(
            scored.select("line_id", "label", "feature", "in_test",
                          "prediction"))
        metrics = scored.agg(mean_squared_error().alias("mse"))
        result = _finish(spark, out_dir, rows, metrics)
        line = F.concat(F.lit("model.predict("), number_text(F.col("feature")),
                        F.lit(")-->"), number_text(F.col("prediction")))
        write_counted_report(result.where("in_test"), line, f"{out_dir}/report",
                             "test length", ["line_id"])
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        _same_or_fail(scored, again.setPredictionCol("prediction").transform(
            data.where(F.col("in_test"))), "line_id", "prediction")
    finally:
        data.unpersist()
    return result


def isotonic_fit_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fitted monotone curve at each distinct feature, with its rows."""
    data = inputs.weighted_input(spark, source_dir)
    model = fit_isotonic(data)
    distinct = data.groupBy("feature").agg(F.count(F.lit(1)).alias("n_rows"))
    return (model.setPredictionCol("fitted").transform(distinct)
            .select("feature", "fitted", "n_rows"))


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "isotonic_fit_curve",
    "isotonic_regression_job",
    "linear_least_squares_weights",
    "linear_regression_job",
    "linear_regression_sgd_weights",
    "logistic_regression_job",
    "naive_bayes_job",
    "naive_bayes_parameters",
    "svm_job",
    "svm_sgd_weights",
)
