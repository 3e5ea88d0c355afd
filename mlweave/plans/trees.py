"""Tree jobs: decision trees, random forests and boosted trees.

All features are continuous.  Each job splits the valid binary LIBSVM rows
by a hash of ``line_id`` (fresh seed unless one is given), fits on the
training part, predicts the test part once, reports the error, writes the
split rules and the prediction report, saves the model and reloads it with
the loader named in its saved metadata.

The forest classifier predicts by majority vote of its trees (ties to class
0), not by averaging leaf probabilities as ``pyspark.ml`` does; each tree is
applied as a column expression in one pass.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import (DecisionTreeClassifier,
                                       GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.operators.metrics import (accuracy, classification_error,
                                       mean_squared_error)
from mlweave.operators.split import mark_test
from mlweave.plans import descent, inputs
from mlweave.plans.supervised import fit_naive_bayes
from mlweave.session import new_run_dir
from mlweave.sinks import models as model_io
from mlweave.sinks.reports import prediction_line, write_counted_report

TREE_FRACTION = 0.3


def estimator(kind: str, seed: int = 42):
    """The estimator of one tree family with the jobs' settings."""
    if kind == "decision_tree_classifier":
        return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32,
                                      seed=seed)
    if kind == "decision_tree_regressor":
        return DecisionTreeRegressor(impurity="variance", maxDepth=5,
                                     maxBins=32, seed=seed)
    if kind == "random_forest_classifier":
        return RandomForestClassifier(numTrees=3, featureSubsetStrategy="auto",
                                      impurity="gini", maxDepth=4, maxBins=32,
                                      seed=seed)
    if kind == "random_forest_regressor":
        return RandomForestRegressor(numTrees=3, featureSubsetStrategy="auto",
                                     impurity="variance", maxDepth=4,
                                     maxBins=32, seed=seed)
    if kind == "gbt_classifier":
        return GBTClassifier(maxIter=3, maxDepth=5, stepSize=0.1,
                             lossType="logistic", maxBins=32, seed=seed)
    if kind == "gbt_regressor":
        return GBTRegressor(maxIter=3, maxDepth=5, stepSize=0.1,
                            lossType="squared", maxBins=32, seed=seed)
    raise ValueError(f"unknown tree family {kind!r}")


CLASSIFIERS = ("decision_tree_classifier", "random_forest_classifier",
               "gbt_classifier")


def predict(kind: str, model, df: DataFrame, out: str = "prediction"
            ) -> DataFrame:
    """Add the prediction column; forest classifiers vote by majority."""
    if kind == "random_forest_classifier":
        cols = []
        scored = df
        for i, tree in enumerate(model.trees):
            col = f"_vote{i}"
            scored = (tree.setFeaturesCol("features").setPredictionCol(col)
                      .setRawPredictionCol("").setProbabilityCol("")
                      .transform(scored))
            cols.append(col)
        ones = sum((F.col(c) == 1).cast("int") for c in cols)
        return scored.withColumn(
            out, F.when(ones * 2 > len(cols), 1.0).otherwise(0.0)).drop(*cols)
    m = model.setFeaturesCol("features").setPredictionCol(out)
    if kind in CLASSIFIERS:
        m = m.setRawPredictionCol("").setProbabilityCol("")
    return m.transform(df)


def debug_text(model) -> str:
    """The model's split rules, without its random uid."""
    return re.sub(r"uid=\S+, ", "", model.toDebugString)


def tree_job(spark: SparkSession, source_dir: str, kind: str,
             out_dir: str | None = None, seed: int | None = None,
             fraction: float = TREE_FRACTION) -> DataFrame:
    """Split, fit, predict, report, print rules, save and reload one tree
    family.  Returns line_id, label, in_test, prediction (test rows only)."""
    out_dir = out_dir or new_run_dir(spark, kind)
    data = mark_test(inputs.binary_input(spark, source_dir), ["line_id"],
                     fraction, seed).select(
        "line_id", "label", "in_test", "features").persist()
    try:
        model = estimator(kind).fit(data.where(~F.col("in_test")))
        test = data.where(F.col("in_test"))
        scored = predict(kind, model, test)
        rows = data.where(~F.col("in_test")).select(
            "line_id", "label", "in_test",
            F.lit(None).cast("double").alias("prediction")).unionByName(
            scored.select("line_id", "label", "in_test", "prediction"))
        rows.write.parquet(f"{out_dir}/predictions")
        result = spark.read.parquet(f"{out_dir}/predictions")
        t = result.where("in_test")
        if kind in CLASSIFIERS:
            metric = classification_error().alias("test_error")
        else:
            metric = mean_squared_error().alias("test_mse")
        t.agg(metric).write.parquet(f"{out_dir}/metrics")
        write_counted_report(t, prediction_line(F.col("label"),
                             F.col("prediction")), f"{out_dir}/report",
                             "test length", ["line_id"])
        spark.createDataFrame([(debug_text(model),)], "value string") \
            .coalesce(1).write.text(f"{out_dir}/rules")
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        b = predict(kind, again, test).select(
            "line_id", F.col("prediction").alias("_b"))
        if scored.select("line_id", F.col("prediction").alias("_a")).join(
                b, "line_id", "full").where(
                ~F.col("_a").eqNullSafe(F.col("_b"))).limit(1).count():
            raise AssertionError("reloaded tree model predicts differently")
    finally:
        data.unpersist()
    return result


def decision_tree_classifier_job(spark: SparkSession, source_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """One gini tree (depth 5, 32 bins) on a 70/30 split."""
    return tree_job(spark, source_dir, "decision_tree_classifier", out_dir)


def decision_tree_regressor_job(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """One variance tree (depth 5, 32 bins) on a 70/30 split."""
    return tree_job(spark, source_dir, "decision_tree_regressor", out_dir)


def random_forest_classifier_job(spark: SparkSession, source_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Three gini trees (depth 4), majority vote, on a 70/30 split."""
    return tree_job(spark, source_dir, "random_forest_classifier", out_dir)


def random_forest_regressor_job(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Three variance trees (depth 4), mean prediction, on a 70/30 split."""
    return tree_job(spark, source_dir, "random_forest_regressor", out_dir)


def gbt_classifier_job(spark: SparkSession, source_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Boosted trees with log loss (3 iterations, depth 5) on 70/30."""
    return tree_job(spark, source_dir, "gbt_classifier", out_dir)


def gbt_regressor_job(spark: SparkSession, source_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Boosted trees with squared error (3 iterations, depth 5) on 70/30."""
    return tree_job(spark, source_dir, "gbt_regressor", out_dir)


def tree_model_rules(spark: SparkSession, source_dir: str,
                     seed: int = 42) -> DataFrame:
    """Every tree family fitted on all binary points, described as split
    rules: one row per (model, tree, line) with the tree's weight, depth
    and node count."""
    data = inputs.binary_input(spark, source_dir).select(
        "label", "features").persist()
    rows = []
    try:
        for kind in ("decision_tree_classifier", "decision_tree_regressor",
                     "random_forest_classifier", "random_forest_regressor",
                     "gbt_classifier", "gbt_regressor"):
            model = estimator(kind, seed).fit(data)
            trees = getattr(model, "trees", None) or [model]
            weights = getattr(model, "treeWeights", None) or [1.0] * len(trees)
            for t, (tree, weight) in enumerate(zip(trees, weights)):
                text = debug_text(tree).splitlines()
                for n, line in enumerate(text):
                    rows.append((kind, t, float(weight), tree.depth,
                                 tree.numNodes, n, line))
    finally:
        data.unpersist()
    return spark.createDataFrame(
        rows, "model string, tree int, tree_weight double, depth int, "
              "num_nodes int, line_no int, rule string")


def classifier_comparison(spark: SparkSession, source_dir: str,
                          seed: int | None = None,
                          fraction: float = TREE_FRACTION) -> DataFrame:
    """Six binary classifiers, with their default settings, on one shared
    split; test accuracy of each."""
    data = mark_test(inputs.binary_input(spark, source_dir), ["line_id"],
                     fraction, seed).persist()
    try:
        train = data.where(~F.col("in_test"))
        test = data.where(F.col("in_test"))
        width = data.agg(F.max("num_features")).first()[0] or 0
        scored = {}
        nb = fit_naive_bayes(train.select("label", "features"))
        scored["naive_bayes"] = nb.predict(test)
        lr = LogisticRegression(maxIter=100).fit(train)
        scored["logistic_regression"] = (
            lr.setRawPredictionCol("").setProbabilityCol("").transform(test))
        svm = descent.svm_descent(train, width)
        scored["linear_svm"] = test.withColumn("prediction", F.when(
            svm.margin_sparse(F.col("indices"), F.col("vals")) > 0, 1.0)
            .otherwise(0.0))
        for name, trees in (
                ("decision_tree", DecisionTreeClassifier(seed=42)),
                ("random_forest", RandomForestClassifier(seed=42)),
                ("gradient_boosted_trees", GBTClassifier(seed=42))):
            scored[name] = trees.fit(train).transform(test)
        parts = [df.agg(F.lit(name).alias("model"),
                        F.count(F.lit(1)).alias("n_test"),
                        accuracy().alias("accuracy"))
                 for name, df in scored.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        data.unpersist()


def regressor_comparison(spark: SparkSession, source_dir: str,
                         seed: int | None = None,
                         fraction: float = TREE_FRACTION) -> DataFrame:
    """Four regressors on one shared split of the regression points; test
    MSE of each."""
    data = mark_test(inputs.regression_input(spark, source_dir), ["line_id"],
                     fraction, seed).persist()
    try:
        train = data.where(~F.col("in_test"))
        test = data.where(F.col("in_test"))
        scored = {}
        lin = descent.least_squares_descent(train)
        scored["linear_descent"] = test.withColumn(
            "prediction", lin.margin_dense(F.col("x")))
        for name, kind in (("decision_tree", "decision_tree_regressor"),
                           ("random_forest", "random_forest_regressor"),
                           ("gradient_boosted_trees", "gbt_regressor")):
            scored[name] = predict(kind, estimator(kind).fit(train), test)
        parts = [df.agg(F.lit(name).alias("model"),
                        F.count(F.lit(1)).alias("n_test"),
                        mean_squared_error().alias("mse"))
                 for name, df in scored.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        data.unpersist()


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "classifier_comparison",
    "decision_tree_classifier_job",
    "decision_tree_regressor_job",
    "gbt_classifier_job",
    "gbt_regressor_job",
    "random_forest_classifier_job",
    "random_forest_regressor_job",
    "regressor_comparison",
    "tree_model_rules",
)
