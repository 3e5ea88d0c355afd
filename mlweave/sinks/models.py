"""Saving fitted models and loading them back by their saved class.

``pyspark.ml`` models write a ``metadata`` folder naming their class; the
loader reads that name and picks the matching class from a fixed table, so
an ensemble is never read with a single-tree loader.  Models of this
package (descent weights, naive Bayes with its label list, stored cluster
assignments) use the same layout: a one-line JSON metadata file with the
class name and parameters, plus Parquet data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from mlweave.sinks.tables import path_exists

_ML_CLASSES = {
    "org.apache.spark.ml.recommendation.ALSModel":
        ("pyspark.ml.recommendation", "ALSModel"),
    "org.apache.spark.ml.classification.NaiveBayesModel":
        ("pyspark.ml.classification", "NaiveBayesModel"),
    "org.apache.spark.ml.classification.LogisticRegressionModel":
        ("pyspark.ml.classification", "LogisticRegressionModel"),
    "org.apache.spark.ml.classification.LinearSVCModel":
        ("pyspark.ml.classification", "LinearSVCModel"),
    "org.apache.spark.ml.regression.LinearRegressionModel":
        ("pyspark.ml.regression", "LinearRegressionModel"),
    "org.apache.spark.ml.regression.IsotonicRegressionModel":
        ("pyspark.ml.regression", "IsotonicRegressionModel"),
    "org.apache.spark.ml.classification.DecisionTreeClassificationModel":
        ("pyspark.ml.classification", "DecisionTreeClassificationModel"),
    "org.apache.spark.ml.regression.DecisionTreeRegressionModel":
        ("pyspark.ml.regression", "DecisionTreeRegressionModel"),
    "org.apache.spark.ml.classification.RandomForestClassificationModel":
        ("pyspark.ml.classification", "RandomForestClassificationModel"),
    "org.apache.spark.ml.regression.RandomForestRegressionModel":
        ("pyspark.ml.regression", "RandomForestRegressionModel"),
    "org.apache.spark.ml.classification.GBTClassificationModel":
        ("pyspark.ml.classification", "GBTClassificationModel"),
    "org.apache.spark.ml.regression.GBTRegressionModel":
        ("pyspark.ml.regression", "GBTRegressionModel"),
    "org.apache.spark.ml.clustering.KMeansModel":
        ("pyspark.ml.clustering", "KMeansModel"),
    "org.apache.spark.ml.clustering.GaussianMixtureModel":
        ("pyspark.ml.clustering", "GaussianMixtureModel"),
    "org.apache.spark.ml.clustering.DistributedLDAModel":
        ("pyspark.ml.clustering", "DistributedLDAModel"),
    "org.apache.spark.ml.clustering.LocalLDAModel":
        ("pyspark.ml.clustering", "LocalLDAModel"),
    "org.apache.spark.ml.feature.Word2VecModel":
        ("pyspark.ml.feature", "Word2VecModel"),
}

# Models of this package, by the class name their metadata records.
_OWN_CLASSES: dict[str, type] = {}


def own_model(cls: type) -> type:
    """Register a model class of this package for :func:`load_model`."""
    _OWN_CLASSES[cls.CLASS_NAME] = cls
    return cls


def _check_target(spark: SparkSession, path: str, overwrite: bool) -> None:
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(
            f"{path} already exists; pass overwrite=True to replace it")


def save_model(spark: SparkSession, model, path: str,
               overwrite: bool = False) -> None:
    """Save a fitted model; refuses an existing folder unless ``overwrite``."""
    _check_target(spark, path, overwrite)
    if hasattr(model, "CLASS_NAME"):
        model.save(spark, path, overwrite=overwrite)
        return
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def saved_class(spark: SparkSession, path: str) -> str:
    """The class name recorded in a model folder's metadata."""
    line = spark.read.text(f"{path}/metadata").first()
    return json.loads(line.value)["class"]


def load_model(spark: SparkSession, path: str):
    """Load a model folder with the loader of its saved class."""
    name = saved_class(spark, path)
    if name in _OWN_CLASSES:
        return _OWN_CLASSES[name].load(spark, path)
    if name not in _ML_CLASSES:
        raise ValueError(f"unknown model class {name!r} in {path}")
    module, cls = _ML_CLASSES[name]
    import importlib
    return getattr(importlib.import_module(module), cls).load(path)


def write_metadata(spark: SparkSession, path: str, meta: dict,
                   overwrite: bool) -> None:
    """Write a one-line JSON metadata file under ``path/metadata``."""
    df = spark.createDataFrame([(json.dumps(meta),)], "value string")
    df.coalesce(1).write.mode("overwrite" if overwrite else "errorifexists") \
        .text(f"{path}/metadata")


def read_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/metadata").first().value)


def write_data(df: DataFrame, path: str, overwrite: bool) -> None:
    df.write.mode("overwrite" if overwrite else "errorifexists") \
        .parquet(f"{path}/data")
