"""Models of this package that ``pyspark.ml`` has no class for.

All are small (bounded by the feature width or the class count) except the
stored cluster assignments, which stay a distributed table.  Each saves a
JSON metadata file naming its class plus Parquet data, so
:func:`mlweave.sinks.models.load_model` can pick the loader by name.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.sinks import models as model_io


def _weights_literal(weights: list[float]) -> Column:
    """All weights as one constant, however many there are."""
    return F.from_json(F.lit(json.dumps([float(w) for w in weights])), "array<double>")


@model_io.own_model
@dataclass
class DescentLinearModel:
    """Linear weights without intercept, as fitted by full-batch descent.

    ``kind`` is 'svm' (raw margin; class 1 when the margin is positive) or
    'least_squares'.
    """
    weights: list[float]
    kind: str
    CLASS_NAME = "mlweave.DescentLinearModel"

    def margin_dense(self, features: Column) -> Column:
        """w.x for a dense double array column."""
        return F.aggregate(F.zip_with(features, _weights_literal(self.weights),
                                      lambda x, w: x * w),
                           F.lit(0.0), lambda acc, v: acc + v)

    def margin_sparse(self, indices: Column, vals: Column) -> Column:
        """w.x for 0-based indices and values."""
        w = _weights_literal(self.weights)
        return F.aggregate(F.zip_with(indices, vals,
                                      lambda i, v: v * F.element_at(w, i + 1)),
                           F.lit(0.0), lambda acc, v: acc + v)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False):
        model_io.write_metadata(spark, path, {"class": self.CLASS_NAME,
                                              "kind": self.kind}, overwrite)
        model_io.write_data(spark.createDataFrame(
            [(i, float(w)) for i, w in enumerate(self.weights)],
            "feature int, weight double"), path, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DescentLinearModel":
        meta = model_io.read_metadata(spark, path)
        rows = spark.read.parquet(f"{path}/data").orderBy("feature").collect()
        return cls([r.weight for r in rows], meta["kind"])


@model_io.own_model
@dataclass
class LabeledNaiveBayesModel:
    """A ``pyspark.ml`` naive Bayes model plus its sorted training labels.

    The ml model predicts a class index; ``labels[index]`` is the label.
    """
    model: object
    labels: list[float] = field(default_factory=list)
    CLASS_NAME = "mlweave.LabeledNaiveBayesModel"

    def predict(self, df: DataFrame, features: str = "features",
                out: str = "prediction") -> DataFrame:
        idx = f"{out}__index"
        scored = (self.model.setFeaturesCol(features).setPredictionCol(idx)
                  .setRawPredictionCol("").setProbabilityCol("").transform(df))
        labels = F.array(*[F.lit(float(v)) for v in self.labels])
        return scored.withColumn(
            out, F.element_at(labels, F.col(idx).cast("int") + 1)).drop(idx)

    def save(self, spark: SparkSession, path: str, overwrite: bool = False):
        model_io.write_metadata(spark, path, {"class": self.CLASS_NAME,
                                              "labels": self.labels}, overwrite)
        writer = self.model.write()
        if overwrite:
            writer = writer.overwrite()
        writer.save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabeledNaiveBayesModel":
        from pyspark.ml.classification import NaiveBayesModel
        meta = model_io.read_metadata(spark, path)
        return cls(NaiveBayesModel.load(f"{path}/model"), meta["labels"])


@model_io.own_model
@dataclass
class StoredAssignments:
    """Cluster assignments of graph vertices (``id, cluster``) with ``k``.

    Power iteration clustering has no model that can score new vertices, so
    the assignments are what is stored.
    """
    assignments: DataFrame
    k: int
    CLASS_NAME = "mlweave.StoredAssignments"

    def save(self, spark: SparkSession, path: str, overwrite: bool = False):
        model_io.write_metadata(spark, path, {"class": self.CLASS_NAME,
                                              "k": self.k}, overwrite)
        model_io.write_data(self.assignments, path, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StoredAssignments":
        meta = model_io.read_metadata(spark, path)
        return cls(spark.read.parquet(f"{path}/data"), meta["k"])
