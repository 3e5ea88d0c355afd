"""Typed model inputs read from the raw line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.functions.vectors import dense_vector
from mlweave.plans.loaders import (BINARY_LIBSVM, COUNTS_FILE, GMM_FILE,
                                   ISOTONIC_FILE, KMEANS_FILE,
                                   MULTICLASS_LIBSVM, REGRESSION_FILE,
                                   stage_libsvm)
from mlweave.sources import points


def libsvm_input(spark: SparkSession, source_dir: str, file_name: str
                 ) -> DataFrame:
    """Valid LIBSVM rows of one file: line_id, label, indices, vals,
    num_features, features (ml vector at the file's width)."""
    lines = tables.load(spark, source_dir, "libsvm_lines").where(
        F.col("file_name") == file_name)
    pts = points.libsvm_points_from(stage_libsvm(lines))
    return pts.withColumn("features", points.libsvm_features(pts))


def binary_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return libsvm_input(spark, source_dir, BINARY_LIBSVM)


def multiclass_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return libsvm_input(spark, source_dir, MULTICLASS_LIBSVM)


def labeled_input(spark: SparkSession, source_dir: str, file_name: str
                  ) -> DataFrame:
    """Valid ``label,f1 f2 ...`` rows of one file: line_id, label, x (double
    array), features (ml vector)."""
    lines = tables.load(spark, source_dir, "labeled_lines").where(
        F.col("file_name") == file_name)
    return (points.labeled_points(lines)
            .select("line_id", "label", F.col("features").alias("x"))
            .withColumn("features", dense_vector(F.col("x"))))


def regression_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return labeled_input(spark, source_dir, REGRESSION_FILE)


def counts_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count vectors; rows with a negative count are invalid."""
    return labeled_input(spark, source_dir, COUNTS_FILE).where(
        F.forall("x", lambda v: v >= 0))


def weighted_input(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = tables.load(spark, source_dir, "labeled_lines").where(
        F.col("file_name") == ISOTONIC_FILE)
    return points.weighted_points(lines)


def dense_input(spark: SparkSession, source_dir: str, file_name: str
                ) -> DataFrame:
    """Valid vectors of one point file: line_id, x, features."""
    lines = tables.load(spark, source_dir, "point_lines").where(
        F.col("file_name") == file_name)
    return (points.dense_points(lines)
            .select("line_id", F.col("features").alias("x"))
            .withColumn("features", dense_vector(F.col("x"))))


def kmeans_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return dense_input(spark, source_dir, KMEANS_FILE)


def gmm_input(spark: SparkSession, source_dir: str) -> DataFrame:
    return dense_input(spark, source_dir, GMM_FILE)
