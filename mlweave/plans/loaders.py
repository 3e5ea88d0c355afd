"""Loader jobs: raw model-input lines to typed rows, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.session import new_run_dir
from mlweave.sources import points

REGRESSION_FILE = "regression.data"
COUNTS_FILE = "counts.data"
ISOTONIC_FILE = "isotonic.data"
KMEANS_FILE = "kmeans.txt"
GMM_FILE = "gmm.txt"
BINARY_LIBSVM = "binary.libsvm"
MULTICLASS_LIBSVM = "multiclass.libsvm"


def _lines(spark: SparkSession, source_dir: str, table: str,
           files: tuple[str, ...] | None = None) -> DataFrame:
    df = tables.load(spark, source_dir, table)
    return df.where(F.col("file_name").isin(*files)) if files else df


def load_libsvm_points(spark: SparkSession, source_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Parse LIBSVM lines (width inferred per file); quarantine bad lines."""
    lines = _lines(spark, source_dir, "libsvm_lines")
    staged = stage_libsvm(lines)
    quarantine_path = quarantine_path or new_run_dir(spark, "libsvm_quarantine")
    points.libsvm_rejects_from(staged).write.parquet(quarantine_path)
    return points.libsvm_points_from(staged)


def stage_libsvm(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Parse LIBSVM lines once into a staging table and return it."""
    spark = lines.sparkSession
    path = path or new_run_dir(spark, "libsvm_parsed")
    points.classify_libsvm(lines).write.parquet(path)
    return spark.read.parquet(path)


def load_dense_points(spark: SparkSession, source_dir: str,
                      quarantine_path: str | None = None) -> DataFrame:
    """Parse space-separated vectors per file; quarantine ragged and
    non-numeric lines."""
    lines = _lines(spark, source_dir, "point_lines")
    quarantine_path = quarantine_path or new_run_dir(spark, "points_quarantine")
    points.dense_rejects(lines).write.parquet(quarantine_path)
    return points.dense_points(lines)


def load_labeled_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the regression and count files into labelled dense points."""
    return points.labeled_points(_lines(
        spark, source_dir, "labeled_lines", (REGRESSION_FILE, COUNTS_FILE)))


def load_weighted_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the isotonic file into weighted 1-D observations."""
    return points.weighted_points(_lines(
        spark, source_dir, "labeled_lines", (ISOTONIC_FILE,)))


def load_similarity_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the similarity graph's edge lines."""
    return points.similarity_edges(_lines(spark, source_dir, "edge_lines"))


def load_token_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split review lines into tokens at single spaces."""
    return points.token_lines(_lines(spark, source_dir, "text_lines"))


def load_term_count_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse term-count lines into documents with consecutive ids."""
    return points.term_count_docs(_lines(spark, source_dir, "term_count_lines"))


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "load_dense_points",
    "load_labeled_points",
    "load_libsvm_points",
    "load_similarity_edges",
    "load_term_count_docs",
    "load_token_lines",
    "load_weighted_points",
)
