"""Choosing settings of a model by cross-validation."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.functions.hashing import unit_draw
from mlweave.operators.metrics import accuracy
from mlweave.plans import inputs
from mlweave.plans.supervised import fit_logistic
from mlweave.session import new_run_dir
from mlweave.sinks import models as model_io


def with_folds(df: DataFrame, key: str, folds: int = 5, seed: int = 11) -> DataFrame:
    """Add ``fold`` from 0, which depends on the key and the seed only."""
    return df.withColumn("fold", F.floor(unit_draw(seed, key) * folds).cast("int"))


def choose(results: list[tuple[float, int, int, int, float | None]]) -> float:
    """The setting with the highest mean accuracy over its folds, ties to the
    larger setting; folds without an accuracy are left out."""
    means = {}
    for setting in {r[0] for r in results}:
        known = [r[4] for r in results if r[0] == setting and r[4] is not None]
        means[setting] = sum(known) / len(known) if known else float("-inf")
    return max(means, key=lambda s: (means[s], s))


def logistic_tuning_job(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        regularisations: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1),
                        folds: int = 5, seed: int = 11, num_classes: int = 10,
                        parallel: int = 4) -> DataFrame:
    """Choose the regularisation of the multi-class logistic regression.

    All settings share the same folds, and ``parallel`` fits run at a time.  The
    chosen setting is fitted again on all rows and saved under ``out_dir``.
    Returns regularisation, fold, n_train, n_test, accuracy and chosen.
    """
    out_dir = out_dir or new_run_dir(spark, "logistic_tuning")
    nominal = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": "label"}}
    data = with_folds(inputs.multiclass_input(spark, source_dir), "line_id", folds, seed).select(
        F.col("label").alias("label", metadata=nominal), "features", "fold").persist()
    try:
        sizes = {r.fold: r["count"] for r in data.groupBy("fold").count().collect()}
        total = sum(sizes.values())

        def judge(task: tuple[float, int]) -> tuple[float, int, int, int, float | None]:
            regularisation, fold = task
            n = sizes.get(fold, 0)
            share = None
            if 0 < n < total:
                model = fit_logistic(data.where(F.col("fold") != fold), regularisation)
                share = model.transform(data.where(F.col("fold") == fold)) \
                    .agg(accuracy()).first()[0]
            return regularisation, fold, total - n, n, share

        with ThreadPool(parallel) as pool:
            results = pool.map(inheritable_thread_target(judge), [
                (float(r), f) for r in regularisations for f in range(folds)], chunksize=1)
        chosen = choose(results)
        if total:
            model_io.save_model(spark, fit_logistic(data, chosen), f"{out_dir}/model")
    finally:
        data.unpersist()
    table = spark.createDataFrame(
        [(*r, r[0] == chosen) for r in results],
        "regularisation double, fold int, n_train bigint, n_test bigint, accuracy double, "
        "chosen boolean")
    table.write.parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


# Jobs of this module that take (spark, source_dir).
JOBS = ("logistic_tuning_job",)
