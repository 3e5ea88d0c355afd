"""One table of what every training job achieved and where it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.plans import als, clustering, supervised, trees
from mlweave.session import new_run_dir

# Job -> (function, metric, column of the job's metrics table).
TRAINING_JOBS = {
    "als_train_evaluate_job": (als.als_train_evaluate_job, "mse", "mse"),
    "linear_regression_job": (supervised.linear_regression_job, "mse", "mse"),
    "isotonic_regression_job": (supervised.isotonic_regression_job, "mse", "mse"),
    "decision_tree_regressor_job": (trees.decision_tree_regressor_job, "mse", "test_mse"),
    "random_forest_regressor_job": (trees.random_forest_regressor_job, "mse", "test_mse"),
    "gbt_regressor_job": (trees.gbt_regressor_job, "mse", "test_mse"),
    "decision_tree_classifier_job":
        (trees.decision_tree_classifier_job, "test_error", "test_error"),
    "random_forest_classifier_job":
        (trees.random_forest_classifier_job, "test_error", "test_error"),
    "gbt_classifier_job": (trees.gbt_classifier_job, "test_error", "test_error"),
    "naive_bayes_job": (supervised.naive_bayes_job, "accuracy", "accuracy"),
    "logistic_regression_job": (supervised.logistic_regression_job, "precision", "precision"),
    "svm_job": (supervised.svm_job, "area_under_roc", "area_under_roc"),
    "kmeans_job": (clustering.kmeans_job, "cost", "wssse"),
}
WITHOUT_REPORT = ("als_train_evaluate_job", "kmeans_job")


def training_metrics_job(spark: SparkSession, source_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Run all training jobs that report a metric, each in a folder of its own
    under ``out_dir``: job, metric, value, n_rows, report_path, model_path.

    ``n_rows`` counts the rows that the metric covers: the test rows of jobs
    that split, all rows of the others.
    """
    out_dir = out_dir or new_run_dir(spark, "training")
    rows = []
    for job, (run, metric, column) in TRAINING_JOBS.items():
        folder = f"{out_dir}/{job}"
        result = run(spark, source_dir, folder)
        metrics = spark.read.parquet(f"{folder}/metrics").first()
        if "n_ratings" in metrics:
            n = metrics.n_ratings
        else:
            n = (result.where("in_test") if "in_test" in result.columns else result).count()
        rows.append((job, metric, float(metrics[column]), n,
                     None if job in WITHOUT_REPORT else f"{folder}/report", f"{folder}/model"))
    spark.createDataFrame(rows, "job string, metric string, value double, n_rows bigint, "
                                "report_path string, model_path string") \
        .coalesce(1).write.parquet(f"{out_dir}/jobs")
    return spark.read.parquet(f"{out_dir}/jobs")


# Jobs of this module that take (spark, source_dir).
JOBS = ("training_metrics_job",)
