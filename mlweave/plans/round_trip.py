"""Save every model family, load it back by its saved class, and compare
the predictions of both on the same input rows.

Both models predict a row in the same pass, so their predictions stand side by
side without a join, and all families of one input share a pass over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.plans import als, clustering, descent, inputs, loaders, text, trees
from mlweave.plans.own_models import StoredAssignments
from mlweave.plans.supervised import fit_isotonic, fit_naive_bayes
from mlweave.session import new_run_dir
from mlweave.sinks import models as model_io


def _again(family: str) -> str:
    """The column of the reloaded model's predictions."""
    return f"{family}_again"


def _matched(scored: DataFrame, families: list[str]) -> DataFrame:
    """``scored`` with both predictions of every ``line_id`` in one row.

    They already are if each row has an id of its own.  Otherwise the rows that
    share an id are compared each with each, and rows without an id with none.
    """
    shared = scored.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")) \
        .where((F.col("n") > 1) | F.col("line_id").isNull())
    if shared.isEmpty():
        return scored
    return scored.select("line_id", *families).join(
        scored.select("line_id", *map(_again, families)), "line_id", "full")


def _count_equal(scored: DataFrame, families: list[str]) -> list[tuple[str, int, int]]:
    """Family, rows and rows with equal predictions, in one pass."""
    n_rows, *n_equal = scored.agg(F.count(F.lit(1)), *[
        F.count_if(F.col(f).eqNullSafe(F.col(_again(f)))) for f in families]).first()
    return [(f, n_rows, n) for f, n in zip(families, n_equal)]


def model_round_trip(spark: SparkSession, source_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """One row per model family: rows predicted, rows predicted identically
    by the reloaded model, and whether all were."""
    out_dir = out_dir or new_run_dir(spark, "round_trip")
    results: list[tuple[str, int, int]] = []

    def reloaded(family: str, model):
        path = f"{out_dir}/{family}"
        model_io.save_model(spark, model, path)
        return model_io.load_model(spark, path)

    def score(rows: DataFrame, family: str, model, predict) -> DataFrame:
        for name, m in ((family, model), (_again(family), reloaded(family, model))):
            rows = predict(m, rows).select(*rows.columns, F.col("prediction").alias(name))
        return rows

    def check(rows: DataFrame, family: str, model, predict) -> None:
        scored = score(rows, family, model, predict)
        results.extend(_count_equal(_matched(scored, [family]), [family]))

    def check_tables(family: str, model, table, key: str, col: str) -> None:
        x = table(model).select(key, F.col(col).alias(family))
        y = table(reloaded(family, model)).select(key, F.col(col).alias(_again(family)))
        results.extend(_count_equal(x.join(y, key, "full"), [family]))

    pairs = als.training_pairs(tables.load(spark, source_dir, "ratings")).persist()
    counts = inputs.counts_input(spark, source_dir).persist()
    multi = inputs.multiclass_input(spark, source_dir).persist()
    binary = inputs.binary_input(spark, source_dir).persist()
    regression = inputs.regression_input(spark, source_dir).persist()
    weighted = inputs.weighted_input(spark, source_dir).persist()
    km_points = inputs.kmeans_input(spark, source_dir).persist()
    gmm_points = inputs.gmm_input(spark, source_dir).persist()
    tokens = loaders.load_token_lines(spark, source_dir).persist()
    cached = [pairs, counts, multi, binary, regression, weighted, km_points,
              gmm_points, tokens]
    try:
        # A pair of user and item occurs once; one that neither model knows is
        # not predicted.
        scored = score(pairs, "als", als.fit(pairs),
                       lambda m, df: als.predict(m, df, unknown="nan"))
        results += _count_equal(scored.where(
            ~(F.isnan("als") & F.isnan(_again("als")))), ["als"])
        check(counts, "naive_bayes", fit_naive_bayes(counts), lambda m, df: m.predict(df))
        from pyspark.ml.classification import LogisticRegression
        lr = LogisticRegression(family="multinomial", fitIntercept=False,
                                maxIter=100).fit(multi)
        check(multi, "logistic_regression", lr, lambda m, df: m.transform(df))
        lin = descent.least_squares_descent(regression)
        check(regression, "linear_regression", lin, lambda m, df: df.withColumn(
            "prediction", m.margin_dense(F.col("x"))))
        check(weighted, "isotonic_regression", fit_isotonic(weighted),
              lambda m, df: m.setPredictionCol("prediction").transform(df))
        width = binary.agg(F.max("num_features")).first()[0] or 0
        svm = descent.svm_descent(binary, width)
        scored = score(binary, "linear_svm", svm, lambda m, df: df.withColumn(
            "prediction", m.margin_sparse(F.col("indices"), F.col("vals"))))
        kinds = ["decision_tree_classifier", "decision_tree_regressor",
                 "random_forest_classifier", "random_forest_regressor",
                 "gbt_classifier", "gbt_regressor"]
        for kind in kinds:
            model = trees.estimator(kind).fit(binary)
            scored = score(scored, kind, model, lambda m, df, k=kind: trees.predict(k, m, df))
        families = ["linear_svm", *kinds]
        results += _count_equal(_matched(scored, families), families)
        check(km_points, "kmeans", clustering.fit_kmeans(km_points),
              lambda m, df: m.setPredictionCol("prediction").transform(df))
        check(gmm_points, "gaussian_mixture", clustering.fit_gmm(gmm_points),
              lambda m, df: m.setPredictionCol("prediction").transform(df))
        pic = clustering.power_iteration_assignments(
            clustering.similarity_graph(
                loaders.load_similarity_edges(spark, source_dir)))
        pic.write.parquet(f"{out_dir}/power_iteration_input")
        stored = StoredAssignments(
            spark.read.parquet(f"{out_dir}/power_iteration_input"), 3)
        check_tables("power_iteration", stored, lambda m: m.assignments, "id", "cluster")
        check_tables("word2vec", text.fit_word2vec(tokens), text.word_vectors,
                     "word", "vector")
    finally:
        for df in cached:
            df.unpersist()
    return spark.createDataFrame(
        [(family, n_rows, n_equal, n_rows == n_equal)
         for family, n_rows, n_equal in results],
        "model_family string, n_rows bigint, n_equal bigint, same boolean")


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "model_round_trip",
)
