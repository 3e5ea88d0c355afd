"""Clustering jobs: k-means, Gaussian mixtures and power iteration
clustering of the user similarity graph.

Fitted centres and mixture parameters are small (k rows); assignments,
costs and reports are computed on the executors with column expressions
against those parameters, never by pulling points to the Spark driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave.plans import inputs, loaders
from mlweave.plans.own_models import StoredAssignments
from mlweave.session import new_run_dir
from mlweave.sinks import models as model_io
from mlweave.sinks.reports import number_text, vector_text, write_lines


# ---------------------------------------------------------------- k-means

def fit_kmeans(points: DataFrame, k: int = 2, max_iter: int = 20,
               seed: int = 42):
    """Euclidean k-means seeded by parallel k-means++ with 5 steps."""
    return KMeans(k=k, maxIter=max_iter, initMode="k-means||", initSteps=5,
                  seed=seed, featuresCol="features").fit(points)


def squared_distances(x: Column, centres: list[list[float]]) -> Column:
    """Array of squared Euclidean distances from ``x`` to each centre."""
    dists = []
    for c in centres:
        lit = F.array(*[F.lit(float(v)) for v in c])
        dists.append(F.aggregate(F.zip_with(x, lit, lambda a, b: (a - b) * (a - b)),
                                 F.lit(0.0), lambda acc, v: acc + v))
    return F.array(*dists)


def assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (ties to the lower index) and its squared distance."""
    d = squared_distances(F.col("x"), centres)
    return (points.withColumn("_d", d)
            .withColumn("distance_sq", F.array_min("_d"))
            .withColumn("cluster", (F.array_position("_d", F.col("distance_sq"))
                                    - 1).cast("int"))
            .drop("_d"))


def _centres(model) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def kmeans_job(spark: SparkSession, source_dir: str,
               out_dir: str | None = None, k: int = 2) -> DataFrame:
    """k-means on the 3-D points: assignment and squared distance of every
    point, total cost, saved and reloaded model."""
    out_dir = out_dir or new_run_dir(spark, "kmeans")
    points = inputs.kmeans_input(spark, source_dir).persist()
    try:
        model = fit_kmeans(points, k)
        rows = assign(points, _centres(model)).select(
            "line_id", "cluster", "distance_sq")
        rows.write.parquet(f"{out_dir}/assignments")
        result = spark.read.parquet(f"{out_dir}/assignments")
        result.agg(F.lit(k).alias("k"), F.sum("distance_sq").alias("wssse")) \
            .write.parquet(f"{out_dir}/metrics")
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        if _centres(again) != _centres(model):
            raise AssertionError("reloaded k-means centres differ")
    finally:
        points.unpersist()
    return result


def kmeans_centres_cost(spark: SparkSession, source_dir: str, k: int = 2
                        ) -> DataFrame:
    """Each fitted centre with its point count and within-cluster cost."""
    points = inputs.kmeans_input(spark, source_dir).persist()
    try:
        model = fit_kmeans(points, k)
        centres = _centres(model)
        stats = assign(points, centres).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n_points"),
            F.sum("distance_sq").alias("cost")).collect()
    finally:
        points.unpersist()
    by_cluster = {r.cluster: r for r in stats}
    return spark.createDataFrame(
        [(i, c, by_cluster[i].n_points if i in by_cluster else 0,
          float(by_cluster[i].cost) if i in by_cluster else 0.0)
         for i, c in enumerate(centres)],
        "cluster int, center array<double>, n_points bigint, cost double")


def kmeans_cost_by_k(spark: SparkSession, source_dir: str,
                     ks: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 8)) -> DataFrame:
    """Within-cluster cost of k-means for each k, to choose k by the elbow
    of the curve.  The points are cached once; each k is one fit plus one
    distributed cost aggregation."""
    points = inputs.kmeans_input(spark, source_dir).persist()
    rows = []
    try:
        n = points.count()
        for k in ks:
            if k >= n:  # every point is a centre of its own
                rows.append((k, 0.0, n))
                continue
            if k == 1:
                # One cluster: its centre is the mean of the points.
                width = len(points.select("x").first().x)
                centres = [list(points.agg(*[F.avg(F.col("x")[i])
                                             for i in range(width)]).first())]
            else:
                centres = _centres(fit_kmeans(points, k))
            cost = assign(points, centres).agg(
                F.sum("distance_sq")).first()[0]
            rows.append((k, float(cost or 0.0), n))
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, n_points bigint")


# ------------------------------------------------------- Gaussian mixture

def fit_gmm(points: DataFrame, k: int = 2, max_iter: int = 100,
            tol: float = 0.01, seed: int = 42):
    """Full-covariance Gaussian mixture by expectation-maximisation."""
    return GaussianMixture(k=k, maxIter=max_iter, tol=tol, seed=seed,
                           featuresCol="features").fit(points)


def components(model) -> list[tuple]:
    """(component, weight, mean, covariance rows) of a fitted mixture."""
    rows = model.gaussiansDF.collect()
    out = []
    for i, (w, g) in enumerate(zip(model.weights, rows)):
        cov = g["cov"].toArray()
        out.append((i, float(w), [float(v) for v in g["mean"].toArray()],
                    [[float(v) for v in r] for r in cov]))
    return out


def gaussian_mixture_job(spark: SparkSession, source_dir: str,
                         out_dir: str | None = None, k: int = 2) -> DataFrame:
    """Two-component mixture on the 2-D points: hard and soft assignment of
    every point, the assignment report, the printed components, and a saved
    and reloaded model."""
    out_dir = out_dir or new_run_dir(spark, "gaussian_mixture")
    points = inputs.gmm_input(spark, source_dir).persist()
    try:
        model = fit_gmm(points, k)
        scored = model.setPredictionCol("prediction") \
            .setProbabilityCol("probability").transform(points)
        rows = scored.select(
            "line_id", F.col("x").alias("features"),
            F.col("prediction").cast("int").alias("prediction"),
            vector_to_array("probability")[0].alias("prob_0"))
        rows.write.parquet(f"{out_dir}/assignments")
        result = spark.read.parquet(f"{out_dir}/assignments")
        hard = result.select(F.lit(0).alias("_part"), "line_id", F.concat(
            vector_text(F.col("features")), F.lit("--predict:"),
            F.col("prediction").cast("string")).alias("line"))
        soft = result.select(F.lit(1).alias("_part"), "line_id", F.concat(
            vector_text(F.col("features")), F.lit("--predictSoft:"),
            number_text(F.col("prob_0"))).alias("line"))
        write_lines(hard.unionByName(soft), f"{out_dir}/report",
                    ["_part", "line_id"])
        comps = components(model)
        text = [f"k = {k}"] + [
            f"weight={w}\nmu={mean}\nsigma=\n" + "\n".join(
                " ".join(str(v) for v in r) for r in cov)
            for _, w, mean, cov in comps]
        spark.createDataFrame([("\n".join(text),)], "value string") \
            .coalesce(1).write.text(f"{out_dir}/components")
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        if components(again) != comps:
            raise AssertionError("reloaded mixture differs")
    finally:
        points.unpersist()
    return result


def gmm_components(spark: SparkSession, source_dir: str, k: int = 2
                   ) -> DataFrame:
    """Weight, mean and covariance of each fitted mixture component."""
    model = fit_gmm(inputs.gmm_input(spark, source_dir), k)
    return spark.createDataFrame(
        components(model),
        "component int, weight double, mean array<double>, "
        "cov array<array<double>>")


# ------------------------------------------------ power iteration clusters

def similarity_graph(edges: DataFrame) -> DataFrame:
    """Undirected weighted graph: self pairs dropped; an unordered pair seen
    on several lines keeps the weight of its smallest line_id."""
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(F.least("src", "dst").alias("src"),
                     F.greatest("src", "dst").alias("dst"))
            .agg(F.min_by("weight", "line_id").alias("weight")))


def power_iteration_assignments(graph: DataFrame, k: int = 3, max_iter: int = 20,
                                seed: int = 42) -> DataFrame:
    """Vertex clusters (id, cluster) of a weighted graph by power iteration
    from a random start.

    A step replaces each vertex's value by the weighted mean of its neighbours'
    values, and k-means groups the last values.  The values are written after
    every step, so no step repeats the ones before.
    """
    spark = graph.sparkSession
    folder = new_run_dir(spark, "power_iteration_values")
    edges = graph.select("src", "dst", "weight").unionByName(graph.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = edges.join(totals, "src").select("src", "dst", F.when(
        F.col("total") > 0, F.col("weight") / F.col("total")).otherwise(0.0).alias("share")) \
        .repartition("dst").persist()
    values = shares.select(F.col("src").alias("dst")).distinct().withColumn(
        "value", F.xxhash64(F.lit(seed), "dst") / F.lit(2.0 ** 63))
    try:
        for step in range(max_iter):
            values.join(shares, "dst").groupBy("src").agg(
                F.sum(F.col("share") * F.col("value")).alias("value")) \
                .withColumnRenamed("src", "dst").write.parquet(f"{folder}/{step}")
            values = spark.read.schema("dst bigint, value double").parquet(f"{folder}/{step}")
    finally:
        shares.unpersist()
    # The values draw together, so k-means gets them by their own spread.
    mean, spread = values.agg(F.avg("value"), F.stddev_pop("value")).first()
    points = values.select(F.col("dst").alias("id"), array_to_vector(F.array(
        (F.col("value") - F.lit(mean)) / F.lit(spread or 1.0))).alias("features"))
    return fit_kmeans(points, k, seed=seed).setPredictionCol("cluster").transform(points) \
        .select("id", "cluster")


def power_iteration_clustering_job(spark: SparkSession, source_dir: str,
                                   out_dir: str | None = None, k: int = 3,
                                   max_iter: int = 20) -> DataFrame:
    """Cluster the similarity graph's vertices; write 'id -> cluster' lines
    and store the assignments with k, then reload them."""
    out_dir = out_dir or new_run_dir(spark, "power_iteration")
    graph = similarity_graph(loaders.load_similarity_edges(spark, source_dir))
    assigned = power_iteration_assignments(graph, k, max_iter)
    assigned.write.parquet(f"{out_dir}/assignments")
    assigned = spark.read.parquet(f"{out_dir}/assignments")
    model_io.save_model(spark, StoredAssignments(assigned, k), f"{out_dir}/model")
    again = model_io.load_model(spark, f"{out_dir}/model")
    if again.k != k or again.assignments.exceptAll(assigned).limit(1).count() \
            or assigned.exceptAll(again.assignments).limit(1).count():
        raise AssertionError("reloaded assignments differ")
    result = again.assignments
    write_lines(result.select("id", F.concat(
        F.col("id").cast("string"), F.lit(" -> "),
        F.col("cluster").cast("string")).alias("line")),
        f"{out_dir}/report", ["id"])
    return result


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "gaussian_mixture_job",
    "gmm_components",
    "kmeans_centres_cost",
    "kmeans_cost_by_k",
    "kmeans_job",
    "power_iteration_clustering_job",
)
