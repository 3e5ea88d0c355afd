"""Jobs that hand recommendations on: a published table of unseen movies for
every account, movies that are liked together, and the tuning of the
factorisation behind them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.operators.co_likes import liked_together, likes
from mlweave.operators.current import current_ratings
from mlweave.operators.metrics import mean_squared_error
from mlweave.operators.split import mark_test
from mlweave.operators.unseen import top_unseen
from mlweave.plans import als
from mlweave.session import new_run_dir
from mlweave.sinks.tables import read_latest, write_version


def movies_liked_together(spark: SparkSession, source_dir: str,
                          least: int = 10) -> DataFrame:
    """Pairs of movies that at least ``least`` users both like, with confidence
    and lift, to explain a recommendation by what its user liked before."""
    liked = likes(current_ratings(tables.load(spark, source_dir, "ratings")))
    path = new_run_dir(spark, "likes")
    liked.write.parquet(path)  # read several times below
    return liked_together(spark.read.parquet(path), least)


# ------------------------------------------------------------- publishing

def most_rated(current: DataFrame, movies: DataFrame, k: int) -> list[int]:
    """The ``k`` catalog movies with the most current ratings, ties to smaller
    ids."""
    counts = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.join(movies, "movie_id", "left_semi") \
        .orderBy(F.desc("n"), F.asc("movie_id")).limit(k)
    return [r.movie_id for r in top.collect()]


def recommendations(accounts: DataFrame, current: DataFrame, movies: DataFrame,
                    model: ALSModel, codes: als.IdCodes, k: int = 10) -> DataFrame:
    """Up to ``k`` catalog movies for every account (column ``user_id``) that it
    does not currently rate: user_id, rank, movie_id, title, score, source.

    Accounts with ratings get the movies with the highest predicted rating
    (source 'model'); the others get the most-rated ones (source 'popular')
    without a score.
    """
    rated = codes.encode(current.select("user_id", "movie_id"))
    catalog = codes.encode(movies.select(F.lit(None).cast("bigint").alias("user_id"), "movie_id"))
    personal = codes.decode_ranks(top_unseen(
        model, rated.select("user", "item"), k, catalog.select("item")).select(
        F.col("user").cast("bigint").alias("user_id"),
        F.col("item").cast("bigint").alias("movie_id"), "score", "rank"))
    personal = personal.join(accounts.select("user_id"), "user_id", "left_semi")
    newcomers = accounts.select("user_id").join(current, "user_id", "left_anti")
    popular = F.array(*[F.lit(m) for m in most_rated(current, movies, k)]).cast("array<bigint>")
    general = newcomers.select("user_id", F.posexplode(popular).alias("rank", "movie_id")) \
        .select("user_id", "movie_id", F.lit(None).cast("double").alias("score"),
                (F.col("rank") + 1).alias("rank"))
    both = personal.withColumn("source", F.lit("model")).unionByName(
        general.withColumn("source", F.lit("popular")))
    return both.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "score",
        "source")


def recommendation_publish_job(spark: SparkSession, source_dir: str,
                               table_dir: str | None = None, k: int = 10,
                               params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Publish ``k`` unseen movies with titles for every account, those without
    ratings included.

    The rows are written as a new version of the table at ``table_dir``;
    readers switch to it once it is complete (``sinks.tables.read_latest``).
    """
    table_dir = table_dir or new_run_dir(spark, "recommendations")
    ratings = tables.load(spark, source_dir, "ratings")
    current = current_ratings(ratings).select("user_id", "movie_id", "rating").persist()
    try:
        codes = als.IdCodes.for_pairs(current, ratings)
        model = als.fit(codes.encode(current).select("user", "item", "rating"), params)
        write_version(recommendations(
            tables.load(spark, source_dir, "users"), current,
            tables.load(spark, source_dir, "movies"), model, codes, k), table_dir)
    finally:
        current.unpersist()
    return read_latest(spark, table_dir)


# ----------------------------------------------------------------- tuning

def judged(model: ALSModel, train: DataFrame, test: DataFrame, k: int = 10,
           relevant_from: float = 4.0) -> tuple[int, float | None, float | None]:
    """Scored test pairs, their mean squared error and the precision at ``k``.

    Both tables hold user, item and rating.  Only test pairs whose user and item
    occur in training are scored.  Precision is the mean share of hits among a
    user's ``k`` best items outside the training pairs, over users with a scored
    pair of ``relevant_from`` or more.
    """
    scored = als.predict(model, test).select("user", "item", "rating", "prediction").persist()
    try:
        n, mse = scored.agg(F.count(F.lit(1)), mean_squared_error("rating")).first()
        relevant = scored.where(F.col("rating") >= relevant_from)
        hits = top_unseen(model, train.select("user", "item"), k, among=relevant).select(
            "user", "item", F.lit(1).alias("hit"))
        precision = relevant.join(hits, ["user", "item"], "left").groupBy("user").agg(
            F.count("hit").alias("hits")).agg(F.avg(F.col("hits") / k)).first()[0]
    finally:
        scored.unpersist()
    return n, mse, precision


def als_rank_sweep(spark: SparkSession, source_dir: str,
                   ranks: tuple[int, ...] = (5, 10, 20),
                   regularisations: tuple[float, ...] = (0.01, 0.1), fraction: float = 0.4,
                   seed: int = 11, params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Held-out error and precision at 10 for every pair of rank and
    regularisation, all on one split of the current ratings."""
    ratings = tables.load(spark, source_dir, "ratings")
    current = current_ratings(ratings).select("user_id", "movie_id", "rating")
    marked = mark_test(current, ["user_id", "movie_id"], fraction, seed)
    pairs = als.IdCodes.for_pairs(current, ratings).encode(marked).select(
        "user", "item", "rating", "in_test").persist()
    try:
        train, test = pairs.where(~F.col("in_test")), pairs.where("in_test")
        rows = []
        for rank in ranks:
            for regularisation in regularisations:
                model = als.fit(train, replace(params, rank=rank, reg_param=regularisation))
                rows.append((rank, regularisation, *judged(model, train, test)))
    finally:
        pairs.unpersist()
    return spark.createDataFrame(rows, "factor_rank int, regularisation double, "
                                       "n_scored bigint, mse double, precision_at_10 double")


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "als_rank_sweep",
    "movies_liked_together",
    "recommendation_publish_job",
)
