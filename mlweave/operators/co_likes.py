"""Which movies the same users like: exact counts of pairs.

A user who likes n movies adds n * n pairs, so one import account could fill a
task on its own.  Movies with too few likes go first, since no pair of theirs can
reach the least count.  Baskets of more than ``block`` movies are then cut into
pieces, and every piece meets every other piece of its basket in a cell of its
own; small baskets are one cell.

Few likes can make many pairs, and nearly all of those are rare, so a task that
adds up pairs keeps a count for most that it gets.  Cells and pairs are therefore
dealt out to as many tasks as the number of pairs needs, whatever the size of the
likes.  A user adds a pair only once, so even the most frequent pair has no more
rows than there are users.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASKET_BLOCK = 1000
# Pairs that a task makes or counts, on average.
PAIRS_PER_TASK = 1_000_000


def likes(current: DataFrame, liked_from: float = 4.0) -> DataFrame:
    """(user_id, movie_id) of every current rating of ``liked_from`` or more."""
    return current.where(F.col("rating") >= liked_from).select("user_id", "movie_id")


def basket_cells(liked: DataFrame, block: int = BASKET_BLOCK
                 ) -> tuple[DataFrame, DataFrame]:
    """Both sides of the pair join, keyed by (user_id, piece, other_piece).

    A side's rows with one key are at most about ``block`` movies of one user.
    Every ordered pair of one basket's movies meets under exactly one key.
    """
    large = (liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > block)
             .select("user_id", F.ceil(F.col("n") / block).alias("pieces")))
    pieces = F.coalesce(F.col("pieces"), F.lit(1).cast("long"))
    cut = (liked.join(large, "user_id", "left")
           .select("user_id", "movie_id", pieces.alias("pieces"))
           .withColumn("own", F.pmod(F.xxhash64("movie_id"), F.col("pieces"))))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    left = cut.select("user_id", "movie_id", F.col("own").alias("piece"),
                      every.alias("other_piece"))
    right = cut.select("user_id", F.col("movie_id").alias("other_movie_id"),
                       every.alias("piece"), F.col("own").alias("other_piece"))
    return left, right


def count_baskets(liked: DataFrame, per_movie: DataFrame) -> tuple[int, int]:
    """Users who like anything, and the pairs of all baskets when only the
    movies in ``per_movie`` count."""
    n = F.col("n").cast("double")
    users, pairs = liked.join(per_movie, "movie_id", "left").groupBy("user_id") \
        .agg(F.count("n_likes").alias("n")) \
        .agg(F.count("user_id"), F.sum(n * (n - 1) / 2)).first()
    return users, int(pairs or 0)


def liked_together(liked: DataFrame, least: int = 10,
                   block: int = BASKET_BLOCK) -> DataFrame:
    """Every ordered pair of different movies that at least ``least`` users both
    like: movie_id, other_movie_id, n_both, confidence, lift.

    ``liked`` holds distinct (user_id, movie_id) pairs.  Confidence is the share
    of the movie's likers who like the other one; lift compares it with the share
    among all users who like anything, and is the same in both directions.
    """
    per_movie = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_likes")) \
        .where(F.col("n_likes") >= least)
    users, n_pairs = count_baskets(liked, per_movie)
    tasks = max(1, math.ceil(n_pairs / PAIRS_PER_TASK))
    cell = ["user_id", "piece", "other_piece"]
    left, right = (side.repartition(tasks, *cell) for side in basket_cells(
        liked.join(per_movie, "movie_id", "left_semi"), block))
    pairs = (left.join(right, cell)
             .where(F.col("movie_id") < F.col("other_movie_id"))
             .select("movie_id", "other_movie_id")
             .repartition(tasks, "movie_id", "other_movie_id")
             .groupBy("movie_id", "other_movie_id")
             .agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= least))
    both_ways = pairs.select(F.explode(F.array(
        F.struct("movie_id", "other_movie_id", "n_both"),
        F.struct(F.col("other_movie_id").alias("movie_id"),
                 F.col("movie_id").alias("other_movie_id"), "n_both"))).alias("p")).select("p.*")
    other = per_movie.select(F.col("movie_id").alias("other_movie_id"),
                             F.col("n_likes").alias("n_other"))
    return both_ways.join(per_movie, "movie_id").join(other, "other_movie_id").select(
        "movie_id", "other_movie_id", "n_both",
        (F.col("n_both") / F.col("n_likes")).alias("confidence"),
        (F.col("n_both") * F.lit(float(users))
         / (F.col("n_likes").cast("double") * F.col("n_other"))).alias("lift"))
