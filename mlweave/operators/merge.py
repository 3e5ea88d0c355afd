"""Merging feed ratings into the current rating snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "source"]


def log_candidates(ratings: DataFrame) -> DataFrame:
    """Rated log rows as merge candidates (source 'log').  Superseded ones
    lose in the merge itself, so the log is shuffled once."""
    return ratings.where("rating is not null").select("user_id", "movie_id", "rating", "rated_at",
                      F.lit("log").alias("source"),
                      F.lit(None).cast("bigint").alias("line_id"),
                      "loaded_at")


def feed_candidates(valid_feed: DataFrame) -> DataFrame:
    """Typed valid feed rows as merge candidates (source 'feed')."""
    return valid_feed.select("user_id", "movie_id", "rating", "rated_at",
                             F.lit("feed").alias("source"), "line_id",
                             F.lit(None).cast("timestamp").alias("loaded_at"))


CANDIDATE_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "source",
                     "line_id", "loaded_at"]


def newest_candidates(candidates: DataFrame) -> DataFrame:
    """Keep, per pair, the candidate with the latest rated_at; ties prefer a
    feed line (larger line_id first), then later loaded_at, then higher
    rating.  Keeps all candidate columns, so the result can be merged again.
    One shuffle on the pair and a row-number window pick the winner.
    """
    w = Window.partitionBy("user_id", "movie_id").orderBy(
        F.desc("rated_at"), F.desc(F.col("source") == "feed"),
        F.desc_nulls_last("line_id"), F.desc_nulls_last("loaded_at"),
        F.desc("rating"))
    return (candidates.select(*CANDIDATE_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def upsert_state(ratings: DataFrame, valid_feed: DataFrame) -> DataFrame:
    """Merged snapshot with the candidate columns kept (for later merges)."""
    return newest_candidates(log_candidates(ratings)
                             .unionByName(feed_candidates(valid_feed)))


def upsert(ratings: DataFrame, valid_feed: DataFrame) -> DataFrame:
    """The snapshot after merging the valid feed rows into the log:
    user_id, movie_id, rating, rated_at, source."""
    return upsert_state(ratings, valid_feed).select(*MERGED_COLUMNS)
