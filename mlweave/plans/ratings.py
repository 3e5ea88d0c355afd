"""Rating-log jobs: snapshots, summaries, quality, catalog and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlweave import tables
from mlweave.operators import catalog, current, lines, rating_stats, split
from mlweave.session import new_run_dir


def _ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.load(spark, source_dir, "ratings")


def _movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.load(spark, source_dir, "movies")


def ratings_current_snapshot(spark: SparkSession, source_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Write the current rating snapshot (one row per pair, with the count
    of its non-null rows) as a table and return it."""
    out_path = out_path or new_run_dir(spark, "current_snapshot")
    current.current_snapshot(_ratings(spark, source_dir)).write.parquet(out_path)
    return spark.read.parquet(out_path)


def ratings_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct users and distinct movies of the rating log."""
    return rating_stats.distinct_counts(_ratings(spark, source_dir))


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per movie, a one-pass sketch estimate of its distinct raters."""
    return rating_stats.approx_distinct_raters(_ratings(spark, source_dir))


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each rating value in the log and among current pairs."""
    return rating_stats.rating_histogram(_ratings(spark, source_dir))


def movie_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-rating summary per movie with its catalog title."""
    return rating_stats.movie_rating_stats(_ratings(spark, source_dir),
                                           _movies(spark, source_dir))


def user_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-rating summary per user."""
    return rating_stats.user_rating_stats(_ratings(spark, source_dir))


def ratings_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of nulls, repeats, re-ratings, late rows, unknown movies, null
    clients and odd rating values."""
    return rating_stats.quality_report(_ratings(spark, source_dir),
                                       _movies(spark, source_dir))


def orphan_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rated movies missing from the catalog, with their activity."""
    return rating_stats.orphan_ratings(_ratings(spark, source_dir),
                                       _movies(spark, source_dir))


def movie_catalog_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog with clean titles, title years and distinct genres."""
    return catalog.clean_catalog(_movies(spark, source_dir))


def genre_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog size and current ratings per genre."""
    return catalog.genre_rating_stats(_ratings(spark, source_dir),
                                      _movies(spark, source_dir))


def top_movies_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most-rated catalog movies of each genre."""
    return catalog.top_movies_per_genre(_ratings(spark, source_dir),
                                        _movies(spark, source_dir))


def ratings_train_test_split(spark: SparkSession, source_dir: str,
                             out_dir: str | None = None,
                             fraction: float = 0.4, seed: int = 11) -> DataFrame:
    """Mark each current pair for training or test by a hash of the pair and
    the seed, write both parts as tables, and return all pairs."""
    out_dir = out_dir or new_run_dir(spark, "ratings_split")
    df = split.ratings_split(_ratings(spark, source_dir), fraction, seed)
    return split.write_split(df, out_dir)


def user_activity_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users in ten equal groups by current-rating count, with each group's
    share of the ratings."""
    return rating_stats.user_activity_deciles(_ratings(spark, source_dir))


def client_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-snapshot ratings per client, with mean and share."""
    return rating_stats.client_rating_stats(_ratings(spark, source_dir))


def monthly_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current ratings per UTC month: count, mean and distinct users."""
    return rating_stats.monthly_rating_trend(_ratings(spark, source_dir))


def line_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All text lines, and those containing 'a' and 'b'."""
    return lines.count_matching_lines(
        tables.load(spark, source_dir, "text_lines"),
        {"n_with_a": "a", "n_with_b": "b"})


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "approx_distinct_raters",
    "client_rating_stats",
    "monthly_rating_trend",
    "genre_rating_stats",
    "line_count_job",
    "movie_catalog_clean",
    "movie_rating_stats",
    "orphan_ratings",
    "rating_histogram",
    "ratings_current_snapshot",
    "ratings_distinct_counts",
    "ratings_quality_report",
    "ratings_train_test_split",
    "top_movies_per_genre",
    "user_activity_deciles",
    "user_rating_stats",
)
