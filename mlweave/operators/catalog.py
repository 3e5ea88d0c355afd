"""The title catalog: cleaning, genres, and per-genre rating summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlweave.operators.current import current_ratings

# White space at either end of a title (Java's \s class).
_EDGE_SPACE = r"\A\s+|\s+\z"
# One trailing " (NNNN)" with four ASCII digits.
_TRAILING_YEAR = r" \(([0-9]{4})\)\z"


def _strip(col):
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_catalog(movies: DataFrame) -> DataFrame:
    """Trimmed title without its trailing year, that year, and the genre list
    without repeats (first occurrence order kept, case-sensitive)."""
    trimmed = _strip(F.col("title"))
    year_text = F.regexp_extract(trimmed, _TRAILING_YEAR, 1)
    genre_list = F.array_distinct(F.coalesce(
        F.col("genres"), F.array().cast("array<string>")))
    return movies.select(
        "movie_id",
        _strip(F.regexp_replace(trimmed, _TRAILING_YEAR, "")).alias("title_clean"),
        F.when(year_text != "", year_text.cast("int")).alias("title_year"),
        genre_list.alias("genre_list"),
        F.size(genre_list).alias("n_genres"),
        "year")


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for each distinct genre of each catalog movie."""
    return (movies.select("movie_id", F.explode(F.array_distinct("genres"))
                          .alias("genre")))


def _movie_current_stats(ratings: DataFrame) -> DataFrame:
    return current_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum("rating").alias("sum_rating"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalog genre: movies, rated movies, current ratings and mean.

    Ratings are first reduced to one row per movie, so the genre join works
    on catalog-sized inputs whatever the rating volume or skew.
    """
    stats = _movie_current_stats(ratings)
    joined = movie_genres(movies).join(stats, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count("n_ratings").alias("n_rated_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"))


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame,
                         k: int = 10) -> DataFrame:
    """The ``k`` most-rated catalog movies of each genre (ties: smaller id).

    The rank filter lets Spark keep only the top ``k`` per genre on each
    task before the genre shuffle.
    """
    stats = _movie_current_stats(ratings)
    per_genre = (movie_genres(movies).join(stats, "movie_id")
                 .join(movies.select("movie_id", "title"), "movie_id"))
    w = Window.partitionBy("genre").orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    return (per_genre.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("genre", F.col("rank").cast("int").alias("rank"),
                    "movie_id", "title", "n_ratings",
                    (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating")))
