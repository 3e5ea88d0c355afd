"""Summaries of the rating log and its current ratings.

Per-movie and per-user summaries aggregate first and join second: the hot
movie (a large share of all rows) is reduced by the map-side partial
aggregate before any shuffle, and the catalog join then sees one row per
movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.operators.current import current_ratings, current_snapshot

# Sketch size for distinct-rater estimates: 2^12 registers give a relative
# standard error of about 1.6%, and small sets are counted exactly.
HLL_LG_CONFIG_K = 12


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct movies of the raw log."""
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"))


def approx_distinct_raters(ratings: DataFrame,
                           lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Per movie, an HLL estimate of its distinct users, in one pass.

    Sketches merge on the map side, so a hot movie costs one sketch per
    task rather than one shuffle row per rating.
    """
    return (ratings.groupBy("movie_id")
            .agg(F.hll_sketch_estimate(
                F.hll_sketch_agg("user_id", lg_config_k))
                .alias("approx_users"))
            .select("movie_id", F.greatest(F.col("approx_users"), F.lit(1))
                    .cast("bigint").alias("approx_users")))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count of each rating value (null included) in the log and among
    current pairs."""
    raw = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    cur = (current_ratings(ratings).groupBy("rating")
           .agg(F.count(F.lit(1)).alias("n_current")))
    joined = raw.join(cur, raw["rating"].eqNullSafe(cur["rating"]), "left")
    return joined.select(raw["rating"], "n_rows",
                         F.coalesce(cur["n_current"], F.lit(0))
                         .cast("bigint").alias("n_current"))


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie with a current rating: count, mean, sample deviation, min,
    max and the catalog title (null when not in the catalog)."""
    per_movie = (current_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating")))
    titles = movies.select("movie_id", "title")
    return (per_movie.join(titles, "movie_id", "left")
            .select("movie_id", "title", "n_ratings", "avg_rating",
                    "stddev_rating", "min_rating", "max_rating"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: current ratings, their mean, first and last rating time."""
    return (current_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at")))


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalog, with their activity.

    The anti join runs on the raw rows so that only orphan rows (a small
    share) reach the distinct-user aggregation; Spark broadcasts the catalog
    ids when their measured size allows and splits skewed partitions
    otherwise.
    """
    orphans = ratings.join(movies.select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


def quality_report(ratings: DataFrame, movies: DataFrame,
                   late_after_hours: int = 24) -> DataFrame:
    """Counts of each kind of dirt in the log, one row per check.

    One chain of aggregations answers every check:

    1. the rows are dealt out by (user, movie) and identical ones grouped;
    2. the distinct rows are grouped by (user, movie), summing each check
       with the multiplicities and keeping the pair's set of distinct
       ratings (at most a handful of values);
    3. the per-pair rows are joined to the catalog ids (one row per pair,
       not per rating; the join is broadcast when the catalog is small and
       skew-split otherwise) and summed once more into the report.
    """
    m = F.col("_m")
    late = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")
            > F.lit(late_after_hours * 3600 * 1_000_000))
    r = F.col("rating")
    odd = r.isNotNull() & ((r < 0.5) | (r > 5.0) | ((r * 2) != F.floor(r * 2)))
    # Both groupings find the rows of a pair together after one shuffle.
    distinct_rows = ratings.repartition("user_id", "movie_id").groupBy(*ratings.columns).agg(
        F.count(F.lit(1)).alias("_m"))
    per_pair = distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum(m).alias("rows"),
        F.sum(F.when(r.isNull(), m).otherwise(0)).alias("null_rating"),
        F.sum(m - 1).alias("repeated_rows"),
        F.sum(F.when(late, m).otherwise(0)).alias("late_rows"),
        F.sum(F.when(F.col("client").isNull(), m).otherwise(0))
        .alias("null_client"),
        F.sum(F.when(odd, m).otherwise(0)).alias("odd_rating"),
        F.size(F.collect_set("rating")).alias("_ratings"))
    sums = ["rows", "null_rating", "repeated_rows", "late_rows", "null_client",
            "odd_rating"]
    known = movies.select("movie_id", F.lit(True).alias("_known")).distinct()
    totals = per_pair.join(known, "movie_id", "left").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count_if(F.col("_ratings") > 1).alias("rerated_pairs"),
        F.sum(F.when(F.col("_known").isNull(), F.col("rows")).otherwise(0))
        .alias("unknown_movie"))

    def stack(df: DataFrame, names: list[str]) -> DataFrame:
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_name"),
                     F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                     .alias("n_rows")) for c in names]))
        return df.select(rows.alias("_c")).select("_c.*")

    return stack(totals, ["rows", "null_rating", "repeated_rows",
                          "rerated_pairs", "late_rows", "unknown_movie",
                          "null_client", "odd_rating"])


def user_activity_deciles(ratings: DataFrame, buckets: int = 10
                          ) -> DataFrame:
    """Users in ``buckets`` equal-sized groups by current-rating count (most
    active first, ties by smaller user id), with each group's share of all
    current ratings: how long the tail of user activity is.

    Users are ranked with a range-partitioned sort (no single-task window);
    the group of rank r among N users is floor((r - 1) * buckets / N) + 1.
    N and the rating total are two scalars read back before bucketing.
    """
    from mlweave.functions.ids import global_rank
    per_user = current_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")).persist()
    try:
        n_users, n_ratings = per_user.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not n_users:
            return per_user.sparkSession.createDataFrame(
                [], "decile int, n_users bigint, n_ratings bigint, "
                    "min_user_ratings bigint, max_user_ratings bigint, "
                    "share double")
        ranked = global_rank(per_user, [F.desc("n"), F.asc("user_id")])
        decile = (F.floor((F.col("rank") - 1) * buckets / F.lit(n_users)) + 1) \
            .cast("int")
        return ranked.groupBy(decile.alias("decile")).agg(
            F.count(F.lit(1)).alias("n_users"),
            F.sum("n").alias("n_ratings"),
            F.min("n").alias("min_user_ratings"),
            F.max("n").alias("max_user_ratings"),
            (F.sum("n") / F.lit(float(n_ratings))).alias("share"))
    finally:
        per_user.unpersist()


def client_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per client of the current snapshot (the client of each pair's winning
    row; null is its own group): ratings, their mean, and their share of
    all current pairs."""
    per_client = current_snapshot(ratings).groupBy("client").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    total = per_client.agg(F.sum("n_ratings")).first()[0] or 0
    return per_client.select(
        "client", "n_ratings", "avg_rating",
        (F.col("n_ratings") / F.lit(float(total) if total else None))
        .alias("share"))


def utc_month(ts) -> "F.Column":
    """'yyyy-MM' of a timestamp in UTC, whatever the session time zone."""
    spark_tz = F.current_timezone()
    wall = F.convert_timezone(spark_tz, F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM")


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Current ratings per UTC calendar month of rated_at: count, mean and
    distinct users."""
    cur = current_ratings(ratings)
    return cur.groupBy(utc_month(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("n_users"))
