"""Per-file summary of the daily rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.sources.feed import classify

# The arrival day in a feed file name such as ratings-2024-01-31.dat.
_FILE_DAY = r"ratings-([0-9]{4}-[0-9]{2}-[0-9]{2})\.dat"


def file_day_start(file_name):
    """Epoch seconds of 00:00 UTC of the day in a feed file name, or null
    when the name carries no valid day."""
    text = F.regexp_extract(file_name, _FILE_DAY, 1)
    valid = F.try_to_timestamp(F.when(text != "", text), F.lit("yyyy-MM-dd"))
    return F.when(valid.isNotNull(),
                  F.unix_date(F.to_date(text)).cast("bigint") * F.lit(86400))


def file_summary(feed: DataFrame) -> DataFrame:
    """Lines, valid, invalid, repeated and early lines per file, with the
    range of valid rating times.

    A line is repeated when an earlier line of the same file has the same
    value; grouping by (file, value) counts them without ordering lines.
    Early means timed before 00:00 UTC of the file's day, compared in epoch
    seconds so the session time zone does not matter.
    """
    c = classify(feed)
    day_start = file_day_start(F.col("file_name"))
    valid = F.col("reason").isNull()
    early = F.coalesce(valid & (F.col("epoch") < day_start), F.lit(False))
    per_value = (c.withColumn("_early", early)
                 .groupBy("file_name", "value").agg(
                     F.count(F.lit(1)).alias("_n"),
                     F.sum(valid.cast("int")).alias("_valid"),
                     F.sum(F.col("_early").cast("int")).alias("_early"),
                     F.min("rated_at").alias("_min"),
                     F.max("rated_at").alias("_max")))
    return per_value.groupBy("file_name").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.sum("_valid").cast("bigint").alias("n_valid"),
        (F.sum("_n") - F.sum("_valid")).cast("bigint").alias("n_invalid"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("n_repeated"),
        F.sum("_early").cast("bigint").alias("n_early"),
        F.min("_min").alias("min_rated_at"),
        F.max("_max").alias("max_rated_at"))


def user_early_lines(feed: DataFrame) -> DataFrame:
    """Per user with valid feed lines: lines, lines timed before their
    file's day, that share, and the earliest such rating time.

    Users whose lines are mostly early point at clients replaying old
    ratings.  One aggregation keyed by user, with map-side partial sums.
    """
    c = classify(feed).where(F.col("reason").isNull())
    early = F.coalesce(F.col("epoch") < file_day_start(F.col("file_name")),
                       F.lit(False))
    return c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(early).alias("n_early"),
        F.min(F.when(early, F.col("rated_at"))).alias("first_early_rated_at"),
    ).select("user_id", "n_lines", "n_early",
             (F.col("n_early") / F.col("n_lines")).alias("early_share"),
             "first_early_rated_at")
