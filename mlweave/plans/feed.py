"""Rating feed jobs: validation, quarantine, ingest, merge and file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlweave import tables
from mlweave.operators import feed_summary, merge
from mlweave.session import new_run_dir
from mlweave.sinks.tables import append_once, read_latest, write_version
from mlweave.sources import feed as feed_source


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.load(spark, source_dir, "rating_feed")


def ingest(feed: DataFrame, table_path: str, quarantine_path: str) -> dict:
    """Append valid feed rows to the rating table and invalid lines to the
    quarantine, each line_id at most once.  Re-running over the same lines
    changes neither table.  Line ids grow with arrival, so the duplicate
    check reads only the part of each table in the new lines' id range."""
    # Both outputs come from one classification of the lines.
    classified = feed_source.classify(feed).persist()
    try:
        valid = (classified.where("reason IS NULL")
                 .select(*feed_source.TYPED_COLUMNS))
        bad = (classified.where("reason IS NOT NULL")
               .select(*feed_source.REJECT_COLUMNS))
        return {
            "appended": append_once(valid, table_path, ["line_id"], "line_id"),
            "quarantined": append_once(bad, quarantine_path, ["line_id"],
                                       "line_id"),
        }
    finally:
        classified.unpersist()


def rating_feed_ingest(spark: SparkSession, source_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Ingest the feed into a typed rating table plus quarantine; returns the
    rating table."""
    out_dir = out_dir or new_run_dir(spark, "feed_ingest")
    ingest(_feed(spark, source_dir), f"{out_dir}/ratings",
           f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/ratings").select(
        *feed_source.TYPED_COLUMNS)


def rating_feed_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invalid feed line with the reason it failed."""
    return feed_source.rejected_lines(_feed(spark, source_dir))


def ratings_upsert(spark: SparkSession, source_dir: str,
                   out_path: str | None = None) -> DataFrame:
    """Merge valid feed ratings into the current snapshot, newest rating per
    pair winning.  The merged snapshot is written as a new version of the
    table at ``out_path``, which replaces the previous version for readers
    (:func:`mlweave.sinks.tables.read_latest`); running again on the same
    input gives an equal version."""
    out_path = out_path or new_run_dir(spark, "ratings_upsert")
    merged = merge.upsert(tables.load(spark, source_dir, "ratings"),
                          feed_source.valid_lines(_feed(spark, source_dir)))
    write_version(merged, out_path)
    return read_latest(spark, out_path)


def rating_feed_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed file: lines, valid, invalid, repeated and early lines."""
    return feed_summary.file_summary(_feed(spark, source_dir))


def feed_user_early_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: valid feed lines and how many are timed before their file's
    day (a sign of a client replaying old ratings)."""
    return feed_summary.user_early_lines(_feed(spark, source_dir))


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "feed_user_early_lines",
    "rating_feed_file_summary",
    "rating_feed_ingest",
    "rating_feed_rejects",
    "ratings_upsert",
)
