"""Streaming jobs over the rating feed.

The feed source is any folder (or glob) of Parquet files with the feed's
columns ``line_id, file_name, value``; new files are picked up as they
land, oldest first.  ``max_files_per_trigger`` bounds a micro-batch.
The ``*(spark, source_dir)`` jobs run the stream over what is there now
(``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mlweave import tables
from mlweave.operators import merge
from mlweave.plans.feed import ingest
from mlweave.session import new_run_dir
from mlweave.sinks.tables import (complete_versions,
                                  keep_run_root, latest_version_path,
                                  read_if_exists, read_latest, run_root,
                                  run_roots, write_version)
from mlweave.sources import feed as feed_source

FEED_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("file_name", StringType()),
    StructField("value", StringType()),
])


def feed_table_glob(source_dir: str) -> str:
    """A glob that matches exactly the feed table of ``source_dir`` (the
    file stream source needs a folder or a glob, not a file)."""
    return f"{source_dir.rstrip('/')}/rating_feed.parque[t]"


def read_feed_stream(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream_writer, checkpoint: str, once: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# ----------------------------------------------------------------- ingest

def start_ingest(spark: SparkSession, feed_path: str, table_path: str,
                 quarantine_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, once: bool = True):
    """Stream feed lines into the typed rating table and the quarantine.

    Each micro-batch appends only line ids not yet in the tables, so a
    replayed batch adds nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, table_path, quarantine_path)

    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, once)


def stream_rating_feed_ingest(spark: SparkSession, source_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Ingest the feed as a stream; returns the typed rating table."""
    out_dir = out_dir or new_run_dir(spark, "stream_ingest")
    start_ingest(spark, feed_table_glob(source_dir), f"{out_dir}/ratings",
                 f"{out_dir}/quarantine", f"{out_dir}/checkpoint")
    table = read_if_exists(spark, f"{out_dir}/ratings")
    if table is None:
        return spark.createDataFrame([], valid_schema())
    return table.select(*feed_source.TYPED_COLUMNS)


def valid_schema() -> str:
    return ("line_id bigint, file_name string, user_id bigint, "
            "movie_id bigint, rating double, rated_at timestamp")


# ------------------------------------------------------- per-movie counts

def start_movie_counts(spark: SparkSession, feed_path: str, table_path: str,
                       checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       once: bool = True):
    """Running count and rating sum per movie over valid feed lines.

    The per-movie state lives in the checkpoint's state store; every batch
    writes the full (catalog-sized) result as a new version of the table,
    numbered by the batch, so a replay writes an equal version.  A new
    checkpoint counts all files again, in a run folder of its own.
    """
    run, is_new = run_root(spark, table_path, checkpoint)
    if is_new:
        keep_run_root(spark, run, checkpoint)
    valid = feed_source.valid_lines(
        read_feed_stream(spark, feed_path, max_files_per_trigger))
    counts = valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("rating").alias("sum_rating"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(
            "movie_id", "n_lines", "sum_rating",
            (F.col("sum_rating") / F.col("n_lines")).alias("avg_rating")),
            run, batch_id)

    return _run(counts.writeStream.outputMode("complete")
                .foreachBatch(write_batch), checkpoint, once)


def latest_movie_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts after the last batch of the newest run that has any."""
    for run in reversed(run_roots(spark, table_path)):
        if latest_version_path(spark, run):
            return read_latest(spark, run)
    raise FileNotFoundError(f"no complete version under {table_path}")


def stream_movie_rating_counts(spark: SparkSession, source_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Running per-movie rating counts and means over the feed stream."""
    out_dir = out_dir or new_run_dir(spark, "stream_movie_counts")
    start_movie_counts(spark, feed_table_glob(source_dir), f"{out_dir}/counts",
                       f"{out_dir}/checkpoint")
    return latest_movie_counts(spark, f"{out_dir}/counts")


# -------------------------------------------------------- hourly trending

def on_time(valid: DataFrame, late_days: int) -> DataFrame:
    """Valid feed lines whose rating is at most ``late_days`` older than the
    day their file is named for, and not after that day.  Lines of files
    without a day in their name count as late."""
    day = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1).try_cast("timestamp")
    return valid.where((F.col("rated_at") >= day - F.expr(f"interval {late_days} days"))
                       & (F.col("rated_at") < day + F.expr("interval 1 day")))


def start_hourly_trending(spark: SparkSession, feed_path: str,
                          table_path: str, checkpoint: str,
                          late_days: int = 1,
                          max_files_per_trigger: int | None = None,
                          once: bool = True):
    """Ratings per movie in hourly event-time windows.

    A line's own file decides whether it is late, so the result does not
    depend on how files are grouped into batches, and a line dated in the
    future cannot push the watermark ahead.  The watermark only frees state:
    it trails by one day more than lines may be late.  Every batch appends the
    windows that it changed with their counts so far, the newest included;
    counts only grow, so the largest is the current one (see
    :func:`hourly_counts`) and a replayed batch changes nothing.
    """
    valid = on_time(feed_source.valid_lines(
        read_feed_stream(spark, feed_path, max_files_per_trigger)), late_days)
    hourly = (valid.withWatermark("rated_at", f"{late_days + 1} days")
              .groupBy(F.window("rated_at", "1 hour").alias("w"), "movie_id")
              .agg(F.count(F.lit(1)).alias("n_ratings")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), "movie_id",
                     "n_ratings").write.mode("append").parquet(table_path)

    return _run(hourly.writeStream.outputMode("update")
                .foreachBatch(write_batch), checkpoint, once)


def hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current count of every window and movie."""
    table = read_if_exists(spark, table_path)
    if table is None:
        table = spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, "
                "movie_id bigint, n_ratings bigint")
    return table.groupBy("window_start", "window_end", "movie_id").agg(
        F.max("n_ratings").alias("n_ratings"))


def stream_hourly_trending(spark: SparkSession, source_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Hourly per-movie feed rating counts; late lines dropped."""
    out_dir = out_dir or new_run_dir(spark, "stream_hourly")
    start_hourly_trending(spark, feed_table_glob(source_dir),
                          f"{out_dir}/hourly", f"{out_dir}/checkpoint")
    return hourly_counts(spark, f"{out_dir}/hourly")


# ------------------------------------------------------ snapshot upsert
#
# The merged snapshot is kept as a base table plus the valid feed rows of
# each later batch.  The merge (newest rating per pair, ties by line id) is
# a maximum, so it is idempotent and order-free: applying a batch twice, or
# in any grouping, gives the same snapshot.  Each batch therefore writes
# only its own rows, O(batch) instead of O(snapshot); readers merge the base
# with the batches after it, and every ``compact_every`` batches a new base
# is written from the previous one and the batches since.

def _batch_folders(spark: SparkSession, root: str, after: int
                   ) -> list[tuple[int, str]]:
    """One complete folder per batch id above ``after`` (replays of a batch
    write equal copies; any one serves)."""
    chosen: dict[int, str] = {}
    for version, path in complete_versions(spark, f"{root}/batches"):
        if version > after:
            chosen.setdefault(version, path)
    return sorted(chosen.items())


def _base(spark: SparkSession, root: str, before: int | None = None
          ) -> tuple[int, DataFrame]:
    """(number of batches folded in, base table): version ``n`` of the base
    holds the starting snapshot merged with batches ``0 .. n - 1``."""
    versions = [(v, p) for v, p in complete_versions(spark, f"{root}/base")
                if before is None or v <= before]
    if not versions:
        raise FileNotFoundError(f"no snapshot base under {root}")
    v, path = versions[-1]
    return v, spark.read.parquet(path)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The merged snapshot after every batch written so far, with the
    candidate columns kept."""
    started = [r for r in run_roots(spark, root) if latest_version_path(spark, f"{r}/base")]
    if not started:
        raise FileNotFoundError(f"no snapshot under {root}")
    return _run_snapshot(spark, started[-1])


def _run_snapshot(spark: SparkSession, root: str,
                  through: int | None = None) -> DataFrame:
    """One run's snapshot after all of its batches, or ``0 .. through``."""
    folded, base = _base(spark, root,
                         None if through is None else through + 1)
    parts = [p for b, p in _batch_folders(spark, root, folded - 1)
             if through is None or b <= through]
    if not parts:
        return base
    return merge.newest_candidates(base.unionByName(
        merge.feed_candidates(spark.read.parquet(*parts))))


def start_ratings_upsert(spark: SparkSession, ratings: DataFrame,
                         feed_path: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         once: bool = True, compact_every: int = 10):
    """Keep the merged rating snapshot current while the feed streams in.

    The starting snapshot (base version 0) is the current rating log, or what
    an earlier run under another checkpoint has reached.  Batch
    ``b`` writes its valid lines under ``batches`` as version ``b``; after
    every ``compact_every`` batches it also writes base version ``b + 1``
    from the previous base and the batches since.  A replayed batch writes
    equal rows again and leaves the merged snapshot unchanged.  Nothing is
    deleted; old versions can be removed by the table's owner.
    """
    run, is_new = run_root(spark, root, checkpoint)
    if is_new:
        try:
            start = latest_snapshot(spark, root)
        except FileNotFoundError:
            start = merge.upsert_state(ratings, spark.createDataFrame([], valid_schema()))
        write_version(start, f"{run}/base", 0)
        keep_run_root(spark, run, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_version(feed_source.valid_lines(batch), f"{run}/batches",
                      batch_id)
        if (batch_id + 1) % compact_every == 0:
            write_version(_run_snapshot(spark, run, through=batch_id),
                          f"{run}/base", batch_id + 1)

    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, once)


def stream_ratings_upsert(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The merged snapshot after streaming the whole feed into the log."""
    out_dir = out_dir or new_run_dir(spark, "stream_upsert")
    start_ratings_upsert(spark, tables.load(spark, source_dir, "ratings"),
                         feed_table_glob(source_dir), f"{out_dir}/snapshot",
                         f"{out_dir}/checkpoint")
    return latest_snapshot(spark, f"{out_dir}/snapshot").select(
        *merge.MERGED_COLUMNS)


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "stream_hourly_trending",
    "stream_movie_rating_counts",
    "stream_rating_feed_ingest",
    "stream_ratings_upsert",
)
