"""Scoring rating lines as they arrive, with a factorisation fitted and saved
beforehand."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.plans import als
from mlweave.session import new_run_dir
from mlweave.sinks import models as model_io
from mlweave.sinks.tables import append_once, read_if_exists
from mlweave.sources.feed import valid_lines
from mlweave.streaming.feed_streams import _run, feed_table_glob, read_feed_stream

SCORED_SCHEMA = ("line_id bigint, user_id bigint, movie_id bigint, rating double, "
                 "prediction double")


def save_scorer(spark: SparkSession, model: ALSModel, codes: als.IdCodes, path: str) -> None:
    """Save a fitted model with the id codes it was fitted on, if it has any."""
    model_io.save_model(spark, model, f"{path}/model")
    if codes.users is not None:
        codes.users.write.parquet(f"{path}/users")
        codes.items.write.parquet(f"{path}/items")


def load_scorer(spark: SparkSession, path: str) -> tuple[ALSModel, als.IdCodes]:
    """The model and id codes saved by :func:`save_scorer`."""
    return model_io.load_model(spark, f"{path}/model"), als.IdCodes(
        read_if_exists(spark, f"{path}/users"), read_if_exists(spark, f"{path}/items"))


def scored_lines(feed: DataFrame, model: ALSModel, codes: als.IdCodes) -> DataFrame:
    """One row per valid feed line with its predicted rating, which is null if
    the model does not know the user or the movie."""
    lines = codes.encode(valid_lines(feed).select("line_id", "user_id", "movie_id", "rating"))
    known = als.predict(model, lines.where("user is not null and item is not null"))
    unknown = lines.join(known.select("line_id"), "line_id", "left_anti") \
        .withColumn("prediction", F.lit(None).cast("double"))
    return known.unionByName(unknown).select(
        "line_id", "user_id", "movie_id", "rating", "prediction")


def start_score_feed(spark: SparkSession, model_path: str, feed_path: str, table_path: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     once: bool = True):
    """Append the scored lines of every batch to the table at ``table_path``.

    The model is loaded from its folder when the stream starts and never
    fitted.  A batch that is repeated after a stop adds only the lines that the
    table does not hold yet.
    """
    model, codes = load_scorer(spark, model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(scored_lines(batch, model, codes), table_path, ["line_id"], "line_id")

    stream = read_feed_stream(spark, feed_path, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write_batch), checkpoint, once)


def stream_score_feed(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      params: als.AlsParams = als.AlsParams()) -> DataFrame:
    """Fit and save a factorisation on the rating log, then score the feed as a
    stream with the saved model; returns the table of scored lines."""
    out_dir = out_dir or new_run_dir(spark, "stream_scores")
    pairs, codes = als.coded_training(tables.load(spark, source_dir, "ratings"))
    save_scorer(spark, als.fit(pairs, params), codes, f"{out_dir}/scorer")
    start_score_feed(spark, f"{out_dir}/scorer", feed_table_glob(source_dir),
                     f"{out_dir}/scored", f"{out_dir}/checkpoint")
    table = read_if_exists(spark, f"{out_dir}/scored")
    return spark.createDataFrame([], SCORED_SCHEMA) if table is None else table


# Jobs of this module that take (spark, source_dir).
JOBS = ("stream_score_feed",)
