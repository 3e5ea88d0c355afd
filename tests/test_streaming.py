"""Streaming jobs: restarts and replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from mlweave import tables
from mlweave.operators import merge
from mlweave.plans import feed as feed_jobs
from mlweave.streaming import feed_streams as fs


def _land(spark, feed, folder, lo, hi):
    """Write feed lines with lo <= line_id < hi as one new landed file."""
    feed.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)) \
        .coalesce(1).write.mode("append").parquet(folder)


def test_batch_ingest_rerun_adds_nothing(spark, sf_small, tmp_path):
    feed = tables.load(spark, sf_small, "rating_feed")
    t, q = str(tmp_path / "t"), str(tmp_path / "q")
    first = feed_jobs.ingest(feed, t, q)
    again = feed_jobs.ingest(feed, t, q)
    assert first["appended"] > 0 and again == {"appended": 0, "quarantined": 0}


def test_hourly_trending_drops_late_lines(spark, tmp_path):
    # Made-up feed lines: on day 1 two ratings of movie 7 within an hour and
    # one of movie 8; on day 3 one in time, one 30 days old and one dated a
    # year ahead, then another in time.
    day1, day3 = 1704067200 + 86400, 1704067200 + 3 * 86400
    files = [
        [(0, "ratings-2024-01-02.dat", f"1::7::4::{day1 + 36300}"),
         (1, "ratings-2024-01-02.dat", f"2::7::5::{day1 + 38400}"),
         (2, "ratings-2024-01-02.dat", f"3::8::3::{day1 + 40500}")],
        [(3, "ratings-2024-01-04.dat", f"4::9::2::{day3 + 3600}"),
         (4, "ratings-2024-01-04.dat", f"5::7::1::{day1 - 30 * 86400}"),
         (5, "ratings-2024-01-04.dat", f"7::7::1::{day1 + 365 * 86400}")],
        [(6, "ratings-2024-01-04.dat", f"6::9::2::{day3 + 4000}")],
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for rows in files:
        spark.createDataFrame(rows, fs.FEED_SCHEMA).coalesce(1).write \
            .mode("append").parquet(landing)
    for name, at_once in (("one", 1), ("all", None)):
        fs.start_hourly_trending(spark, landing, f"{out}/{name}", f"{out}/cp-{name}",
                                 max_files_per_trigger=at_once)
        got = sorted((str(r.window_start), r.movie_id, r.n_ratings)
                     for r in fs.hourly_counts(spark, f"{out}/{name}").collect())
        assert got == [("2024-01-02 10:00:00", 7, 2), ("2024-01-02 11:00:00", 8, 1),
                       ("2024-01-04 01:00:00", 9, 2)]


def test_upsert_twice_gives_an_equal_version(spark, sf_small, tmp_path):
    from mlweave.sinks.tables import complete_versions
    out = str(tmp_path / "snapshot")
    first = feed_jobs.ratings_upsert(spark, sf_small, out)
    n = first.count()
    second = feed_jobs.ratings_upsert(spark, sf_small, out)
    assert len(complete_versions(spark, out)) == 2
    assert second.count() == n and second.exceptAll(first).count() == 0
