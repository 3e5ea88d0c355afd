"""Physical plans: no job pairs every row with every row, and scans read
only the columns they need."""

from __future__ import annotations

import pytest

from mlweave.plans import feed, loaders, ratings, text

LAZY_JOBS = {
    "ratings_distinct_counts": ratings.ratings_distinct_counts,
    "approx_distinct_raters": ratings.approx_distinct_raters,
    "rating_histogram": ratings.rating_histogram,
    "movie_rating_stats": ratings.movie_rating_stats,
    "user_rating_stats": ratings.user_rating_stats,
    "ratings_quality_report": ratings.ratings_quality_report,
    "orphan_ratings": ratings.orphan_ratings,
    "movie_catalog_clean": ratings.movie_catalog_clean,
    "genre_rating_stats": ratings.genre_rating_stats,
    "top_movies_per_genre": ratings.top_movies_per_genre,
    "line_count_job": ratings.line_count_job,
    "rating_feed_rejects": feed.rating_feed_rejects,
    "rating_feed_file_summary": feed.rating_feed_file_summary,
    "feed_user_early_lines": feed.feed_user_early_lines,
    "load_dense_points": loaders.load_dense_points,
    "load_term_count_docs": loaders.load_term_count_docs,
    "term_totals": text.term_totals,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_row_by_row_products(spark, sf_small, name):
    df = LAZY_JOBS[name](spark, sf_small)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_rating_scans_are_pruned(spark, sf_small):
    plan = _plan(ratings.user_rating_stats(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "client" not in scan and "PushedFilters: [IsNotNull(rating)" in scan


def test_current_ratings_drop_repeats_before_the_shuffle(spark, sf_small):
    df = ratings.user_rating_stats(spark, sf_small)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits)
    assert any("Final" in line for line in limits)


def test_hot_keys_are_aggregated_map_side(spark, sf_small):
    df = ratings.approx_distinct_raters(spark, sf_small)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "partial_hll_sketch_agg" in plan
