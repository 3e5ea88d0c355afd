"""Rating-log jobs against their reference SQL, on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from mlweave.plans import oracles, ratings
from tests.oracle import assert_same

JOBS = {
    "ratings_current_snapshot": ratings.ratings_current_snapshot,
    "ratings_distinct_counts": ratings.ratings_distinct_counts,
    "rating_histogram": ratings.rating_histogram,
    "movie_rating_stats": ratings.movie_rating_stats,
    "user_rating_stats": ratings.user_rating_stats,
    "ratings_quality_report": ratings.ratings_quality_report,
    "orphan_ratings": ratings.orphan_ratings,
    "movie_catalog_clean": ratings.movie_catalog_clean,
    "genre_rating_stats": ratings.genre_rating_stats,
    "top_movies_per_genre": ratings.top_movies_per_genre,
    "ratings_train_test_split": ratings.ratings_train_test_split,
    "line_count_job": ratings.line_count_job,
    "user_activity_deciles": ratings.user_activity_deciles,
    "client_rating_stats": ratings.client_rating_stats,
    "monthly_rating_trend": ratings.monthly_rating_trend,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, source, name):
    assert_same(JOBS[name](spark, source), source, oracles.reference_sql(name))


def test_approx_distinct_raters_within_error(spark, sf_mid):
    from pyspark.sql import functions as F
    from mlweave import tables
    est = ratings.approx_distinct_raters(spark, sf_mid)
    exact = (tables.load(spark, sf_mid, "ratings").groupBy("movie_id")
             .agg(F.count_distinct("user_id").alias("exact")))
    j = est.join(exact, "movie_id", "full").toPandas()
    assert j["approx_users"].notna().all() and j["exact"].notna().all()
    small = j[j.exact < 100]
    assert (small.approx_users == small.exact).all()
    assert ((j.approx_users - j.exact).abs() <= 0.1 * j.exact).all()
    assert (j.approx_users >= 1).all()


def test_split_share_and_stability(spark, sf_mid):
    a = ratings.ratings_train_test_split(spark, sf_mid).toPandas()
    from mlweave.operators.split import ratings_split
    from mlweave import tables
    b = ratings_split(tables.load(spark, sf_mid, "ratings").repartition(7)).toPandas()
    m = a.merge(b, on=["user_id", "movie_id"])
    assert len(m) == len(a) == len(b)
    assert (m.in_test_x == m.in_test_y).all()
    assert abs(a.in_test.mean() - 0.4) < 0.02


def test_split_parts_are_separate_tables(spark, sf_small, tmp_path):
    from mlweave.operators.split import split_part
    out = str(tmp_path / "split")
    both = ratings.ratings_train_test_split(spark, sf_small, out_dir=out)
    train, test = split_part(spark, out, False), split_part(spark, out, True)
    assert train.columns == test.columns == ["user_id", "movie_id", "rating"]
    assert train.count() + test.count() == both.count()
    assert test.count() == both.where("in_test").count()


def test_months_do_not_depend_on_session_time_zone(spark, sf_small):
    utc = sorted(map(tuple, ratings.monthly_rating_trend(spark, sf_small)
                     .select("month", "n_ratings").collect()))
    key = "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    spark.conf.set(key, "America/Los_Angeles")
    try:
        other = sorted(map(tuple, ratings.monthly_rating_trend(spark, sf_small)
                           .select("month", "n_ratings").collect()))
    finally:
        spark.conf.set(key, old)
    assert other == utc
