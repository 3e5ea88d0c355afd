"""Complete rankings of all movies for every user."""

from __future__ import annotations

import numpy as np
import pytest
from mlweave.plans import als


def test_rankings_are_neither_shuffled_nor_stored_twice(spark, sf_small, tmp_path):
    out = tmp_path / "out"
    ranks = als.als_recommend_all_job(spark, sf_small, str(out))
    assert sorted(p.name for p in out.iterdir()) == ["model", "report"]
    users = ranks.select("user_id").distinct().count()
    report = spark.read.text(f"{out}/report")
    assert report.count() == users
    best = {r.user_id: r.movie_id for r in ranks.where("rank = 1").collect()}
    assert {int(u): int(m) for u, m in (
        r.value.split(":")[0].split("|") for r in report.collect())} == best
    assert all(p.suffix == ".gz" for p in (out / "report").glob("part-*"))


def test_quality_of_lists_equals_that_of_ranking_all_movies(spark, sf_small):
    from mlweave import tables
    from mlweave.operators.metrics import ranking_metrics
    from mlweave.operators.split import ratings_split
    split = ratings_split(tables.load(spark, sf_small, "ratings")).persist()
    codes = als.IdCodes()
    model = als.fit(codes.encode(split.where("not in_test")))
    relevant = split.where("in_test and rating >= 4").select("user_id", "movie_id")
    top = als.explode_ranks(als.ranked_lists(model, 10))
    want = ranking_metrics(
        top, relevant.join(top.select("user_id").distinct(), "user_id"), 10)
    got = als.top_k_quality(model, codes, relevant, 10)
    split.unpersist()
    assert got == pytest.approx(want) and want["precision"] > 0
