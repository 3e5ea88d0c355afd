"""Pairs of liked movies, published recommendations and their tuning, against
brute-force versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.operators import co_likes
from mlweave.operators.co_likes import basket_cells, liked_together
from mlweave.operators.current import current_ratings
from mlweave.plans import als, recommend
from mlweave.sinks.tables import complete_versions


def _factors(model):
    return ({r.id: np.array(r.features, np.float32) for r in model.userFactors.collect()},
            {r.id: np.array(r.features, np.float32) for r in model.itemFactors.collect()})


def _score(a, b):
    total = np.float32(0)
    for x, y in zip(a, b, strict=True):
        total += x * y
    return float(total)


def _best(user, items, seen, k):
    """The k best items outside ``seen`` as (item, score)."""
    scored = [(-_score(user, v), i) for i, v in items.items() if i not in seen]
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_pairs_equal_brute_force_with_a_heavy_basket(spark):
    rng = np.random.default_rng(1)
    # User 0 likes every movie; the others like a few, the first ones more often.
    liked = {(0, m) for m in range(120)} | {
        (u, int(m)) for u in range(1, 60) for m in rng.zipf(1.3, 25) if m < 120}
    df = spark.createDataFrame(sorted(liked), "user_id bigint, movie_id bigint")
    baskets = defaultdict(set)
    for u, m in liked:
        baskets[u].add(m)
    likes = Counter(m for _, m in liked)
    both = Counter(p for b in baskets.values() for p in permutations(b, 2))
    want = {p: (n, n / likes[p[0]], n / likes[p[0]] / (likes[p[1]] / len(baskets)))
            for p, n in both.items() if n >= 10}
    for block in (1000, 16):
        got = {(r.movie_id, r.other_movie_id): (r.n_both, r.confidence, r.lift)
               for r in liked_together(df, 10, block).collect()}
        assert got.keys() == want.keys() and len(got) > 20
        assert all(got[p] == pytest.approx(want[p]) for p in want)
        assert all(got[a, b][2] == got[b, a][2] for a, b in got)
    for side in basket_cells(df, 16):
        largest = side.groupBy("user_id", "piece", "other_piece").count().agg(F.max("count"))
        assert largest.first()[0] <= 32
    assert liked_together(df.where("false")).count() == 0


def test_tasks_grow_with_the_pairs_not_with_the_likes(spark, monkeypatch):
    # Twelve users like the same 20 movies; user 99 and the row without a user add
    # a movie that too few like, so it makes no pairs.
    rows = [(u, m) for u in range(12) for m in range(20)] + [(99, 50), (None, 50), (None, 1)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint")
    per_movie = df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_likes")).where("n_likes >= 10")
    assert co_likes.count_baskets(df, per_movie) == (13, 12 * 190)
    for pairs_per_task, tasks in ((100, 23), (1_000_000, 1)):
        monkeypatch.setattr(co_likes, "PAIRS_PER_TASK", pairs_per_task)
        found = liked_together(df, 10)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        dealt = re.findall(r"RepartitionByExpression \[(\w+)#.*\], (\d+)", plan)
        assert sorted(dealt) == [("movie_id", str(tasks))] + 2 * [("user_id", str(tasks))]
        assert found.count() == 20 * 19 and {r.n_both for r in found.collect()} == {12}


def test_every_account_gets_unseen_movies(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    out = str(tmp_path / "published")
    rows = recommend.recommendation_publish_job(spark, source, out).toPandas()
    current = current_ratings(tables.load(spark, source, "ratings")).toPandas()
    titles = {r.movie_id: r.title for r in tables.load(spark, source, "movies").collect()}
    accounts = {r.user_id for r in tables.load(spark, source, "users").collect()}
    rated = current.groupby("user_id").movie_id.apply(set).to_dict()
    counts = current[current.movie_id.isin(titles)].groupby("movie_id").size()
    popular = sorted(counts.index, key=lambda m: (-counts[m], m))[:10]
    assert set(rows.user_id) == accounts and set(rows.source) == {"model", "popular"}
    assert (rows.title == rows.movie_id.map(titles)).all()
    for user, own in rows.sort_values("rank").groupby("user_id"):
        assert list(own["rank"]) == list(range(1, len(own) + 1))
        assert len(own) == min(10, len(counts) - len(rated.get(user, set()) & set(counts.index)))
        assert not set(own.movie_id) & rated.get(user, set())
        if user in rated:
            assert set(own.source) == {"model"} and (np.diff(own.score) <= 0).all()
        else:
            assert list(own.movie_id) == popular and own.score.isna().all()
    recommend.recommendation_publish_job(spark, source, out)
    assert len(complete_versions(spark, out)) == 2


def test_sweep_judges_all_fits_on_one_split(spark, sf_small):
    rows = recommend.als_rank_sweep(spark, sf_small, ranks=(5, 10)).collect()
    assert [(r.factor_rank, r.regularisation) for r in rows] == [
        (5, 0.01), (5, 0.1), (10, 0.01), (10, 0.1)]
    assert len({r.n_scored for r in rows}) == 1 and all(0 <= r.precision_at_10 <= 1 for r in rows)


def test_error_and_precision_equal_brute_force(spark, sf_small):
    from mlweave.operators.split import ratings_split
    split = als.IdCodes().encode(ratings_split(tables.load(spark, sf_small, "ratings"))).select(
        "user", "item", "rating", "in_test").persist()
    train, test = split.where("not in_test"), split.where("in_test")
    model = als.fit(train)
    users, items = _factors(model)
    seen, wanted, errors = defaultdict(set), defaultdict(set), []
    for r in split.collect():
        if not r.in_test:
            seen[r.user].add(r.item)
        elif r.user in users and r.item in items:
            errors.append((r.rating - _score(users[r.user], items[r.item])) ** 2)
            if r.rating >= 4:
                wanted[r.user].add(r.item)
    hits = [len({i for i, _ in _best(users[u], items, seen[u], 10)} & w) / 10
            for u, w in wanted.items()]
    n, mse, precision = recommend.judged(model, train, test)
    split.unpersist()
    assert n == len(errors) and mse == pytest.approx(np.mean(errors))
    assert precision == pytest.approx(np.mean(hits)) and precision > 0
    assert recommend.judged(model, train, test.where("false")) == (0, None, None)
