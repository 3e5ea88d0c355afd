"""Model jobs checked against brute-force NumPy versions and their laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mlweave.plans import (als, clustering, inputs, loaders, supervised, text,
                           trees)


def _sparse_rows(spark, source):
    pts = inputs.binary_input(spark, source).select(
        "label", "indices", "vals", "num_features").toPandas()
    return pts, int(pts.num_features.max())


def test_svm_weights_match_numpy_descent(spark, sf_mid):
    got = supervised.svm_sgd_weights(spark, sf_mid).toPandas() \
        .sort_values("feature").weight.to_numpy()
    pts, width = _sparse_rows(spark, sf_mid)
    x = np.zeros((len(pts), width))
    for r, (idx, val) in enumerate(zip(pts.indices, pts.vals)):
        x[r, np.asarray(idx, dtype=int)] = val
    z = 2 * pts.label.to_numpy() - 1
    w = np.zeros(width)
    for t in range(1, 101):
        h = 1 / math.sqrt(t)
        active = z * (x @ w) < 1
        grad = (z[active, None] * x[active]).sum(axis=0) / len(x)
        w = w * (1 - 0.01 * h) + h * grad
    assert len(got) == width
    np.testing.assert_allclose(got, w, rtol=1e-9, atol=1e-12)


def _regression(spark, source):
    pdf = inputs.regression_input(spark, source).select("label", "x").toPandas()
    return np.stack(pdf.x.to_numpy()), pdf.label.to_numpy()


def test_least_squares_descent_matches_per_step_numpy(spark, sf_mid):
    got = supervised.linear_regression_sgd_weights(spark, sf_mid).toPandas() \
        .sort_values("feature").weight.to_numpy()
    x, y = _regression(spark, sf_mid)
    w = np.zeros(x.shape[1])
    for t in range(1, 101):
        w = w - (1 / math.sqrt(t)) * ((x @ w - y)[:, None] * x).mean(axis=0)
    np.testing.assert_allclose(got, w, rtol=1e-8, atol=1e-10)


def test_exact_least_squares_residuals_orthogonal(spark, sf_mid):
    got = supervised.linear_least_squares_weights(spark, sf_mid).toPandas() \
        .sort_values("feature").weight.to_numpy()
    x, y = _regression(spark, sf_mid)
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    np.testing.assert_allclose(got, want, rtol=1e-8)
    assert np.abs(x.T @ (y - x @ got)).max() < 1e-6 * np.abs(x.T @ y).max()


def test_linear_regression_job_predictions(spark, sf_small):
    rows = supervised.linear_regression_job(spark, sf_small).toPandas()
    weights = supervised.linear_regression_sgd_weights(spark, sf_small) \
        .toPandas().sort_values("feature").weight.to_numpy()
    pdf = inputs.regression_input(spark, sf_small).select("line_id", "x") \
        .toPandas().merge(rows, on="line_id")
    pred = np.stack(pdf.x.to_numpy()) @ weights
    np.testing.assert_allclose(pdf.prediction.to_numpy(), pred, rtol=1e-9)


def test_naive_bayes_job_predicts_argmax(spark, sf_mid):
    rows = supervised.naive_bayes_job(spark, sf_mid).toPandas()
    test = rows[rows.in_test]
    assert rows.prediction[~rows.in_test].isna().all()
    share = rows.in_test.mean()
    assert 0.3 < share < 0.5
    assert (test.prediction == test.label).mean() > 0.5


def test_logistic_regression_beats_chance(spark, sf_mid):
    rows = supervised.logistic_regression_job(spark, sf_mid).toPandas()
    test = rows[rows.in_test]
    assert set(test.prediction.unique()) <= set(float(i) for i in range(10))
    assert (test.prediction == test.label).mean() > 0.1


def test_isotonic_job_interpolates_between_training_points(spark, sf_mid):
    rows = supervised.isotonic_regression_job(spark, sf_mid).toPandas()
    test = rows[rows.in_test].sort_values("feature")
    assert test.prediction.notna().all()
    assert (np.diff(test.prediction.to_numpy()) >= -1e-12).all()


def test_kmeans_job_laws(spark, sf_mid):
    rows = clustering.kmeans_job(spark, sf_mid).toPandas()
    cc = clustering.kmeans_centres_cost(spark, sf_mid).toPandas()
    pts = inputs.kmeans_input(spark, sf_mid).select("line_id", "x").toPandas()
    assert set(rows.cluster) == {0, 1}
    assert len(rows) == len(pts) == cc.n_points.sum()
    centres = np.stack(cc.sort_values("cluster").center.to_numpy())
    x = np.stack(pts.x.to_numpy())
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    np.testing.assert_allclose(cc.sort_values("cluster").cost.to_numpy(),
                               [d[d.argmin(axis=1) == k, k].sum() for k in (0, 1)],
                               rtol=1e-9)
    lo, hi = x.min(axis=0), x.max(axis=0)
    assert ((centres >= lo) & (centres <= hi)).all()


def test_kmeans_cost_falls_with_k(spark, sf_small):
    costs = clustering.kmeans_cost_by_k(spark, sf_small, ks=(1, 2, 5)) \
        .toPandas().sort_values("k")
    assert list(costs.k) == [1, 2, 5]
    x = np.stack(inputs.kmeans_input(spark, sf_small).select("x").toPandas().x)
    np.testing.assert_allclose(costs.cost.iloc[0],
                               ((x - x.mean(axis=0)) ** 2).sum(), rtol=1e-9)
    assert costs.cost.iloc[2] < costs.cost.iloc[0]


def test_gaussian_mixture_laws(spark, sf_mid):
    comps = clustering.gmm_components(spark, sf_mid).toPandas()
    assert abs(comps.weight.sum() - 1) < 1e-9
    for cov in comps["cov"]:
        c = np.array([list(r) for r in cov])
        assert np.allclose(c, c.T) and np.linalg.det(c) > 0
    means = [np.array(m) for m in comps["mean"]]
    near = [np.linalg.norm(m - [-2, 1]) < 0.3 for m in means]
    assert sum(near) == 1
    w = comps.weight[near.index(True)]
    assert abs(w - 0.65) <= 0.03
    rows = clustering.gaussian_mixture_job(spark, sf_mid).toPandas()
    assert ((rows.prediction == 0) == (rows.prob_0 >= 0.5)).all()
    assert rows.prob_0.between(0, 1).all()


def test_power_iteration_assigns_each_vertex_once(spark, sf_mid):
    rows = clustering.power_iteration_clustering_job(spark, sf_mid).toPandas()
    graph = clustering.similarity_graph(
        loaders.load_similarity_edges(spark, sf_mid)).toPandas()
    vertices = set(graph.src) | set(graph.dst)
    assert rows.id.is_unique and set(rows.id) == vertices
    assert set(rows.cluster) <= {0, 1, 2}


def test_power_iteration_keeps_groups_whole_on_any_layout(spark):
    # Made-up graph: three groups of eight vertices, linked only among themselves.
    edges = spark.createDataFrame(
        [(g * 100 + a, g * 100 + b, 1.0 + a) for g in range(3) for a in range(8)
         for b in range(a + 1, 8)], "src bigint, dst bigint, weight double")
    found = []
    for graph in (edges.coalesce(1), edges.repartition(5)):
        cluster = {r.id: r.cluster for r in
                   clustering.power_iteration_assignments(graph).collect()}
        assert len(cluster) == 24
        found.append([{c for v, c in cluster.items() if v // 100 == g} for g in range(3)])
    assert found[0] == found[1] and all(len(c) == 1 for c in found[0])


def test_descent_spreads_rows_over_the_cores(spark, sf_mid, monkeypatch):
    from mlweave.plans import descent
    assert [descent._partitions(n, 8) for n in (0, 20_000, 160_000, 2_000_000)] == [1, 1, 8, 10]
    data = inputs.binary_input(spark, sf_mid).persist()
    width = data.first().num_features
    one = descent.svm_descent(data, width, 5).weights
    monkeypatch.setattr(descent, "ROWS_PER_PACK", 50)
    np.testing.assert_allclose(descent.svm_descent(data, width, 5).weights, one, atol=1e-12)
    data.unpersist()


def test_word_vectors_train_in_more_tasks_on_more_lines(spark, monkeypatch):
    asked = []

    class Trainer:
        def __init__(self, **settings):
            asked.append(settings["numPartitions"])

        def fit(self, tokens):
            return None
    monkeypatch.setattr(text, "Word2Vec", Trainer)
    monkeypatch.setattr(text, "WORD2VEC_LINES", 10)
    for lines in (30, 95):
        text.fit_word2vec(spark.range(lines).selectExpr("array(string(id)) tokens"))
    assert asked == [4, 10]


def test_lda_weights_sum_to_term_totals(spark, sf_mid):
    w = text.lda_job(spark, sf_mid).toPandas()
    totals = text.term_totals(spark, sf_mid).toPandas().set_index("term")
    assert len(w) == 180 and (w.weight >= 0).all()
    per_term = w.groupby("term").weight.sum()
    np.testing.assert_allclose(per_term.sort_index().to_numpy(),
                               totals.total_count.sort_index().to_numpy(),
                               rtol=1e-6)
    top = text.lda_topic_terms(spark, sf_mid).toPandas()
    for _, g in top.groupby("topic"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, 11))
        assert (np.diff(g.prob.to_numpy()) <= 1e-15).all()
        assert g.prob.sum() <= 1 + 1e-12


def test_word2vec_neighbours_and_lookup(spark, sf_mid):
    near = text.word2vec_job(spark, sf_mid).toPandas().sort_values("rank")
    assert len(near) == 40 and near.word.is_unique
    assert near.similarity.between(-1 - 1e-9, 1 + 1e-9).all()
    assert (np.diff(near.similarity.to_numpy()) <= 1e-12).all()
    vocab = text.word2vec_vocabulary(spark, sf_mid).toPandas()
    words = list(vocab.sort_values("rank").word[:3])
    vecs = text.word_vector_lookup(spark, sf_mid, words=words).toPandas()
    assert sorted(vecs.word) == sorted(words)
    assert all(len(v) == 100 for v in vecs.vector)
    with pytest.raises(Exception):
        text.word_vector_lookup(spark, sf_mid, words=["no-such-word-x"]).collect()
    with pytest.raises(ValueError):
        text.word2vec_job(spark, sf_mid, query="no-such-word-x")


def test_als_rankings_cover_every_pair(spark, sf_small):
    full = als.als_recommend_all_job(spark, sf_small).toPandas()
    n_users, n_items = full.user_id.nunique(), full.movie_id.nunique()
    assert len(full) == n_users * n_items
    for _, g in full.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, n_items + 1))
        assert (np.diff(g.score.to_numpy()) <= 0).all()
    top = als.als_top_k_recommendations(spark, sf_small).toPandas()
    assert (top.groupby("user_id").size() == min(10, n_items)).all()


def test_als_predict_pair(spark, sf_small):
    from mlweave import tables
    pairs = als.training_pairs(tables.load(spark, sf_small, "ratings"))
    model = als.fit(pairs)
    one = pairs.first()
    want = als.predict(model, pairs.where(
        (F.col("user") == one.user) & (F.col("item") == one.item))).first()
    assert als.predict_pair(model, one.user, one.item) == want.prediction
    with pytest.raises(KeyError):
        als.predict_pair(model, -5, one.item)


def test_als_metrics(spark, sf_small):
    m = als.als_train_evaluate_job(spark, sf_small).first()
    assert m.mse >= 0 and m.n_ratings > 0
    h = als.als_holdout_evaluation(spark, sf_small).first()
    assert h.n_scored <= h.n_test and abs(h.rmse ** 2 - h.mse) < 1e-9


@pytest.mark.parametrize("kind", ["decision_tree_classifier",
                                  "random_forest_classifier", "gbt_classifier"])
def test_tree_classifiers(spark, sf_mid, kind):
    rows = trees.tree_job(spark, sf_mid, kind, seed=5).toPandas()
    test = rows[rows.in_test]
    assert set(test.prediction.unique()) <= {0.0, 1.0}
    assert rows.prediction[~rows.in_test].isna().all()
    # The class signal of these points is spread thinly over hundreds of
    # features: a linear model separates them, shallow trees reach about
    # 0.4 test error, so only a gross failure is caught here.
    assert (test.prediction != test.label).mean() < 0.65


def test_forest_votes_by_majority(spark, sf_mid):
    data = inputs.binary_input(spark, sf_mid).select(
        "line_id", "label", "features")
    model = trees.estimator("random_forest_classifier").fit(data)
    voted = trees.predict("random_forest_classifier", model, data) \
        .select("line_id", "prediction").toPandas().set_index("line_id")
    votes = []
    for tree in model.trees:
        p = tree.setPredictionCol("p").setRawPredictionCol("") \
            .setProbabilityCol("").transform(data).select("line_id", "p") \
            .toPandas().set_index("line_id").p
        votes.append(p)
    majority = (sum(votes) * 2 > len(votes)).astype(float)
    assert (voted.prediction.sort_index() == majority.sort_index()).all()


def test_comparisons_share_one_split(spark, sf_mid):
    c = trees.classifier_comparison(spark, sf_mid, seed=3).toPandas()
    assert set(c.model) == {"naive_bayes", "logistic_regression", "linear_svm",
                            "decision_tree", "random_forest",
                            "gradient_boosted_trees"}
    assert c.n_test.nunique() == 1 and c.accuracy.between(0, 1).all()
    linear = c[c.model.isin(["logistic_regression", "linear_svm"])]
    assert (linear.accuracy > 0.6).all()
    r = trees.regressor_comparison(spark, sf_mid, seed=3).toPandas()
    assert r.n_test.nunique() == 1 and (r.mse >= 0).all()


def test_top_k_ties_go_to_smaller_movie_ids(spark):
    # Made-up ratings: movies 1..12 are rated identically by every user, so
    # their factors, and every user's scores for them, are equal.
    rows = [(u, m, 5.0 if u % 2 else 4.0) for u in range(1, 9)
            for m in range(1, 13)]
    rows += [(u, 100 + u, 1.0) for u in range(1, 9)]
    pairs = spark.createDataFrame(rows, "user int, item int, rating double")
    model = als.fit(pairs, als.AlsParams(seed=3, num_user_blocks=2,
                                         num_item_blocks=2))
    top = als.explode_ranks(als.ranked_lists(model, 3)).toPandas()
    full = als.explode_ranks(als.ranked_lists(model, 20, 20)).toPandas()
    for user, g in full.groupby("user_id"):
        g = g.sort_values(["score", "movie_id"], ascending=[False, True])
        want = list(g.movie_id[:3])
        got = list(top[top.user_id == user].sort_values("rank").movie_id)
        assert got == want


def test_als_handles_ids_beyond_32_bits(spark, tmp_path):
    # Made-up ratings whose user and movie ids do not fit in 32 bits.
    big = 10 ** 12
    rows = [(big + u, 5 * big + m, float(1 + (u * m) % 5))
            for u in range(1, 13) for m in range(1, 9) if (u + m) % 3]
    import datetime
    t = datetime.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(u, m, r, t, t, "web") for u, m, r in rows],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
        "loaded_at timestamp, client string")
    folder = str(tmp_path / "tables")
    df.write.parquet(f"{folder}/ratings.parquet")
    top = als.als_top_k_recommendations(spark, folder, k=3).toPandas()
    assert set(top.user_id) == {big + u for u in range(1, 13)}
    assert set(top.movie_id) <= {5 * big + m for m in range(1, 9)}
    assert (top.groupby("user_id").size() == 3).all()


@pytest.mark.parametrize("width", [3, 70])
def test_gram_matches_numpy_at_every_width(spark, width):
    from mlweave.plans import descent
    rng = np.random.default_rng(width)
    x, y = rng.normal(size=(200, width)), rng.normal(size=200)
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)],
                               "x array<double>, label double").repartition(5)
    xtx, xty, n = descent.gram(df, "x", "label", width)
    np.testing.assert_allclose(xtx, x.T @ x, atol=1e-9)
    np.testing.assert_allclose(xty, x.T @ y, atol=1e-9)
    assert n == 200


def test_model_round_trip_predicts_identically(spark, sf_small):
    from mlweave.plans import round_trip
    rows = round_trip.model_round_trip(spark, sf_small).toPandas()
    assert len(rows) == 16 and rows.model_family.is_unique
    assert rows.same.all() and (rows.n_rows > 0).all()


def test_both_predictions_of_a_row_are_compared_without_a_join(spark):
    from mlweave.plans import round_trip
    scored = spark.createDataFrame(
        [(1, 0.0, 0.0, 2.0, 2.0), (2, 1.0, 0.0, 3.0, 3.0), (3, None, None, 4.0, None)],
        "line_id bigint, tree double, tree_again double, svm double, svm_again double")
    matched = round_trip._matched(scored, ["tree", "svm"])
    assert "Join" not in matched._jdf.queryExecution().optimizedPlan().toString()
    assert round_trip._count_equal(matched, ["tree", "svm"]) == [("tree", 3, 2), ("svm", 3, 2)]


def test_rows_that_share_an_id_are_compared_each_with_each(spark):
    from mlweave.plans import round_trip
    scored = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 0.0, 0.0), (2, 1.0, 1.0), (None, 1.0, 1.0)],
        "line_id bigint, tree double, tree_again double")

    def counted(df):
        return round_trip._count_equal(round_trip._matched(df, ["tree"]), ["tree"])
    # Id 2 gives four rows, two of them equal; the row without an id gives two.
    assert counted(scored) == [("tree", 7, 3)]
    assert counted(scored.where("line_id is null")) == [("tree", 2, 0)]
    assert counted(scored.where("false")) == [("tree", 0, 0)]


def test_unknown_users_are_dropped_or_get_nan(spark):
    from mlweave.plans import als
    pairs = spark.createDataFrame([(u, i, float(u + i)) for u in (1, 2) for i in (1, 2)],
                                  "user int, item int, rating double")
    model = als.fit(pairs)
    asked = spark.createDataFrame([(1, 1), (9, 1)], "user int, item int")
    assert [r.user for r in als.predict(model, asked).collect()] == [1]
    assert {r.user: r.prediction != r.prediction
            for r in als.predict(model, asked, unknown="nan").collect()} == {1: False, 9: True}


def test_model_folders_are_not_overwritten(spark, sf_small, tmp_path):
    from mlweave.sinks import models as model_io
    from mlweave.plans.own_models import DescentLinearModel
    m = DescentLinearModel([1.0, 2.0], "least_squares")
    path = str(tmp_path / "m")
    model_io.save_model(spark, m, path)
    with pytest.raises(FileExistsError):
        model_io.save_model(spark, m, path)
    model_io.save_model(spark, DescentLinearModel([3.0], "svm"), path,
                        overwrite=True)
    assert model_io.load_model(spark, path).weights == [3.0]


def test_recommendation_report_uses_original_ids(spark, tmp_path):
    # Made-up ratings with ids beyond 32 bits.
    import datetime
    big = 10 ** 12
    t = datetime.datetime(2024, 1, 1)
    rows = [(big + u, 7 * big + m, float(1 + (u + m) % 5), t, t, None)
            for u in range(1, 6) for m in range(1, 5)]
    df = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double, "
              "rated_at timestamp, loaded_at timestamp, client string")
    folder = str(tmp_path / "tables")
    df.write.parquet(f"{folder}/ratings.parquet")
    out = str(tmp_path / "run")
    ranks = als.als_recommend_all_job(spark, folder, out_dir=out).toPandas()
    assert len(ranks) == 20 and set(ranks.user_id) == {big + u for u in range(1, 6)}
    lines = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert len(lines) == 5
    for line in lines:
        user, items = line.split("|")
        assert int(user) > big
        assert [int(x.split(":")[0]) >= 7 * big for x in items.split(",")] == [True] * 4


def test_ranking_metrics_match_brute_force(spark):
    from mlweave.operators.metrics import ranking_metrics
    # Made-up top-3 lists and relevant items.
    top = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 13), (2, 14), (3, 15)]
    relevant = [(1, 11), (1, 20), (2, 30), (4, 10)]
    got = ranking_metrics(
        spark.createDataFrame(top, "user_id bigint, movie_id bigint"),
        spark.createDataFrame(relevant, "user_id bigint, movie_id bigint"), 3)
    # Users 1, 2, 4 have relevant items; user 1 has one hit of two.
    assert got["n_users"] == 3
    assert abs(got["precision"] - (1 / 3) / 3) < 1e-12
    assert abs(got["recall"] - (1 / 2) / 3) < 1e-12


def test_als_ranking_metrics_job(spark, sf_small):
    m = als.als_ranking_metrics(spark, sf_small).first()
    assert m.k == 10 and m.n_users > 0
    assert 0 <= m.precision_at_k <= 1 and 0 <= m.recall_at_k <= 1


def test_holdout_uses_the_materialised_split(spark, sf_small):
    from mlweave.plans import ratings as rating_jobs
    split = rating_jobs.ratings_train_test_split(spark, sf_small).toPandas()
    h = als.als_holdout_evaluation(spark, sf_small).first()
    assert h.n_test == int(split.in_test.sum())
    assert h.n_train == int((~split.in_test).sum())


def test_implicit_comparison_rows(spark, sf_small):
    rows = als.als_implicit_comparison(spark, sf_small).toPandas()
    assert sorted(rows.model) == ["explicit", "implicit"]
    assert rows.n_users.nunique() == 1
    assert rows.precision_at_k.between(0, 1).all()
    assert rows.recall_at_k.between(0, 1).all()
