"""Confusion tables, ROC curves, similar movies and user segments."""

from __future__ import annotations

import numpy as np

from mlweave import tables
from mlweave.operators.current import current_ratings
from mlweave.operators.metrics import area_under_roc
from mlweave.plans import inspection


def test_confusion_table_counts_every_pair(spark):
    scored = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (0.0, 1.0), (1.0, 1.0)],
                                   "label double, prediction double")
    got = {(r.label, r.prediction): tuple(r)[2:] for r in
           inspection.confusion_table(scored, 3).collect()}
    assert len(got) == 9
    assert got[0, 1] == (2, 2 / 3, 2 / 3) and got[1, 1] == (1, 1.0, 1 / 3)
    assert got[2, 0] == (0, None, 0.0) and got[2, 2] == (0, None, None)


def test_logistic_regression_is_mostly_right_per_class(spark, data_dir):
    table = inspection.multiclass_confusion_table(spark, f"{data_dir}/sf0.1").toPandas()
    assert len(table) == 100
    right = table[table.label == table.prediction]
    assert right.n_rows.sum() > 0.5 * table.n_rows.sum()


def test_roc_curve_has_the_area_of_the_metric(spark):
    rng = np.random.default_rng(1)
    rows = [(float(y), float(round(s + y, 1)) + 0.0) for y, s in
            zip(rng.integers(0, 2, 500), rng.normal(size=500))]
    scored = spark.createDataFrame(rows, "label double, margin double")
    curve = inspection.roc_curve(scored, "margin").toPandas().sort_values(
        "threshold", ascending=False)
    for t, tp in zip(curve.threshold, curve.true_positives):
        assert tp == sum(y == 1 and s >= t for y, s in rows)
    area = np.trapezoid(np.r_[0, curve.tpr], np.r_[0, curve.fpr])
    assert abs(area - area_under_roc(scored, "margin")) < 1e-9


def test_most_similar_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(inspection, "MOVIES_PER_BLOCK", 10)
    x = np.random.default_rng(2).normal(size=(45, 4))
    x[7] = 0
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                               "id bigint, features array<double>")
    got = {(r.movie_id, r["rank"]): (r.similar_movie_id, r.similarity)
           for r in inspection.most_similar(df, 5).collect()}
    unit = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    assert len(got) == 45 * 5
    for i in range(45):
        order = sorted((-float(unit[i] @ unit[j]), j) for j in range(45) if j != i)
        for rank, (s, j) in enumerate(order[:5], 1):
            assert got[i, rank][0] == j and abs(got[i, rank][1] + s) < 1e-9


def test_segments_cover_all_current_ratings(spark, sf_small):
    table = inspection.als_segment_quality(spark, sf_small).toPandas()
    current = current_ratings(tables.load(spark, sf_small, "ratings"))
    assert table.n_ratings.sum() == current.count()
    assert table.n_users.sum() == current.select("user_id").distinct().count()
    scored = table[table.n_scored > 0]
    assert (scored.mse + 1e-9 >= scored.bias ** 2).all()
    assert not scored.country.dropna().str.contains("[a-z ]").any()
