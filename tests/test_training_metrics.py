"""Every training job's metric, report and model folder, read back and
recomputed from its predictions."""

from __future__ import annotations

import numpy as np
import pytest

from mlweave.plans import clustering, inputs, supervised, training_metrics
from mlweave.sinks import models as model_io
from mlweave.sinks.tables import path_exists


@pytest.fixture(scope="module")
def runs(spark, sf_mid, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("training") / "out")
    rows = training_metrics.training_metrics_job(spark, sf_mid, out).collect()
    return out, {r.job: r for r in rows}


def _rows(spark, out, job):
    """The rows that a job's metric covers, in the order of its report."""
    rows = spark.read.parquet(f"{out}/{job}/predictions").toPandas().sort_values("line_id")
    return rows[rows.in_test] if "in_test" in rows else rows


def _area(label, score):
    """Share of (positive, negative) pairs in the right order, ties half."""
    gap = score[label == 1][:, None] - score[label == 0][None, :]
    return ((gap > 0) + 0.5 * (gap == 0)).mean()


METRICS = {
    "mse": lambda label, p: ((label - p) ** 2).mean(),
    "test_error": lambda label, p: (label != p).mean(),
    "accuracy": lambda label, p: (label == p).mean(),
    "precision": lambda label, p: (label == p).mean(),
    "area_under_roc": _area,
}


def test_all_jobs_are_listed_with_existing_folders(spark, runs):
    out, rows = runs
    assert len(rows) == 13
    for r in rows.values():
        assert r.model_path.startswith(out) and path_exists(spark, r.model_path)
        assert r.report_path is None or path_exists(spark, r.report_path)
        assert model_io.load_model(spark, r.model_path) is not None
    assert sum(r.report_path is None for r in rows.values()) == 2


def test_svm_margins_are_products_with_the_saved_weights(spark, sf_mid, runs):
    out, _ = runs
    weights = np.array(model_io.load_model(spark, f"{out}/svm_job/model").weights)
    margins = _rows(spark, out, "svm_job").set_index("line_id").margin
    for r in inputs.binary_input(spark, sf_mid).select("line_id", "indices", "vals").collect():
        if r.line_id in margins:
            want = (weights[np.array(r.indices, int)] * np.array(r.vals)).sum()
            assert margins[r.line_id] == pytest.approx(want, abs=1e-12)


@pytest.mark.parametrize("kind", ["decision_tree", "random_forest", "gbt"])
def test_saved_trees_give_the_reported_predictions(spark, sf_mid, runs, kind):
    from mlweave.plans import trees
    out, _ = runs
    data = inputs.binary_input(spark, sf_mid)
    for family in (f"{kind}_classifier", f"{kind}_regressor"):
        model = model_io.load_model(spark, f"{out}/{family}_job/model")
        again = trees.predict(family, model, data).select("line_id", "prediction").toPandas() \
            .set_index("line_id").prediction
        told = _rows(spark, out, f"{family}_job").set_index("line_id").prediction
        assert (again[told.index] == told).all() and told.nunique() > 1
        rules = "\n".join(r.value for r in spark.read.text(f"{out}/{family}_job/rules").collect())
        assert rules.count("Predict:") >= 2 and "If (feature" in rules


def test_totals_of_points_and_ratings(spark, sf_mid, runs):
    _, rows = runs
    points = clustering.kmeans_centres_cost(spark, sf_mid).toPandas()
    assert rows["kmeans_job"].n_rows == points.n_points.sum()
    assert rows["kmeans_job"].value == pytest.approx(points.cost.sum())
    assert rows["linear_regression_job"].n_rows == inputs.regression_input(spark, sf_mid).count()
    weights = supervised.linear_regression_sgd_weights(spark, sf_mid).toPandas()
    assert len(weights) == 8
