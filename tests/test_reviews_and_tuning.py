"""Review topics against plain Python, and the choice by cross-validation."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

import pytest

from mlweave import tables
from mlweave.plans import inputs, reviews, supervised, tuning
from mlweave.sinks import models as model_io


def _terms(text):
    """Runs of letters of a composed text in small letters."""
    return re.findall(r"[^\W\d_]+", unicodedata.normalize("NFC", text).lower())


def test_term_counts_do_not_depend_on_typing(spark):
    texts = ["Café naïve, CAFÉ", "café  naïve café!", "", "7 -- 8", "a1b_c ß ÜBER"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_id bigint, value string")
    got = {(r.line_id, r.term): r.n for r in reviews.term_counts(lines).collect()}
    assert got == {(i, t): n for i, text in enumerate(texts) for t, n in Counter(_terms(text)).items()}
    assert {t: n for (i, t), n in got.items() if i == 0} == {
        t: n for (i, t), n in got.items() if i == 1}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reviews_get_their_main_topic(spark, data_dir, tmp_path, scale):
    out = str(tmp_path / "out")
    source = f"{data_dir}/{scale}"
    rows = {r.line_id: r for r in reviews.review_topics_job(spark, source, out).collect()}
    terms = {r.line_id: _terms(r.value)
             for r in tables.load(spark, source, "text_lines").collect()}
    seen = Counter(t for own in terms.values() for t in set(own))
    want = {i: sum(seen[t] >= 5 for t in own) for i, own in terms.items()}
    assert {i: r.n_terms for i, r in rows.items()} == want
    for r in rows.values():
        if r.n_terms:
            assert r.topic in (0, 1, 2) and 1 / 3 <= r.share <= 1
        else:
            assert r.topic is None and r.share is None
    topics = spark.read.parquet(f"{out}/topics").toPandas()
    assert (topics.groupby("topic").size() == 10).all() and len(topics) == 30
    assert set(topics.term) <= set(seen) and topics.prob.between(0, 1).all()
    # The reviews come from two vocabularies, which the topics tell apart.
    assert len({r.topic for r in rows.values()} - {None}) > 1


def test_choice_takes_the_best_mean_and_the_larger_setting():
    rows = [(0.0, 0, 8, 2, 0.5), (0.0, 1, 8, 2, 0.7), (0.1, 0, 8, 2, 0.6), (0.1, 1, 8, 2, None),
            (1.0, 0, 8, 2, 0.2), (1.0, 1, 8, 2, 0.3)]
    assert tuning.choose(rows) == 0.1
    assert tuning.choose([(0.0, 0, 0, 0, None), (0.5, 0, 0, 0, None)]) == 0.5


def test_all_settings_share_the_folds(spark, sf_mid, tmp_path):
    out = str(tmp_path / "out")
    rows = tuning.logistic_tuning_job(spark, sf_mid, out, (0.01, 0.1), folds=3).collect()
    data = tuning.with_folds(inputs.multiclass_input(spark, sf_mid), "line_id", 3).persist()
    total = data.count()
    assert len(rows) == 6 and all(r.n_train + r.n_test == total for r in rows)
    assert {(r.fold, r.n_test) for r in rows} == {
        (r.fold, r["count"]) for r in data.groupBy("fold").count().collect()}
    chosen = {r.regularisation for r in rows if r.chosen}
    assert chosen == {tuning.choose([tuple(r)[:5] for r in rows])}
    one = next(r for r in rows if r.fold == 1 and r.chosen)
    again = supervised.fit_logistic(data.where("fold <> 1"), one.regularisation)
    hits = [r.label == r.prediction for r in again.transform(data.where("fold = 1")).collect()]
    assert one.accuracy == pytest.approx(sum(hits) / len(hits))
    saved = model_io.load_model(spark, f"{out}/model")
    assert saved.getRegParam() == one.regularisation and saved.numClasses == 10
    data.unpersist()
