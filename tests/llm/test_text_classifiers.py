"""Toxicity and language on held-out rows and on odd ones."""

import numpy as np
import pyarrow as pa
import pytest

from mlweave.llm import language, toxicity
from mlweave.tables import load


@pytest.fixture(scope="module")
def judged(spark, data_dir):
    """Half of the labelled documents train, the other half is judged."""
    folder = f"{data_dir}/sf0.1"
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    chain = toxicity.train_toxicity(docs, labels.where("crc32(cast(doc_id as string)) % 2 = 0"))
    rows = (toxicity.toxicity(docs, chain).join(labels, "doc_id")
            .where("crc32(cast(doc_id as string)) % 2 = 1").collect())
    return chain, rows


def test_toxicity_of_held_out_documents(judged):
    chain, rows = judged
    assert chain.categories[-1] == "toxic" and len(chain.categories) == 5
    right = np.array([r["toxic"] for r in rows if r[-1] == 1])
    wrong = np.array([r["toxic"] for r in rows if r[-1] == 0])
    assert right.mean() > 0.85
    assert wrong.mean() < 0.01


def test_later_models_use_the_categories_before(judged):
    chain = judged[0]
    assert [len(m) - 1 - len(chain.features) for m in chain.models] == [0, 1, 2, 3, 4]
    assert np.abs(chain.models[-1][len(chain.features):-1]).max() > 0.1


def test_toxicity_of_odd_rows(spark, judged):
    chain = judged[0]
    docs = spark.createDataFrame([(1, None, 1), (None, "", 2), (3, "42 !?", None)],
                                 "doc_id long, text string, toxic int")
    assert [r["toxic"] for r in toxicity.toxicity(docs, chain).collect()] == [False] * 3
    left = toxicity.drop_toxic(docs, chain)
    assert left.columns == docs.columns and left.count() == 3
    assert toxicity.toxicity(docs.where("false"), chain).count() == 0


def test_chain_without_usable_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    chain = toxicity.train_toxicity(docs, labels)
    assert [r["toxic"] for r in toxicity.toxicity(docs, chain).collect()] == [False]


def test_features_do_not_depend_on_slices(monkeypatch):
    text = pa.array(["Word words WORD, other-words " * 9 + "é" * 80])
    whole = next(toxicity.text_features(text))
    monkeypatch.setattr(toxicity, "_SLICE", 50)
    parts = next(toxicity.text_features(text))
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()


def test_language_of_held_out_documents(spark, sf_mid):
    found = {r.doc_id: r for r in language.document_languages(spark, sf_mid).collect()}
    docs = load(spark, sf_mid, "documents").select("doc_id", "lang").collect()
    assert len(found) == len(docs)
    held = [(found[d.doc_id].lang_pred, d.lang) for d in docs if found[d.doc_id].held_out]
    assert 0.15 < len(held) / len(docs) < 0.35
    assert np.mean([a == b for a, b in held]) > 0.97


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "der die das und nicht ist ein", "de", 1), (2, "the and that with this for", "en", 1),
         (3, None, "en", 1), (4, "12 .!", None, 1), (5, "", None, 1), (None, "und die nicht", None, 1)],
        "doc_id long, text string, lang string, score int")
    model = language.train_languages(docs)
    got = {r.doc_id: (r.lang_pred, r.score == 0) for r in language.identify(docs, model).collect()}
    assert got == {1: ("de", False), 2: ("en", False), 3: ("und", True), 4: ("und", True),
                   5: ("und", True), None: ("de", False)}
    assert language.train_languages(docs.where("false")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_distant_texts_are_rejected():
    texts = ["the and that with this for are was " * 5, "of to in is it on by an " * 6] * 20
    counts = np.stack(list(language._rows(pa.array([*texts, "zzqx " * 40]))))
    model = language.fit_languages(counts[:-1], ["en"] * 40)
    assert [r[2] for r in model.classify(counts[[0, -1]])] == [False, True]


def test_training_texts_are_drawn_from_millions_of_one_language(spark):
    many = spark.range(9_000_000).selectExpr("id as doc_id", "'ab cd' as text", "'en' as lang")
    model = language.train_languages(many, sample=20)
    assert set(model.languages) == {"en"}
