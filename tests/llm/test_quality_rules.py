import re
from collections import Counter

import numpy as np
import pytest

from mlweave.llm.quality_rules import document_quality, fit_ratio, quality_report
from mlweave.tables import load

WORD = re.compile("[^\x20\x09-\x0D]+")


def counts_by_hand(text):
    words = WORD.findall(text or "")
    found = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(found)
    again = {i + k for i, run in enumerate(found) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def report(rows):
    return {r[0]: tuple(r)[1:7] for r in rows}


def test_counts_equal_plain_python(spark):
    texts = ["", None, " \n\t ", "one", "a b", "a b c", "a a a a", "a b c a b c", "x y a b c z a b c",
             "same line\nsame line\n \n \nsame line ", "ä#ö*|<> b\r\nc\x0bd", "tail \n",
             " ".join(f"w{i}" for i in range(60)), "again and again " * 30, "n " * 20_000,
             " ".join(f"w{i % 31}" for i in range(49)), " em space 𝔘x"]
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, words int, lines string")
    got = report(quality_report(docs, [0] * 8).collect())
    assert got == {i: counts_by_hand(t) for i, t in enumerate(texts)}
    assert quality_report(docs.where("false"), [0] * 8).count() == 0


@pytest.mark.parametrize("width", [1, 2])
def test_scores_tell_noise_from_trusted_texts(spark, width):
    rng = np.random.default_rng(5)
    # Made-up texts: the even ones of plain words, the odd ones with signs added.
    texts = [(i, " ".join(f"w{k}{'#$' * (i % 2)}" for k in rng.zipf(1.4, 80) % 500))
             for i in range(400)]
    docs = spark.createDataFrame([*texts, (None, None)], "doc_id long, text string")
    trusted = docs.where("doc_id < 200 and doc_id % 2 = 0").select("doc_id")
    ratios = fit_ratio(docs, trusted, buckets=4096, width=width)
    kept = {r.doc_id: r.kept for r in quality_report(docs, ratios, width=width).collect()
            if r.doc_id is not None and not r.base_failed}
    fresh = {i: k for i, k in kept.items() if i >= 200}
    assert sum(k == (i % 2 == 0) for i, k in fresh.items()) > 0.95 * len(fresh) > 150
    assert set(fit_ratio(docs, trusted.where("false"), buckets=16)) == {0}


def test_whole_table_keeps_good_texts(spark, sf_mid):
    rows = document_quality(spark, sf_mid).collect()
    texts = {r.doc_id: r.text for r in load(spark, sf_mid, "documents").collect()}
    assert report(rows) == {i: counts_by_hand(t) for i, t in texts.items()}
    labels = {r.doc_id: r.quality for r in load(spark, sf_mid, "labels").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in rows if r.doc_id in labels and not r.base_failed]
    assert all(kept for good, kept in judged if good)
    assert not any(kept for good, kept in judged if not good)
