"""Exact and near deduplication against brute-force versions on small rows."""

import hashlib
import re

import numpy as np
import pytest

from mlweave.llm.components import connected_components
from mlweave.llm.exact_dedup import drop_duplicates, duplicate_report
from mlweave.llm.near_dedup import (drop_near_duplicates, near_duplicates,
                                    spanning_links)
from mlweave.tables import load

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def solid(text):
    return SPACE.sub("", text or "")


ROWS = [(1, "a b c", "x"), (2, "abc", "x"), (3, "a  b c", None), (4, None, "y"),
        (5, "", "y"), (6, "  ", "y"), (7, "ä b\n", "z"), (8, "äb", "z"), (9, "a bc", "z"),
        (10, "a  b c", "x"), (None, "alone", None)]


def expected_groups(rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(solid(text), []).append((-len(text or ""), i is None, i))
    return {k: (min(v)[2], len(v)) for k, v in groups.items()}


@pytest.mark.parametrize("frequent", [1, 256])
def test_exact_report_matches_plain_grouping(spark, frequent):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string")
    got = {r.doc_id: r for r in duplicate_report(docs, frequent=frequent).collect()}
    groups = expected_groups(ROWS)
    assert len(got) == len(ROWS)
    for i, text, _ in ROWS:
        keep, size = groups[solid(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, size, keep == i)
        assert got[i].text_sha256 == hashlib.sha256(solid(text).encode()).hexdigest()
    left = drop_duplicates(docs, frequent=frequent)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {k for k, _ in groups.values()}


def test_exact_report_of_the_whole_table(spark, sf_small):
    docs = load(spark, sf_small, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    groups = expected_groups(rows)
    want = {(i, *groups[solid(t)]) for i, t in rows}
    assert {(r.doc_id, r.keep_id, r.group_size) for r in duplicate_report(docs).collect()} == want


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a")] * 3 + [(2, "a")], "doc_id long, text string")
    assert [tuple(r) for r in drop_duplicates(docs).collect()] == [(1, "a")]


def shingles(text, width):
    words = [w for w in SPACE.split("".join(c.lower() if "A" <= c <= "Z" else c
                                            for c in text or "")) if w]
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def brute_components(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(a), top(i)) for i, a in sets}


def edited_texts(seed, count):
    """Chains of word edits, so that groups hold together only through
    others, with exact copies among them."""
    rng = np.random.default_rng(seed)
    texts = []
    while len(texts) < count:
        words = [f"w{x}" for x in rng.integers(0, 500, int(rng.integers(1, 160)))]
        for _ in range(int(rng.integers(1, 40))):
            texts.append(" ".join(words))
            if rng.random() < 0.7:
                words[int(rng.integers(len(words)))] = f"n{rng.integers(9999)}"
    order = rng.permutation(len(texts))
    return [(int(i) * 3, texts[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, width, percent):
    rows = edited_texts(width, 400) + [(5000, None), (5001, ""), (5002, " \n"), (5003, "Hi"),
                                       (5004, "hi "), (5005, "hi you")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates(docs, width=width, percent=percent).collect()}
    assert got == brute_components(rows, width, percent)


def test_large_families_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr("mlweave.llm.near_dedup.BLOCK_DOCS", 7)
    rows = edited_texts(9, 200)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates(docs, width=3, percent=85).collect()}
    assert got == brute_components(rows, 3, 85)


def test_near_duplicates_of_the_whole_table(spark, sf_small):
    docs = load(spark, sf_small, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicates(docs, width=3, percent=85).collect()}
    assert got == brute_components(rows, 3, 85)


def test_filter_keeps_columns_and_rows_without_id(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame(
        [(None, text, 1), (4, text, 2), (3, text + " more", 3), (8, None, 4)],
        "doc_id long, text string, component_id int")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.component_id for r in left.collect()) == [1, 3, 4]
    assert drop_near_duplicates(docs.where("false")).count() == 0
    assert duplicate_report(docs.where("false")).count() == 0


def test_spanning_links_join_what_belongs_together():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 5, 10, 500)]
    ids = np.array([1, 2, 3, 4])
    assert len(spanning_links(ids, np.zeros(4, int), sets, 80)) == 2
    assert spanning_links(ids, np.array([0, 0, 1, 1]), sets, 80) == [(1, 3), (2, 3)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).selectExpr("id as a", "id + 1 as b")
    other = spark.createDataFrame([(1000, 900), (900, 1000), (7, 7), (None, 3)], "a long, b long")
    got = {r.id: r.component_id for r in connected_components(chain.union(other)).collect()}
    assert got == {**dict.fromkeys(range(1, 301), 1), 900: 900, 1000: 900}


def test_columns_of_any_name_stay_as_they_are(spark):
    names = ["digest", "order", "place", "winner", "row", "gone", "_gone", "_digest"]
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(i, t, *[f"{n}{i}" for n in names]) for i, t in enumerate([text, text + " ", "else", None])],
        "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    for drop, kept in ((drop_duplicates, {1, 2, 3}), (drop_near_duplicates, {0, 2, 3})):
        out = drop(docs)
        assert out.columns == docs.columns
        assert set(out.collect()) == {r for r in docs.collect() if r.doc_id in kept}
