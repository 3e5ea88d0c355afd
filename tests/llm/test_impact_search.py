import math

import numpy as np
import pytest

from mlweave.llm.impact_search import ImpactIndex, nearest_embeddings, quantised, top_k
from mlweave.tables import load


def brute(vectors, queries, k):
    out = set()
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i)
                        for i, b in vectors if i != q and len(a) == len(b))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("block", [16, 1024])
def test_matches_brute_force_with_ties_and_repeats(spark, block):
    rng = np.random.default_rng(3)
    data = [(i, rng.integers(-300, 300, 8).tolist()) for i in range(120)]
    data += [(i, [5, -5, 0, 0, 1, 0, 0, 9]) for i in range(200, 260)]
    data += [(300, [1, 2]), (301, [3, 4]), (302, [0] * 8)]
    table = spark.createDataFrame([*data, (None, [1] * 8), (900, None), (901, [])],
                                  "id long, vector array<long>")
    queries = [d for d in data if d[0] % 10 == 0]
    assert rows(top_k(table, table.where("id % 10 = 0"), 10, block)) == brute(data, queries, 10)
    assert top_k(table.where("false"), table).count() == 0


def test_stops_early_only_with_proof():
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 200, (20, 32))
    vectors = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(0, 9, (1000, 32))).astype(int)
    index = ImpactIndex(vectors)
    can = index.possible(vectors[::100], 10, np.zeros((10, 1000), bool))
    assert can.sum() < 2000
    exact = vectors[::100] @ vectors.T
    for row, members in zip(exact, can, strict=True):
        assert members[row >= np.sort(row)[-10]].all()


def test_few_given_vectors_are_scored_in_full(spark, data_dir):
    rows = quantised(load(spark, f"{data_dir}/sf0.1", "embeddings"), "vec_id", "embedding")
    vectors = np.array([r.vector for r in rows.collect()])
    barred = np.zeros((20, len(vectors)), bool)
    can = ImpactIndex(vectors).possible(vectors[:20], 10, barred)
    assert can.sum(axis=1).max() < len(vectors) / 10


def test_repeated_ids_count_once(spark):
    data = [(i, [i % 7, 5 - i % 3]) for i in range(40)]
    table = spark.createDataFrame([*data, *data, (3, [9, 9]), (10, [8, 8])],
                                  "id long, vector array<long>")
    queries = table.where("id % 10 = 0")
    assert rows(top_k(table, queries, 5)) == brute(data, [d for d in data if d[0] % 10 == 0], 5)


def test_whole_table_and_odd_components(spark, sf_small):
    table = load(spark, sf_small, "embeddings")
    data = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in table.collect()
            if r.embedding is not None]
    assert rows(nearest_embeddings(spark, sf_small)) == brute(
        data, [d for d in data if d[0] % 100 == 0], 10)
    odd = spark.createDataFrame([(1, [1.0, None]), (2, [float("nan")]), (3, None), (4, [-0.5]),
                                 (5, [float("inf")])], "i long, v array<double>")
    assert rows(quantised(odd, "i", "v").selectExpr("id", "vector[0]")) == {(4, -512)}
