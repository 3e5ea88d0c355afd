import numpy as np
import pytest

from mlweave.llm.hard_negatives import (hard_negatives, joined, quantised_labels, residue_primes,
                                        residues)


def by_hand(rows, anchors, positives=5, negatives=10, low=30, high=90):
    out = set()
    for a, label, vector in anchors:
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other)
                        for i, other, v in rows if i != a and len(v) == len(vector))
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label
                   and low * -score <= 100 * -s[0] <= high * -score]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("width, size", [(1, 10 ** 6), (64, 256), (700, 5000)])
def test_products_modulo_primes_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = rng.integers(-size, size + 1, (2, 30, width))
    a[0], b[0], b[1] = size, size, -size
    primes = residue_primes(width, width * size * size)
    got = joined([residues(a, p) @ residues(b, p).T for p in primes], primes)
    assert (got == a @ b.T).all()


def test_matches_brute_force_with_ties_and_repeats(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-200, 200, (4, 6))
    rows = [(i, i % 4 if i % 5 else (i + 1) % 4,
             (centres[i % 4] + rng.integers(-90, 90, 6)).tolist()) for i in range(150)]
    rows += [(i, i % 3, [100, 0, 0, 50, 0, 1]) for i in range(200, 260)]
    rows += [(300, 0, [7, 9]), (301, 0, [8, 9]), (302, 1, [4, 5]), (303, 1, [0] * 6)]
    odd = [(None, 0, [1] * 6), (400, None, [1] * 6), (401, 0, None), (402, 0, [])]
    table = spark.createDataFrame([*rows, rows[3], rows[20], *odd],
                                  "id long, label long, vector array<long>")
    anchors = [r for r in rows if r[0] % 10 == 0]
    want = by_hand(rows, anchors)
    for block in (1 << 16, 32):
        got = hard_negatives(table, table.where("id % 10 = 0"), block=block).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want
    assert hard_negatives(table, table.where("false")).count() == 0
    assert hard_negatives(table.where("false"), table.where("false")).count() == 0


def test_quantised_labels_leave_out_odd_rows(spark):
    table = spark.createDataFrame(
        [(1, [0.5, -0.001], 3, "x"), (2, [1.0, None], 1, "x"), (3, [float("nan")], 1, "x"),
         (4, None, 1, "x"), (5, [1.0], None, "x"), (6, [float("inf")], 1, "x")],
        "vec_id long, embedding array<float>, label int, id string")
    assert [tuple(r) for r in quantised_labels(table).collect()] == [(1, 3, [128, -1])]
