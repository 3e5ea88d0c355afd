import re

import numpy as np
import pyarrow as pa
import pytest

from mlweave.llm import shingles
from mlweave.llm.similarity_sketch import sketches


def plain_sets(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


TEXTS = ["", None, "One", "one two", "one two three", "ONE  two\tTHREE\n one two three four",
         " é Ü x ü ", "a b c a b c a b c", "trailing space ", "word", " ", " x y z"]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_sets_match_a_plain_version(width):
    flat, bounds = shingles.shingle_sets(pa.array(TEXTS), width)
    expected = [plain_sets(t, width) for t in TEXTS]
    assert np.diff(bounds).tolist() == [len(x) for x in expected]
    mine = [set(flat[bounds[i]:bounds[i + 1]].tolist()) for i in range(len(TEXTS))]
    for i, a in enumerate(expected):
        for j, b in enumerate(expected):
            assert len(a & b) == len(mine[i] & mine[j]), (TEXTS[i], TEXTS[j])


def test_texts_longer_than_a_chunk_and_slices(monkeypatch):
    monkeypatch.setattr(shingles, "_CHUNK", 64)
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["aa", "b", "Cc", "x" * 90, "dd\n"], size=n))
             for n in (3, 200, 1, 0, 40, 7)]
    flat, bounds = shingles.shingle_sets(pa.array(["skip", *texts])[1:], 3)
    assert np.diff(bounds).tolist() == [len(plain_sets(t, 3)) for t in texts]


def test_sketches_are_full_and_estimate_similarity():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    sets = [np.unique(base[:2000]), np.unique(base[1000:3000]), base[:1], base[:2]]
    bounds = np.r_[0, np.cumsum([len(x) for x in sets]), sum(map(len, sets))]
    out = sketches(np.concatenate(sets), bounds, 512)
    assert (out[:4] != np.uint64(2 ** 64 - 1)).all()
    assert (out[4] == np.uint64(2 ** 64 - 1)).all()
    assert abs((out[0] == out[1]).mean() - 1 / 3) < 0.08
    assert abs((out[2] == out[3]).mean() - 1 / 2) < 0.12
