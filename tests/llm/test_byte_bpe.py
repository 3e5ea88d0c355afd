"""The encoder against the tiktoken library, and exact round trips."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from mlweave.llm.byte_bpe import (PATTERN, RANKS_FILE, Codec, PerfectHash,
                                  encode_texts, read_ranks, round_trip)
from mlweave.tables import load


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return Codec(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={t: k for k, t in enumerate(codec.tokens)})


def test_perfect_hash_gives_each_key_a_slot():
    keys = [str(k).encode() for k in range(5000)]
    table = PerfectHash(keys)
    assert sorted(table.slots) == list(range(5000))
    assert [table.key_index(k) for k in keys] == list(range(5000))


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_any_text_matches_the_library(codec, library, text):
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_long_words_and_texts(codec, library, monkeypatch):
    texts = ["ab" * 3000, "aaaa" * 999 + " 0" * 50, "x  y\n\n z " * 400, "a b\n c \n d", " a", "  b c", "a\t b", "a\n\n b\n", "é" * 777]
    monkeypatch.setattr("mlweave.llm.byte_bpe._AT_ONCE", 7)
    for text in texts:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_whole_table(spark, sf_small, ranks_path, library):
    docs = load(spark, sf_small, "documents")
    got = {r.doc_id: r for r in round_trip(docs, ranks_path).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert len(got) == len(rows)
    for row in rows:
        ids = np.array(library.encode_ordinary(row.text or ""), "<u4").tobytes()
        mine = got[row.doc_id]
        assert (mine.n_tokens, mine.ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert mine.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_nulls_empty_texts_and_other_columns(spark, ranks_path):
    docs = spark.createDataFrame([(1, None, 5), (None, "", 6), (3, "hi", None)],
                                 "doc_id long, text string, ids int")
    got = {r.doc_id: len(r.ids) for r in encode_texts(docs, ranks_path).collect()}
    assert got == {1: 0, None: 0, 3: 4}
    assert encode_texts(docs.where("false"), ranks_path).count() == 0
