import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mlweave.llm.length_packing import plan_packing
from mlweave.llm.packing import WordEncoder, pack_documents, tokenizer_file
from mlweave.tables import load


@pytest.mark.parametrize("seed,count,low,high", [
    (1, 40, 1, 100), (2, 3000, 1, 100), (3, 5000, 30, 60), (4, 1, 100, 101), (5, 900, 51, 90)])
def test_plan_holds_every_piece_and_is_near_the_bound(seed, count, low, high):
    lengths = np.random.default_rng(seed).integers(low, high, count)
    plan = plan_packing(Counter(lengths.tolist()), 100)
    held = Counter()
    for parts, copies in zip(plan.configurations, plan.copies, strict=True):
        assert sum(parts) <= 100
        for part in parts:
            held[part] += copies
    assert held == Counter(lengths.tolist())
    # Where every piece is longer than half a sequence, each needs its own.
    fewest = count if low > 50 else math.ceil(plan.bound - 1e-6)
    assert fewest <= sum(plan.copies) <= 1.04 * fewest + 2


def test_impossible_lengths_are_refused():
    assert plan_packing({}, 10).copies == []
    with pytest.raises(ValueError):
        plan_packing({11: 1}, 10)


def check_packing(rows, docs, capacity, library):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert set(by_doc) == {d.doc_id for d in docs}
    for doc in docs:
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 1]
        for k, r in enumerate(sorted(by_doc[doc.doc_id], key=lambda r: r.piece)):
            own = np.array(ids[k * capacity:(k + 1) * capacity], "<u4")
            assert (r.piece, r.start, r.length) == (k, k * capacity, len(own))
            assert r.ids_crc32 == zlib.crc32(own.tobytes())
        assert sum(r.length for r in by_doc[doc.doc_id]) == len(ids)
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence), sum(r.length for r in rows)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_whole_table(spark, sf_small, library):
    docs = load(spark, sf_small, "documents").repartition(5)
    rows = pack_documents(docs, tokenizer_file()).collect()
    sequences, tokens = check_packing(rows, docs.select("doc_id", "text").collect(), 4096, library)
    assert sequences <= math.ceil(tokens / 4096) + 1


def test_odd_rows(spark, library):
    texts = ["", None, "one", "One  two\n\tthree. it's 42%", "x" * 500, "word " * 300, "ß É é",
             "<|endoftext|> a"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, length int")
    rows = pack_documents(docs, tokenizer_file(), capacity=64, keep_ids=True).collect()
    check_packing(rows, docs.collect(), 64, library)
    assert all(zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    repeated = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert pack_documents(repeated, tokenizer_file()).count() == 3
    assert pack_documents(docs.where("false"), tokenizer_file()).count() == 0


def test_words_are_encoded_as_in_their_text(library):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    texts = ["İstanbul ΣΑΣ ΑΣ. éÉ", "a\x1cb\x85c d 'S 's don't", " lead  trail ", "12 345,6",
             "straße, über; niño... ÀÉ,ÿ! a÷b e\u0301te, thonlyingnt?!",
             " ".join(f"be{chr(letter)}{chr(sign)}{chr(sign)}) {chr(letter)}{chr(sign)}x"
                      for letter in range(0xC0, 0x100) for sign in range(0x21, 0x7F))]
    for text, ids in zip(texts, encoder.encode_all([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(
            text, add_special_tokens=False).ids
