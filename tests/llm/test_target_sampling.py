import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from mlweave.llm.target_sampling import documents_like_benchmark, resample, target_weights

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs(text, width):
    words = WORD.findall((text or "").translate(SMALL))
    return words, [" ".join(words[i:i + n]) for n in range(1, width + 1)
                   for i in range(len(words) - n + 1)]


def weights_by_hand(texts, targets, width, buckets):
    def counted(many):
        return Counter(crc32(f.encode()) % buckets for t in many for f in runs(t, width)[1])
    s, t = counted(texts), counted(targets)
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets)
                                        / ((s[b] + 1) * (t.total() + buckets))))
             for b in range(buckets)]
    out = []
    for text in texts:
        words, features = runs(text, width)
        total = sum(gains[crc32(f.encode()) % buckets] for f in features)
        out.append((len(words), len(features), total // len(features) if features else 0))
    return out


def test_lines_count_once_and_runs_cross_them(spark):
    licence = "All rights reserved\nno warranty of any kind"
    texts = [licence] * 40 + ["One line", "a\n\nb\nc\n\nd e f g h", "", None, "\n\n", "ÄÖ ä9 É-é",
                              "x\n" * 500, "word " * 3000 + "\nend", licence + "\nand more\n"]
    targets = ["any kind of warranty", "c d e", None]
    docs = spark.createDataFrame(
        [(i // 2 if i < 8 else None if i == 9 else i, t, "x", i) for i, t in enumerate(texts)],
        "doc_id long, text string, n_words string, row int").repartition(3)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    for width in (1, 3):
        got = target_weights(docs, target, width=width, buckets=97).collect()
        want = weights_by_hand(texts, targets, width, 97)
        assert Counter((r.n_words, r.n_features, r.weight) for r in got) == Counter(want)
        assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    assert target_weights(docs.where("false"), target).count() == 0


def test_draw_takes_the_highest_scores(spark):
    rows = [(i, i, 20 + i % 2, 20, 10 * (i % 7)) for i in range(200)] + [(900, 900, 5, 5, 10 ** 6)]
    weights = spark.createDataFrame(
        rows, "row long, doc_id long, n_words long, n_features long, weight long")
    got = {r.doc_id: r for r in resample(weights, percent=15).collect()}
    scores = {}
    for _, i, _, _, w in rows:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = w + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    assert {i: r.score for i, r in got.items()} == scores
    order = sorted((i for i in scores if i != 900), key=lambda i: (-scores[i], i))
    assert [got[i]["rank"] for i in order] == [*range(1, 31), *[None] * 170]
    assert got[900]["rank"] is None


def test_whole_table_prefers_the_target(spark, sf_mid):
    got = documents_like_benchmark(spark, sf_mid).agg(
        F.count("*"), F.count("rank"), F.avg("weight"),
        F.avg(F.when(F.col("rank").isNotNull(), F.col("weight")))).first()
    assert got[0] == 1000 and 0 < got[1] <= 100 and got[3] > got[2]
