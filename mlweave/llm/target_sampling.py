"""Drawing documents that look like a target: importance resampling on hashed
word features.

A document's features are its runs of one to ``width`` consecutive words, each
hashed to a bucket.  A bucket's gain is the log ratio of its share in the target
texts to its share in the documents.  A document scores the mean gain of its
features plus Gumbel noise drawn from its id, and the highest scores are taken,
which samples without replacement in proportion to the importance weights.

Newlines separate words, so texts are cut into lines first.  Corpora repeat many
lines (licences, menus, boilerplate); every distinct line's features are
computed once and count as often as the line occurs.  Runs that cross from one
line into the next belong to no line and are added document by document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mlweave.functions.ids import global_rank
from mlweave.llm.staging import staged
from mlweave.tables import load

BUCKETS = 10_000
FREQUENT = 1024
"""Lines with more than one in so many occurrences are joined by broadcast;
there are always fewer than this."""

# Words are runs of digits, small letters and everything beyond ASCII; capital
# letters A to Z count as small ones and all else separates.
_FOLD = bytearray(b" " * 256)
for _byte in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _FOLD[_byte] = _byte
_FOLD[65:91] = _FOLD[97:123]
_FOLD[10] = 10


def line_features(line: bytes, width: int) -> tuple[int, list[bytes]]:
    """Number of words and all runs of one to ``width`` words of one line."""
    words = line.translate(_FOLD).split()
    runs = list(words)
    for size in range(2, width + 1):
        runs += [b" ".join(words[at:at + size]) for at in range(len(words) - size + 1)]
    return len(words), runs


def crossing_features(lines: list[bytes], width: int) -> list[bytes]:
    """Runs of two to ``width`` words that begin in one line and end in another.

    Only the first and last ``width - 1`` words of a line can take part.
    """
    edge = width - 1
    if not edge or len(lines) < 2:
        return []
    words: list[bytes] = []
    where: list[int] = []
    for number, line in enumerate(lines):
        own = line.translate(_FOLD).split()
        if len(own) > 2 * edge:
            own = own[:edge] + own[-edge:]
        words += own
        where += [number] * len(own)
    return [b" ".join(words[at:at + size]) for size in range(2, width + 1)
            for at in range(len(words) - size + 1) if where[at] != where[at + size - 1]]


def _buckets(runs: list[bytes], buckets: int) -> np.ndarray:
    return (np.fromiter(map(crc32, runs), np.uint32, len(runs)) % buckets).astype(np.int32)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate([np.empty(0, np.int32), *arrays])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _mapped(df: DataFrame, one: Callable[[pa.RecordBatch], list[pa.Array]], schema: str,
            rows: int = 512) -> DataFrame:
    """Apply ``one`` to at most ``rows`` rows at a time."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield pa.record_batch(one(batch.slice(at, rows)), names=names)
    return df.mapInArrow(run, schema)


@dataclass
class LineTables:
    """Texts taken apart: ``texts`` (``row, id, keys, crossing``) lists every
    text's lines by digest and the buckets of its crossing runs; ``lines``
    (``key, times, words, buckets``) holds each distinct line once."""

    texts: DataFrame
    lines: DataFrame

    def counts(self, buckets: int) -> np.ndarray:
        """How many features fall in each bucket; ``buckets`` numbers reach
        the driver."""
        parts = self.lines.select(F.explode("buckets").alias("bucket"), "times").unionByName(
            self.texts.select(F.explode("crossing").alias("bucket"),
                              F.lit(1).cast("long").alias("times")))
        out = np.zeros(buckets)
        for row in parts.groupBy("bucket").agg(F.sum("times").alias("n")).collect():
            out[row.bucket] = row.n
        return out


def taken_apart(table: DataFrame, id_col: str, text_col: str, width: int,
                buckets: int) -> LineTables:
    """Cut the texts of ``table`` into lines; null texts count as empty."""
    def text_rows(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, crossing = [], []
        for text in batch["text"].cast(pa.large_binary()).to_pylist():
            lines = text.split(b"\n")
            keys.append([hashlib.md5(x, usedforsecurity=False).digest() for x in lines])
            crossing.append(_buckets(crossing_features(lines, width), buckets))
        return [batch["row"], batch["id"], pa.array(keys, pa.list_(pa.binary())),
                _lists(crossing)]

    def line_rows(batch: pa.RecordBatch) -> list[pa.Array]:
        keys, words, found = [], [], []
        for line in batch["line"].cast(pa.large_binary()).to_pylist():
            n, runs = line_features(line, width)
            keys.append(hashlib.md5(line, usedforsecurity=False).digest())
            words.append(n)
            found.append(_buckets(runs, buckets))
        return [pa.array(keys, pa.binary()), batch["times"], pa.array(words, pa.int64()),
                _lists(found)]

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    texts = _mapped(table.select(F.monotonically_increasing_id().alias("row"),
                                 F.col(f"`{id_col}`").cast("long").alias("id"), text),
                    text_rows, "row long, id long, keys array<binary>, crossing array<int>")
    lines = (table.select(F.explode(F.split(text, "\n")).alias("line"))
             .groupBy("line").agg(F.count("*").alias("times")))
    return LineTables(staged(texts, "texts-by-line"), staged(
        _mapped(lines, line_rows, "key binary, times long, words long, buckets array<int>"),
        "distinct-lines"))


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the target's share to the source's share of every bucket,
    in whole thousandths, with one count added to each."""
    n, source_total, target_total = len(source), source.sum(), target.sum()
    return np.array([math.floor(1000 * math.log((t + 1) * (source_total + n)
                                                / ((s + 1) * (target_total + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(df: DataFrame, column: str, gains: np.ndarray, keep: str) -> DataFrame:
    """Replace a list of buckets by its length ``n`` and the sum of its gains;
    the columns of ``keep`` (a schema) stay."""
    kept = [part.split()[0] for part in keep.split(", ")]

    def one(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch[column]
        ends = lists.offsets.to_numpy()
        sums = np.concatenate([[0], np.cumsum(gains[lists.values.to_numpy()])])
        return [*[batch[c] for c in kept], pa.array(np.diff(ends).astype(np.int64)),
                pa.array(np.diff(sums[ends]))]
    return _mapped(df.select(*kept, column), one, f"{keep}, n long, gain long")


def target_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", target_text_col: str = "text", width: int = 1,
                   buckets: int = BUCKETS) -> DataFrame:
    """How much every document looks like the target texts: ``row, doc_id,
    n_words, n_features, weight``.

    ``weight`` is the floored mean gain of the features in thousandths, 0
    without any.  Each row of ``docs`` gives one row, also where ids repeat or
    are null; ``row`` tells them apart.  Null texts count as empty, and other
    columns of ``docs`` are ignored.
    """
    source = taken_apart(docs, id_col, text_col, width, buckets)
    wanted = taken_apart(target.withColumn("_no", F.lit(0)), "_no", target_text_col, width, buckets)
    gains = bucket_gains(source.counts(buckets), wanted.counts(buckets))

    total = source.lines.agg(F.sum("times")).first()[0] or 0
    weighed = staged(_weighed(source.lines, "buckets", gains, "key binary, times long, words long"),
                     "weighed-lines")
    often = F.col("times") * FREQUENT > F.lit(total)
    hot = F.broadcast(weighed.where(often).drop("times"))
    uses = source.texts.select("row", "id", F.explode("keys").alias("key"))
    parts = uses.join(hot, "key").unionByName(
        uses.join(hot.select("key"), "key", "left_anti")
        .join(weighed.where(~often).drop("times"), "key")).drop("key")
    if width > 1:
        parts = parts.unionByName(_weighed(
            source.texts, "crossing", gains, "row long, id long")
            .withColumn("words", F.lit(0).cast("long")))
    sums = parts.groupBy("row", "id").agg(F.sum("words").alias("n_words"),
                                          F.sum("n").alias("n_features"),
                                          F.sum("gain").alias("gain"))
    mean = F.expr("case when n_features = 0 then 0 "
                  "else (gain - pmod(gain, n_features)) div n_features end")
    return sums.select("row", F.col("id").alias("doc_id"), "n_words", "n_features",
                       mean.alias("weight"))


def resample(weights: DataFrame, percent: int = 10, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words,
    in proportion to their weights: ``doc_id, n_features, weight, score, rank``.

    The noise comes from the seed and the id (a null id counts as empty text),
    so a draw can be repeated.  ``rank`` counts from 1 by falling score, ties to
    smaller ids, and is null for documents that are not drawn.
    """
    ticket = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(ticket, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = staged(weights.withColumn("score", F.col("weight") + noise), "scored")
    open_rows = scored.where(F.col("n_words") >= least_words)
    quota = open_rows.count() * percent // 100
    ranked = global_rank(open_rows, [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")])
    out = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank").cast("long")))
    return out.unionByName(scored.where(F.col("n_words") < least_words)
                           .withColumn("rank", F.lit(None).cast("long"))) \
        .select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the ``documents`` table, drawn to resemble the ``benchmark``
    texts, with the score of every document: the mix to train on when the
    benchmark's kind of text matters."""
    return resample(target_weights(load(spark, source_dir, "documents"),
                                   load(spark, source_dir, "benchmark")))
