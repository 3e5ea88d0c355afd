"""Quality rules for documents, in column expressions only.

Counting rules catch texts that are too short or repeat themselves.  The other
texts are judged by a log-likelihood ratio: runs of words are hashed to buckets,
and two multinomials over the buckets are estimated, one on trusted texts and one
on the whole corpus.  The mean log ratio of a text's runs says whether it reads
like the trusted texts; a text below the threshold is dropped.

The corpus is read twice, once to count buckets and once to judge every text.
Each text is judged where it is read, so no text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mlweave.tables import load

BUCKETS = 1 << 16
TRUSTED = 20_000
"""At most so many labelled texts stand for the trusted kind."""
WIDTH = 1
"""Most words in a run; pairs tell a few more texts apart and take half as much time
again."""
PRIOR = 3
"""Both multinomials start from so many features in every bucket, so that rare
words say little."""
THRESHOLD = -0.2
"""Lowest mean log ratio of a text that stays."""

_SPACES = " \t\n\x0b\x0c\r"
_WORD = "[^\\x20\\x09-\\x0D]"


def _text(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`"), F.lit(""))


def _spaces_as(mark: str, characters: str = _SPACES) -> Column:
    """The text with every white space character replaced."""
    out = F.col("text")
    for space in characters:
        out = F.replace(out, F.lit(space), F.lit(mark))
    return out


def _with_hashes(texts: DataFrame) -> DataFrame:
    """Add ``words``, the hashes of all words in order."""
    words = F.array_remove(F.split(_spaces_as(" ", _SPACES[1:]), " "), "")
    return texts.withColumn("words", F.transform(words, lambda word: F.xxhash64(word)))


def _runs(size: int) -> Column:
    """Hashes of all runs of ``size`` consecutive words."""
    runs = F.transform("words", lambda word, at: F.xxhash64(
        word, *[F.get("words", at + k) for k in range(1, size)]))
    return F.slice(runs, F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(0)))


def _features(width: int) -> Column:
    """Hashes of all runs of one to ``width`` words."""
    return F.concat(F.col("words"), *[_runs(size) for size in range(2, width + 1)])


def fit_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
              text_col: str = "text", buckets: int = BUCKETS, width: int = WIDTH,
              sample: int = TRUSTED) -> list[int]:
    """Log ratio of every bucket in whole thousandths.

    ``trusted`` holds the ids of trusted documents; at most ``sample`` of them,
    chosen by a hash of the id, are used.  The corpus counts cover all of
    ``docs``.  One number for each bucket reaches the driver.
    """
    ids = trusted.select(F.col(f"`{id_col}`").alias("trusted_id")).where(
        "trusted_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(sample)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), _text(text_col).alias("text"))
    marked = texts.join(F.broadcast(ids), F.col("id") == F.col("trusted_id"), "left")
    counts = (_with_hashes(marked)
              .select(F.explode(_features(width)).alias("hash"),
                      F.col("trusted_id").isNotNull().alias("good"))
              .groupBy(F.pmod("hash", F.lit(buckets)).alias("bucket"))
              .agg(F.count("*").alias("seen"), F.count_if("good").alias("good"))
              .collect())
    share = sum(row.good for row in counts) / max(1, sum(row.seen for row in counts))
    out = [0] * buckets
    for row in counts:
        out[row.bucket] = round(1000 * math.log((row.good + PRIOR) / (row.seen * share + PRIOR)))
    return out


def _repeated_words() -> Column:
    """How many words lie in a run of three words that the text holds at least
    twice, from ``runs``: the hash and place of every run, sorted."""
    def same(run: Column, other: Column) -> Column:
        return F.coalesce(run["hash"] == other["hash"], F.lit(False))

    again = F.filter("runs", lambda run, at: same(run, F.get("runs", at - 1))
                     | same(run, F.get("runs", at + 1)))
    places = F.sort_array(F.transform(again, lambda run: run["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(places, start, lambda done, at: F.struct(
        (done["words"] + F.least(F.lit(3), at - done["last"])).alias("words"),
        at.alias("last")), lambda done: done["words"].cast("long"))


def quality_report(docs: DataFrame, ratios: list[int], id_col: str = "doc_id",
                   text_col: str = "text", width: int = WIDTH, threshold: float = THRESHOLD,
                   least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Counts and verdict of every text: ``doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, score, kept``.

    Words are runs without white space.  ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier one and ``n_repeat_words`` the words in runs of
    three that occur at least twice.  Texts with under ``least_words`` words or
    over ``most_repeated`` percent of repeated words fail at once.  ``score`` is
    the mean log ratio, 0 without words.

    Every row is judged by itself, so repeated rows get equal verdicts; a null
    text counts as empty, and other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), _text(text_col).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<int>")
    total = F.aggregate(_features(width), F.lit(0).cast("long"), lambda done, run: done + F.get(
        table, F.pmod(run, F.lit(len(ratios))).cast("int")))
    n = F.size("words")
    n_features = sum((F.greatest(n - k, F.lit(0)) for k in range(width)), F.lit(0))
    runs = F.sort_array(F.transform(_runs(3), lambda run, at: F.struct(
        run.alias("hash"), at.alias("place"))))
    counted = (_with_hashes(texts.withColumn("lines", lines))
               .select("doc_id", n.cast("long").alias("n_words"),
                       F.char_length(_spaces_as("")).cast("long").alias("word_chars"),
                       F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
                       .alias("n_dup_lines"),
                       (total / F.greatest(n_features, F.lit(1)) / 1000).alias("score"),
                       runs.alias("runs")))
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (counted.withColumn("n_repeat_words", _repeated_words())
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "score",
                    (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which rows of the whole ``documents`` table are fit for training, with
    the counts behind each verdict; texts labelled good are the trusted ones."""
    docs = load(spark, source_dir, "documents")
    trusted = load(spark, source_dir, "labels").where("quality = 1").select("doc_id")
    return quality_report(docs, fit_ratio(docs, trusted))
