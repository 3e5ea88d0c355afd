"""Topics of raw review text.

The vocabulary and the term counts of every review are ordinary aggregations;
only the topic model's own weights (vocabulary x topics) reach the driver.
"""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mlweave import tables
from mlweave.functions.ids import global_rank
from mlweave.functions.vectors import sparse_vector
from mlweave.session import new_run_dir


@F.arrow_udf(StringType())
def _composed(text: pa.Array) -> pa.Array:
    """Letters with accents as one character each, however they were typed."""
    return pa.array([t if t is None or t.isascii() else normalize("NFC", t)
                     for t in text.to_pylist()], pa.string())


def term_counts(lines: DataFrame) -> DataFrame:
    """How often each term occurs in each line: line_id, term, n.

    Terms are runs of letters in lower case; accents stay."""
    terms = F.array_remove(F.split(F.lower(_composed("value")), "\\P{L}+"), "")
    return (lines.select("line_id", F.explode(terms).alias("term"))
            .groupBy("line_id", "term").agg(F.count(F.lit(1)).alias("n")))


def review_vocabulary(counts: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Terms of at least ``min_reviews`` lines: term, n_reviews and ``index``
    from 0, the most widespread first."""
    kept = (counts.groupBy("term").agg(F.count(F.lit(1)).alias("n_reviews"))
            .where(F.col("n_reviews") >= min_reviews))
    return global_rank(kept, [F.desc("n_reviews"), F.asc("term")], "index") \
        .withColumn("index", (F.col("index") - 1).cast("int"))


def term_vectors(counts: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """Lines with at least one vocabulary term: line_id, n_terms and their
    sparse count vector.  A line's vector is no longer than the vocabulary."""
    per_line = counts.join(vocabulary.select("term", "index"), "term").groupBy("line_id").agg(
        F.sum("n").alias("n_terms"),
        F.array_sort(F.collect_list(F.struct("index", F.col("n").cast("double").alias("n"))))
        .alias("terms"))
    return per_line.select("line_id", "n_terms", sparse_vector(
        F.lit(size), F.col("terms.index"), F.col("terms.n")).alias("features"))


def review_topics_job(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                      k: int = 3, max_iter: int = 20, min_reviews: int = 5, top: int = 10,
                      seed: int = 42) -> DataFrame:
    """Fit ``k`` topics to all reviews and give each review its main topic:
    line_id, n_terms, topic, share.

    Reviews without a vocabulary term have neither topic nor share.  The ``top``
    most probable terms of every topic go to the ``topics`` table.
    """
    out_dir = out_dir or new_run_dir(spark, "review_topics")
    lines = tables.load(spark, source_dir, "text_lines").select("line_id", "value")
    term_counts(lines).write.parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    vocabulary = review_vocabulary(counts, min_reviews).persist()
    try:
        size = vocabulary.count()
        term_vectors(counts, vocabulary, size).write.parquet(f"{out_dir}/vectors")
        vectors = spark.read.parquet(f"{out_dir}/vectors")
        if size:
            model = LDA(k=k, maxIter=max_iter, optimizer="em", seed=seed).fit(vectors)
            shares = vector_to_array("topicDistribution")
            found = model.transform(vectors).select("line_id", "n_terms", shares.alias("shares"))
            model.describeTopics(top).select("topic", F.posexplode(F.arrays_zip(
                "termIndices", "termWeights")).alias("place", "t")).join(
                vocabulary, F.col("t.termIndices") == F.col("index")).select(
                "topic", (F.col("place") + 1).alias("rank"), "term",
                F.col("t.termWeights").alias("prob")).write.parquet(f"{out_dir}/topics")
        else:
            found = vectors.select("line_id", "n_terms",
                                   F.lit(None).cast("array<double>").alias("shares"))
    finally:
        vocabulary.unpersist()
    share = F.array_max("shares")
    return lines.select("line_id").join(found, "line_id", "left").select(
        "line_id", F.coalesce("n_terms", F.lit(0).cast("bigint")).alias("n_terms"),
        (F.array_position("shares", share) - 1).cast("int").alias("topic"), share.alias("share"))


# Jobs of this module that take (spark, source_dir).
JOBS = ("review_topics_job",)
