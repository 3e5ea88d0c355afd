"""Text jobs: term totals and topic models over term-count documents, and
word vectors over review text.

Topic-term weights (vocabulary x topics) and word-vector lookups are model
parameters bounded by the vocabulary; corpus statistics are aggregations on
the executors.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlweave.functions.ids import global_rank
from mlweave.functions.vectors import dense_vector, dot
from mlweave.plans import loaders
from mlweave.session import new_run_dir, work_root
from mlweave.sinks import models as model_io

# Word2Vec training partitions.  They change the vectors, so the number follows
# from the corpus alone, not from the cluster: this many, and more if each would
# get more lines than the second number.
WORD2VEC_PARTITIONS = 4
WORD2VEC_LINES = 120_000


# ------------------------------------------------------------ term counts

def term_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vocabulary term: total count, documents using it, and the number
    of valid documents (every valid document has one count per term)."""
    docs = loaders.load_term_count_docs(spark, source_dir)
    per_term = docs.select(F.posexplode("counts").alias("term", "c"))
    return per_term.groupBy("term").agg(
        F.sum("c").alias("total_count"),
        F.count_if(F.col("c") > 0).alias("n_docs"),
        F.count(F.lit(1)).alias("n_docs_all")).select(
        F.col("term").cast("int").alias("term"), "total_count", "n_docs",
        "n_docs_all")


def fit_lda(docs: DataFrame, k: int = 3, max_iter: int = 20, seed: int = 42):
    """Topic model by expectation-maximisation with default priors."""
    work_root(docs.sparkSession)  # EM checkpoints its graph every 10 steps
    corpus = docs.select("doc_id", dense_vector(F.col("counts")).alias("features"))
    return LDA(k=k, maxIter=max_iter, optimizer="em", seed=seed,
               featuresCol="features").fit(corpus)


def _topic_weights(spark: SparkSession, model) -> DataFrame:
    matrix = model.topicsMatrix().toArray()
    rows = [(t, term, float(matrix[term, t]))
            for term in range(matrix.shape[0]) for t in range(matrix.shape[1])]
    return spark.createDataFrame(rows, "topic int, term int, weight double")


def lda_job(spark: SparkSession, source_dir: str, out_dir: str | None = None,
            k: int = 3) -> DataFrame:
    """Three-topic EM topic model: expected count of each term in each topic;
    the topic count and vocabulary size go to the metrics table."""
    out_dir = out_dir or new_run_dir(spark, "lda")
    docs = loaders.load_term_count_docs(spark, source_dir).persist()
    try:
        model = fit_lda(docs, k)
        spark.createDataFrame([(model.getK(), model.vocabSize())],
                              "k int, vocab_size int") \
            .write.parquet(f"{out_dir}/metrics")
        weights = _topic_weights(spark, model)
    finally:
        docs.unpersist()
    return weights


def lda_topic_terms(spark: SparkSession, source_dir: str, k: int = 3,
                    top: int = 10) -> DataFrame:
    """Each topic's ``top`` most probable terms (ties: smaller term)."""
    weights = _topic_weights(spark, fit_lda(
        loaders.load_term_count_docs(spark, source_dir), k))
    by_topic = Window.partitionBy("topic")
    ranked = weights.withColumn(
        "prob", F.col("weight") / F.sum("weight").over(by_topic)).withColumn(
        "rank", F.row_number().over(by_topic.orderBy(F.desc("prob"), "term")))
    return ranked.where(F.col("rank") <= top).select(
        "topic", F.col("rank").cast("int").alias("rank"), "term", "prob")


# ------------------------------------------------------------ word vectors

def vocabulary(tokens: DataFrame, min_count: int = 5) -> DataFrame:
    """Tokens seen at least ``min_count`` times: word, n, rank (by n
    descending, then word in code point order)."""
    counts = (tokens.select(F.explode("tokens").alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_count))
    return global_rank(counts, [F.desc("n"), F.asc("word")]) \
        .withColumn("rank", F.col("rank").cast("int"))


def word2vec_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vocabulary word-vector training keeps, with frequency ranks."""
    return vocabulary(loaders.load_token_lines(spark, source_dir))


def fit_word2vec(tokens: DataFrame, seed: int = 42, vector_size: int = 100,
                 min_count: int = 5, window: int = 5, step: float = 0.025,
                 max_iter: int = 1, partitions: int | None = None):
    """Skip-gram vectors, trained in ``partitions`` tasks at once; None lets
    their number grow with the lines."""
    partitions = partitions or max(WORD2VEC_PARTITIONS,
                                   math.ceil(tokens.count() / WORD2VEC_LINES))
    return Word2Vec(vectorSize=vector_size, minCount=min_count,
                    windowSize=window, stepSize=step, maxIter=max_iter,
                    numPartitions=partitions, seed=seed, inputCol="tokens",
                    outputCol="_doc").fit(tokens.select("tokens"))


def word_vectors(model) -> DataFrame:
    """The model's vector table: word, vector (array of doubles)."""
    return model.getVectors().select(
        "word", vector_to_array("vector").alias("vector"))


def nearest_words(model, query: str, n: int = 40) -> DataFrame:
    """The ``n`` vocabulary words most cosine-similar to ``query`` (query
    excluded): word, similarity, rank.  Unknown words are an error."""
    vectors = word_vectors(model)
    found = vectors.where(F.col("word") == query).select("vector").first()
    if found is None:
        raise ValueError(f"word {query!r} is not in the vocabulary")
    q = F.array(*[F.lit(float(v)) for v in found.vector])
    q_norm = math.sqrt(sum(float(v) ** 2 for v in found.vector))
    norm = F.sqrt(dot(F.col("vector"), F.col("vector")))
    sim = F.when((norm == 0) | F.lit(q_norm == 0), F.lit(0.0)).otherwise(
        dot(F.col("vector"), q) / (norm * F.lit(q_norm)))
    scored = vectors.where(F.col("word") != query).select(
        "word", sim.alias("similarity"))
    w = Window.orderBy(F.desc("similarity"), F.asc("word"))
    top = scored.orderBy(F.desc("similarity"), F.asc("word")).limit(n)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def _default_query(tokens: DataFrame) -> str:
    top = (vocabulary(tokens).where(F.col("word") != "")
           .orderBy("rank").select("word").first())
    if top is None:
        raise ValueError("the vocabulary is empty")
    return top.word


def word2vec_job(spark: SparkSession, source_dir: str,
                 query: str | None = None, out_dir: str | None = None,
                 n: int = 40) -> DataFrame:
    """Train word vectors on the review text and list the ``n`` nearest
    words to ``query`` (default: the most frequent non-empty token); save
    the model and check the reloaded vectors."""
    out_dir = out_dir or new_run_dir(spark, "word2vec")
    tokens = loaders.load_token_lines(spark, source_dir).persist()
    try:
        query = query if query is not None else _default_query(tokens)
        model = fit_word2vec(tokens)
        nearest = nearest_words(model, query, n)
        nearest.write.parquet(f"{out_dir}/nearest")
        model_io.save_model(spark, model, f"{out_dir}/model")
        again = model_io.load_model(spark, f"{out_dir}/model")
        a = word_vectors(model).select("word", F.col("vector").alias("_a"))
        b = word_vectors(again).select("word", F.col("vector").alias("_b"))
        if a.join(b, "word", "full").where(
                ~F.col("_a").eqNullSafe(F.col("_b"))).limit(1).count():
            raise AssertionError("reloaded word vectors differ")
    finally:
        tokens.unpersist()
    return spark.read.parquet(f"{out_dir}/nearest")


def lookup_vectors(model, words: DataFrame) -> DataFrame:
    """Vector of each distinct requested word (column ``word``); the job
    fails on a word outside the vocabulary instead of returning zeros."""
    vectors = word_vectors(model)
    requested = words.select("word").distinct()
    joined = requested.join(vectors, "word", "left")
    return joined.select("word", F.when(
        F.col("vector").isNull(),
        F.raise_error(F.concat(F.lit("word not in vocabulary: "),
                               F.col("word")))).otherwise(F.col("vector"))
        .alias("vector"))


def word_vector_lookup(spark: SparkSession, source_dir: str,
                       words: list[str] | None = None, top: int = 10
                       ) -> DataFrame:
    """Learned vectors of ``words`` (default: the ``top`` most frequent
    non-empty vocabulary tokens)."""
    tokens = loaders.load_token_lines(spark, source_dir).persist()
    try:
        model = fit_word2vec(tokens)
        if words is None:
            requested = (vocabulary(tokens).where(F.col("word") != "")
                         .where(F.col("rank") <= top + 1).orderBy("rank")
                         .limit(top).select("word"))
        else:
            requested = spark.createDataFrame([(w,) for w in words],
                                              "word string")
        result = lookup_vectors(model, requested)
        out = new_run_dir(spark, "word_vectors")
        result.write.parquet(out)
    finally:
        tokens.unpersist()
    return spark.read.parquet(out)


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "lda_job",
    "lda_topic_terms",
    "term_totals",
    "word2vec_job",
    "word2vec_vocabulary",
    "word_vector_lookup",
)
