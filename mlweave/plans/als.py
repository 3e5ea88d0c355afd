"""Recommendation jobs on explicit-feedback matrix factorisation (ALS).

Training data is the current rating of each (user, movie) pair.  Spark's
ALS partitions users and items into blocks and shuffles factor blocks each
half-iteration; the block counts are parameters so a large cluster can raise
them.  ALS needs 32-bit ids; ids beyond that range are coded densely first
(see :class:`IdCodes`) and mapped back in the results.

Scores come from ``ALSModel``: ``transform`` for given pairs and the blocked
``recommendForAllUsers`` for rankings, which multiplies factor blocks rather
than joining every user to every movie row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlweave import tables
from mlweave.operators.current import current_ratings, current_snapshot
from mlweave.operators.full_ranking import full_lists
from mlweave.operators.metrics import ranking_metrics
from mlweave.operators.split import mark_test
from mlweave.operators.unseen import top_unseen
from mlweave.session import new_run_dir, work_root
from mlweave.sinks import models as model_io
from mlweave.sinks.reports import number_text
from mlweave.sources.feed import valid_lines


@dataclass(frozen=True)
class AlsParams:
    """Factorisation settings; the defaults are rank 10, 3 iterations and
    regularisation 0.01.  ``num_user_blocks`` and ``num_item_blocks`` are the
    tasks that solve each side's factors; None takes one per core of the job."""
    rank: int = 10
    max_iter: int = 3
    reg_param: float = 0.01
    seed: int = 42
    num_user_blocks: int | None = None
    num_item_blocks: int | None = None


INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


@dataclass
class IdCodes:
    """How user and movie ids become ALS's 32-bit ids.

    When every id fits in 32 bits (checked by one aggregation) the ids are
    used as they are.  Otherwise each side gets a table of dense codes
    (``id``, ``code``), ranked by a range-partitioned sort so no task sees
    all ids, written once, and joined in and out; the joins are on distinct-id tables,
    which Spark broadcasts only when their measured size allows.
    """
    users: DataFrame | None = None
    items: DataFrame | None = None

    @staticmethod
    def for_pairs(cur: DataFrame, ids: DataFrame | None = None) -> "IdCodes":
        """Codes for the pairs ``cur``; the range check reads ``ids`` (any
        table holding at least those user and movie ids, such as the raw
        log, which needs no deduplication to scan) when given."""
        lo_u, hi_u, lo_m, hi_m = (ids if ids is not None else cur).agg(
            F.min("user_id"), F.max("user_id"),
            F.min("movie_id"), F.max("movie_id")).first()
        fits = all(v is None or INT_MIN <= v <= INT_MAX
                   for v in (lo_u, hi_u, lo_m, hi_m))
        if fits:
            return IdCodes()
        from mlweave.functions.ids import global_rank
        work_root(cur.sparkSession)

        def codes(col: str) -> DataFrame:
            ids = cur.select(F.col(col).alias("id")).distinct()
            return global_rank(ids, [F.asc("id")], "code").select(
                "id", (F.col("code") - 1).cast("int").alias("code")).checkpoint()
        return IdCodes(codes("user_id"), codes("movie_id"))

    def encode(self, df: DataFrame, user_col: str = "user_id",
               item_col: str = "movie_id") -> DataFrame:
        """Add ``user`` and ``item`` ALS ids; unknown ids get none (null)."""
        if self.users is None:
            def fit32(c: str):
                return F.when(F.col(c).between(INT_MIN, INT_MAX),
                              F.col(c).cast("int"))
            return df.withColumn("user", fit32(user_col)) \
                .withColumn("item", fit32(item_col))
        u = self.users.select(F.col("id").alias(user_col),
                              F.col("code").alias("user"))
        i = self.items.select(F.col("id").alias(item_col),
                              F.col("code").alias("item"))
        return df.join(u, user_col, "left").join(i, item_col, "left")

    def decode_factors(self, model: ALSModel) -> tuple[DataFrame, DataFrame]:
        """User and item factors of ``model`` under the original ids: ``id``
        (long) and ``features``."""
        def named(factors: DataFrame, codes: DataFrame | None) -> DataFrame:
            if codes is None:
                return factors.select(F.col("id").cast("bigint").alias("id"), "features")
            return factors.withColumnRenamed("id", "code").join(codes, "code") \
                .select("id", "features")
        return named(model.userFactors, self.users), named(model.itemFactors, self.items)

    def decode_ranks(self, ranks: DataFrame) -> DataFrame:
        """Map ``user_id``/``movie_id`` of exploded rankings (holding ALS
        codes) back to the original ids."""
        if self.users is None:
            return ranks
        u = self.users.select(F.col("code").cast("bigint").alias("user_id"),
                              F.col("id").alias("_u"))
        i = self.items.select(F.col("code").cast("bigint").alias("movie_id"),
                              F.col("id").alias("_m"))
        return (ranks.join(u, "user_id").join(i, "movie_id")
                .select(F.col("_u").alias("user_id"), F.col("_m")
                        .alias("movie_id"), "score", "rank"))


def training_pairs(ratings: DataFrame) -> DataFrame:
    """Current ratings as ALS input: user, item (32-bit ALS ids), rating."""
    return coded_training(ratings)[0]


def coded_training(ratings: DataFrame) -> tuple[DataFrame, IdCodes]:
    """Training pairs plus the id codes they were encoded with."""
    cur = current_ratings(ratings).select("user_id", "movie_id", "rating")
    codes = IdCodes.for_pairs(cur, ratings)
    return codes.encode(cur).select("user", "item", "rating"), codes


def fit(pairs: DataFrame, params: AlsParams = AlsParams()) -> ALSModel:
    """Fit explicit-feedback ALS on ``user, item, rating`` rows.  Factor
    lineage is checkpointed every 10 iterations into the work folder."""
    work_root(pairs.sparkSession)
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    als = ALS(rank=params.rank, maxIter=params.max_iter,
              regParam=params.reg_param, seed=params.seed,
              numUserBlocks=params.num_user_blocks or cores,
              numItemBlocks=params.num_item_blocks or cores,
              userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", implicitPrefs=False)
    return als.fit(pairs)


def predict(model: ALSModel, pairs: DataFrame, unknown: str = "drop") -> DataFrame:
    """Add ``prediction`` (double) for ``user, item`` rows; pairs with an
    unknown user or item are dropped, or get NaN if ``unknown`` is 'nan'."""
    return (model.setPredictionCol("prediction").setColdStartStrategy(unknown)
            .transform(pairs)
            .withColumn("prediction", F.col("prediction").cast("double")))


def _sorted_items(recs: DataFrame, k: int | None = None) -> DataFrame:
    """Order each user's (item, rating) array by descending score, then
    ascending item id, and keep the first ``k``."""
    ordered = F.sort_array(F.transform(
        "recommendations",
        lambda r: F.struct((-r["rating"].cast("double")).alias("neg"),
                           r["item"].alias("item"))))
    if k is not None:
        ordered = F.slice(ordered, 1, k)
    return recs.select("user", F.transform(ordered, lambda r: F.struct(
        r["item"].cast("bigint").alias("movie_id"),
        (-r["neg"]).alias("score"))).alias("items"))


def predict_pair(model: ALSModel, user: int, item: int) -> float:
    """Predicted rating of one (user, item) pair of ALS ids; an unknown user
    or item is an error, not a missing value."""
    spark = model.itemFactors.sparkSession
    row = predict(model, spark.createDataFrame(
        [(int(user), int(item))], "user int, item int")).first()
    if row is None:
        raise KeyError(f"user {user} or item {item} is not in the model")
    return float(row.prediction)


def ranked_lists(model: ALSModel, k: int, n_items: int | None = None
                 ) -> DataFrame:
    """Per user, the ``k`` best items as an array of (item, score), sorted
    by descending score and then ascending item id.

    The blocked top-``k + 1`` search decides the cut: when a user's k-th and
    (k+1)-th scores differ, no left-out item can tie with a kept one.  Only
    users with a tie exactly at the cut (rare with real-valued scores) are
    rescored over all items, so ties always go to the smaller item id.
    """
    n_items = n_items if n_items is not None else model.itemFactors.count()
    if k >= n_items:
        return _sorted_items(model.recommendForAllUsers(n_items))
    work_root(model.itemFactors.sparkSession)  # makes sure checkpoints have a home
    scores = F.sort_array(F.transform("recommendations", lambda r: -r["rating"]))
    marked = model.recommendForAllUsers(k + 1).withColumn(
        "_tie", F.element_at(scores, k) == F.element_at(scores, k + 1)) \
        .checkpoint()
    tied = marked.where("_tie").select("user")
    clear = marked.where(~F.col("_tie")).drop("_tie")
    if tied.limit(1).count() == 0:
        return _sorted_items(clear, k)
    full = model.recommendForUserSubset(tied, n_items)
    return _sorted_items(clear.unionByName(full), k)


def top_k_quality(model: ALSModel, codes: IdCodes, relevant: DataFrame, k: int) -> dict:
    """Precision and recall at ``k`` of every user's ``k`` best items, for the
    ``relevant`` pairs (user_id, movie_id) of users that the model knows.

    Only the relevant pairs on the lists are hits, so they alone are placed
    (``among``) instead of ranking all movies for all users.
    """
    known = predict(model, codes.encode(relevant).where("user is not null and item is not null"))
    hits = codes.decode_ranks(top_unseen(model, None, k, among=known).select(
        F.col("user").cast("bigint").alias("user_id"),
        F.col("item").cast("bigint").alias("movie_id"), "score", "rank"))
    ranked_users = codes.decode_factors(model)[0].select(F.col("id").alias("user_id"))
    return ranking_metrics(hits, relevant.join(ranked_users, "user_id"), k)


def explode_ranks(lists: DataFrame) -> DataFrame:
    """One row per (user, item) with its 1-based rank."""
    return lists.select(F.col("user").cast("bigint").alias("user_id"),
                        F.posexplode("items").alias("pos", "it")).select(
        "user_id", "it.movie_id", "it.score",
        (F.col("pos") + 1).cast("int").alias("rank"))


def write_recommendation_report(lists: DataFrame, path: str) -> None:
    """One line per user: ``user|movie:score,movie:score,...`` in rank order.

    The text files are compressed with gzip, which Spark reads as plain ones:
    a line holds every movie, so the report is far larger than the ratings."""
    line = F.concat(F.col("user").cast("string"), F.lit("|"), F.array_join(
        F.transform("items", lambda it: F.concat(
            it["movie_id"].cast("string"), F.lit(":"), number_text(it["score"]))),
        ","))
    lists.select(line.alias("value")).write.text(path, compression="gzip")


def check_reload(spark: SparkSession, model: ALSModel, path: str,
                 pairs: DataFrame) -> ALSModel:
    """Save ``model`` to ``path``, load it back by its saved class and make
    sure it predicts the same as the fitted one.

    Predictions are products of the user and item factors, so equal factor
    tables mean equal predictions for every pair; comparing the factors
    costs users + items rows instead of scoring every pair twice.  One pair
    of ``pairs`` is also scored by both models.
    """
    model_io.save_model(spark, model, path)
    again = model_io.load_model(spark, path)
    for a, b in ((model.userFactors, again.userFactors),
                 (model.itemFactors, again.itemFactors)):
        if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
            raise AssertionError("reloaded ALS factors differ")
    sample = spark.createDataFrame(pairs.limit(1).collect(), pairs.schema)
    if predict(model, sample).select("prediction").collect() != \
            predict(again, sample).select("prediction").collect():
        raise AssertionError("reloaded ALS model predicts differently")
    return again


# ------------------------------------------------------------------- jobs

def als_train_evaluate_job(spark: SparkSession, source_dir: str,
                           out_dir: str | None = None,
                           params: AlsParams = AlsParams()) -> DataFrame:
    """Fit on current ratings, report training MSE, save and reload."""
    out_dir = out_dir or new_run_dir(spark, "als_train")
    pairs = coded_training(tables.load(spark, source_dir, "ratings"))[0] \
        .persist()
    try:
        model = fit(pairs, params)
        scored = predict(model, pairs)
        result = scored.agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_distinct("user").alias("n_users"),
            F.count_distinct("item").alias("n_movies"),
            F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))
        result.write.parquet(f"{out_dir}/metrics")
        check_reload(spark, model, f"{out_dir}/model", pairs)
    finally:
        pairs.unpersist()
    return spark.read.parquet(f"{out_dir}/metrics")


def als_recommend_all_job(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None,
                          params: AlsParams = AlsParams()) -> DataFrame:
    """Rank every movie for every user; write one report line per user and
    save the model.  Returns user_id, movie_id, score, rank, computed from the
    saved factors when they are read: there is a row for every user and movie,
    so they are not stored a second time."""
    out_dir = out_dir or new_run_dir(spark, "als_recommend_all")
    pairs, codes = coded_training(tables.load(spark, source_dir, "ratings"))
    pairs = pairs.persist()
    try:
        model = fit(pairs, params)
        saved = check_reload(spark, model, f"{out_dir}/model", pairs)
    finally:
        pairs.unpersist()
    lists = full_lists(*codes.decode_factors(saved))
    write_recommendation_report(lists, f"{out_dir}/report")
    return explode_ranks(lists)


def als_top_k_recommendations(spark: SparkSession, source_dir: str,
                              k: int = 10,
                              params: AlsParams = AlsParams()) -> DataFrame:
    """The ``k`` highest-scored movies per user (ties: smaller movie id)."""
    pairs, codes = coded_training(tables.load(spark, source_dir, "ratings"))
    model = fit(pairs, params)
    return codes.decode_ranks(explode_ranks(ranked_lists(model, k)))


def als_holdout_evaluation(spark: SparkSession, source_dir: str,
                           fraction: float = 0.4, seed: int = 11,
                           params: AlsParams = AlsParams()) -> DataFrame:
    """Hash split of current pairs; fit on training, score test pairs whose
    user and movie are both known, and report the held-out error.

    One aggregation over all pairs gives the part sizes and the error; pairs
    with an unknown user or movie get a NaN prediction and are not scored.
    """
    ratings = tables.load(spark, source_dir, "ratings")
    cur = current_ratings(ratings).select("user_id", "movie_id", "rating")
    marked = mark_test(cur, ["user_id", "movie_id"], fraction, seed)
    pairs = IdCodes.for_pairs(cur, ratings).encode(marked).select(
        "user", "item", "rating", "in_test").persist()
    try:
        model = fit(pairs.where(~F.col("in_test")), params)
        scored = (model.setPredictionCol("prediction")
                  .setColdStartStrategy("nan").transform(pairs))
        t = F.col("in_test")
        ok = t & ~F.isnan("prediction")
        err = F.pow(F.col("rating") - F.col("prediction").cast("double"), 2)
        result = scored.agg(
            F.count_if(~t).alias("n_train"),
            F.count_if(t).alias("n_test"),
            F.count_if(ok).alias("n_scored"),
            F.avg(F.when(ok, err)).alias("mse"))
        return spark.createDataFrame(
            [result.select("*", F.sqrt("mse").alias("rmse")).first()],
            "n_train bigint, n_test bigint, n_scored bigint, mse double, "
            "rmse double")
    finally:
        pairs.unpersist()


def als_ranking_metrics(spark: SparkSession, source_dir: str, k: int = 10,
                        relevant_from: float = 4.0, fraction: float = 0.4,
                        seed: int = 11, params: AlsParams = AlsParams()
                        ) -> DataFrame:
    """Precision and recall at ``k`` of ALS top-``k`` lists.

    Current pairs are split by hash (as in the holdout job); the model is
    fitted on the training part, and a test pair rated ``relevant_from`` or
    more is a relevant item of its user.  Averages run over users with at
    least one relevant test item; candidates include movies the user rated in
    training, as the ranking jobs do.
    """
    ratings = tables.load(spark, source_dir, "ratings")
    cur = current_ratings(ratings).select("user_id", "movie_id", "rating")
    marked = mark_test(cur, ["user_id", "movie_id"], fraction, seed).persist()
    try:
        codes = IdCodes.for_pairs(cur, ratings)
        train = codes.encode(marked.where(~F.col("in_test"))).select(
            "user", "item", "rating")
        model = fit(train, params)
        relevant = marked.where(F.col("in_test")
                                & (F.col("rating") >= relevant_from)) \
            .select("user_id", "movie_id")
        # Users the model cannot rank (not in training) are left out.
        result = top_k_quality(model, codes, relevant, k)
    finally:
        marked.unpersist()
    return spark.createDataFrame(
        [(k, result["n_users"], result["precision"], result["recall"])],
        "k int, n_users bigint, precision_at_k double, recall_at_k double")


def fit_implicit(pairs: DataFrame, params: AlsParams = AlsParams(),
                 alpha: float = 1.0) -> ALSModel:
    """ALS with implicit preferences: ``rating`` holds a confidence (here
    how often the user rated the movie), not a score."""
    work_root(pairs.sparkSession)
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    return ALS(rank=params.rank, maxIter=params.max_iter,
               regParam=params.reg_param, seed=params.seed, alpha=alpha,
               numUserBlocks=params.num_user_blocks or cores,
               numItemBlocks=params.num_item_blocks or cores,
               userCol="user", itemCol="item", ratingCol="rating",
               coldStartStrategy="drop", implicitPrefs=True).fit(pairs)


def als_implicit_comparison(spark: SparkSession, source_dir: str, k: int = 10,
                            relevant_from: float = 4.0, fraction: float = 0.4,
                            seed: int = 11, params: AlsParams = AlsParams()
                            ) -> DataFrame:
    """Explicit ALS on current ratings against implicit ALS on how often
    each pair was rated (repeats and re-ratings as confidence), both judged
    by precision and recall at ``k`` on the same held-out relevant pairs."""
    ratings = tables.load(spark, source_dir, "ratings")
    snap = current_snapshot(ratings).select("user_id", "movie_id", "rating",
                                            "n_rows")
    marked = mark_test(snap, ["user_id", "movie_id"], fraction, seed).persist()
    rows = []
    try:
        codes = IdCodes.for_pairs(marked, ratings)
        train = codes.encode(marked.where(~F.col("in_test")))
        relevant = marked.where(F.col("in_test")
                                & (F.col("rating") >= relevant_from)) \
            .select("user_id", "movie_id")
        models = {
            "explicit": fit(train.select("user", "item", "rating"), params),
            "implicit": fit_implicit(train.select(
                "user", "item", F.col("n_rows").cast("double").alias("rating")),
                params),
        }
        for name, model in models.items():
            m = top_k_quality(model, codes, relevant, k)
            rows.append((name, k, m["n_users"], m["precision"], m["recall"]))
    finally:
        marked.unpersist()
    return spark.createDataFrame(
        rows, "model string, k int, n_users bigint, precision_at_k double, "
              "recall_at_k double")


def als_score_feed_pairs(spark: SparkSession, source_dir: str,
                         params: AlsParams = AlsParams()) -> DataFrame:
    """Score the pairs of valid feed lines with a model fitted on current
    ratings; lines with an unknown user or movie are dropped."""
    pairs, codes = coded_training(tables.load(spark, source_dir, "ratings"))
    model = fit(pairs, params)
    feed = valid_lines(tables.load(spark, source_dir, "rating_feed"))
    rows = codes.encode(feed.select("line_id", "user_id", "movie_id", "rating"))
    return predict(model, rows.where(F.col("user").isNotNull()
                                     & F.col("item").isNotNull())).select(
        "line_id", "user_id", "movie_id", "rating", "prediction")


# Jobs of this module that take (spark, source_dir).
JOBS = (
    "als_holdout_evaluation",
    "als_implicit_comparison",
    "als_ranking_metrics",
    "als_recommend_all_job",
    "als_score_feed_pairs",
    "als_top_k_recommendations",
    "als_train_evaluate_job",
)
