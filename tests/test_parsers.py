"""Line parsers on small made-up lines covering the odd cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from mlweave.sources import points

FEED_SCHEMA = "line_id bigint, file_name string, value string"


def _lines(spark, values, file_name="f"):
    return spark.createDataFrame(
        [(i, file_name, v) for i, v in enumerate(values)], FEED_SCHEMA)


def test_libsvm_cases(spark):
    # Made-up LIBSVM lines.
    values = ["1 1:0.5 3:2", "# comment", "   ", "", "0 2:1e-3 4:-1.5 ",
              "1 0:1", "1 3:1 2:1", "1 2:1 2:3", "x 1:1", "1 1:abc",
              "  # indented comment", "1"]
    lines = _lines(spark, values)
    ok = {r.line_id: r for r in points.libsvm_points(lines).collect()}
    bad = {r.line_id: r.reason for r in points.libsvm_rejects(lines).collect()}
    assert sorted(ok) == [0, 4, 11]
    assert ok[0].indices == [0, 2] and ok[0].vals == [0.5, 2.0]
    assert ok[4].indices == [1, 3] and ok[4].vals == [0.001, -1.5]
    assert ok[11].indices == []
    assert {r.num_features for r in ok.values()} == {4}
    assert bad == {5: "index_zero", 6: "not_increasing", 7: "not_increasing",
                   8: "bad_label", 9: "bad_pair"}


def test_dense_points_width_and_trim(spark):
    values = ["1 2 3", "4 5 6", "1 2", "NaN 1 2", "", " 7 8 9", "1 2 3 "]
    lines = _lines(spark, values, "kmeans.txt")
    got = {r.line_id: r.features for r in points.dense_points(lines).collect()}
    assert got == {0: [1.0, 2.0, 3.0], 1: [4.0, 5.0, 6.0]}
    gmm = _lines(spark, [" 1 2 ", "3 4", "5"], "gmm.txt")
    got = {r.line_id: r.features for r in points.dense_points(gmm).collect()}
    assert got == {0: [1.0, 2.0], 1: [3.0, 4.0]}


def test_tokens_keep_inner_empties(spark):
    values = ["a  b ", "", "The the.", "x"]
    got = {r.line_id: r.tokens
           for r in points.token_lines(_lines(spark, values)).collect()}
    assert got == {0: ["a", "", "b"], 1: [""], 2: ["The", "the."], 3: ["x"]}


def test_edges_and_weighted_points(spark):
    edges = _lines(spark, ["1 2 0.5", "1\t2\t0.5", "1 2", "3 3 0", "1 2 -0.1",
                           "2 1 1e-2"])
    got = sorted((r.line_id, r.src, r.dst, r.weight)
                 for r in points.similarity_edges(edges).collect())
    assert got == [(0, 1, 2, 0.5), (3, 3, 3, 0.0), (5, 2, 1, 0.01)]
    weighted = _lines(spark, ["1.5,0.25", "abc,1", "", "2, 3", "2,3"])
    got = sorted((r.line_id, r.label, r.feature, r.weight)
                 for r in points.weighted_points(weighted).collect())
    assert got == [(0, 1.5, 0.25, 1.0), (4, 2.0, 3.0, 1.0)]


def test_term_count_ids_are_consecutive(spark):
    from mlweave.functions.ids import consecutive_ids
    values = ["1 2 3", "", "4 5 6 ", "7 8", "0 0 1"]
    docs = points.term_count_docs(_lines(spark, values)).orderBy("doc_id").collect()
    assert [(d.doc_id, d.line_id) for d in docs] == [(0, 0), (1, 2), (2, 4)]
    ids = consecutive_ids(spark.range(0, 5000).withColumnRenamed("id", "k")
                          .where("k % 7 != 3"), "k", "i", block_size=97)
    rows = sorted((r.k, r.i) for r in ids.collect())
    assert [i for _, i in rows] == list(range(len(rows)))


def test_area_under_roc_counts_ties_half(spark):
    from mlweave.operators.metrics import area_under_roc
    # Made-up scores: positives at 0.9 and 0.5, negatives at 0.5 and 0.1.
    df = spark.createDataFrame([(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.1)],
                               "label double, margin double")
    assert abs(area_under_roc(df, "margin") - 0.875) < 1e-12


def test_file_summary_tolerates_odd_file_names(spark):
    from mlweave.operators.feed_summary import file_summary
    # Made-up feed lines in a well-named and an odd-named file.
    df = spark.createDataFrame(
        [(0, "ratings-2024-01-02.dat", "1::2::3::1704067200"),
         (1, "ratings-2024-01-02.dat", "1::2::3::1704153600"),
         (2, "extra.dat", "1::2::3::1"),
         (3, "ratings-2024-02-30.dat", "1::2::3::1")], FEED_SCHEMA)
    got = {r.file_name: r.n_early for r in file_summary(df).collect()}
    assert got == {"ratings-2024-01-02.dat": 1, "extra.dat": 0,
                   "ratings-2024-02-30.dat": 0}


def test_sparse_vectors_of_every_width(spark):
    from pyspark.ml.linalg import SparseVector

    from mlweave.functions.vectors import sparse_vector
    # Made-up sparse rows.
    data = [(5, [0, 3], [1.5, -2.0]), (5, [], []), (500, [4], [0.1 + 0.2]),
            (100_000, [7, 99_999], [1e-300, 3.0])]
    df = spark.createDataFrame(data, "n int, idx array<int>, vals array<double>")
    rows = df.select(sparse_vector(F.col("n"), F.col("idx"), F.col("vals"))).collect()
    assert [r[0] for r in rows] == [SparseVector(*d) for d in data]


def test_libsvm_lines_may_only_be_surrounded_by_spaces(spark):
    from mlweave.sources import points
    # Made-up points.
    df = spark.createDataFrame(
        [(0, "a", "1 1:2 "), (1, "a", "1 1:2\t"), (2, "a", "1 1:2\r"), (3, "a", " \t"),
         (4, "a", "\t# note"), (5, "a", " 0 2:1")], FEED_SCHEMA)
    assert {r.line_id for r in points.libsvm_points(df).collect()} == {0, 5}
    assert {r.line_id for r in points.libsvm_rejects(df).collect()} == {1, 2}


def test_global_rank_is_consecutive(spark):
    from mlweave.functions.ids import global_rank
    df = spark.range(0, 3000).select((F.col("id") % 37).alias("n"),
                                     F.col("id").alias("k"))
    ranked = global_rank(df, [F.desc("n"), F.asc("k")]).toPandas()
    want = ranked.sort_values(["n", "k"], ascending=[False, True])
    assert list(want["rank"]) == list(range(1, 3001))


def test_every_job_module_lists_callable_jobs():
    from mlweave.jobs import all_jobs
    jobs = all_jobs()
    assert len(jobs) >= 60 and all(callable(f) for f in jobs.values())
