import corpus_pipeline
from mlweave.tables import load


def test_stages_keep_the_columns_and_take_effect(spark, sf_small):
    docs = load(spark, sf_small, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf_small).collect(), docs.schema)
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] >= left[3] == left[4] > 0
    assert docs.where("text rlike '[A-Za-z0-9]@[a-z0-9]+[.]'").count() == 0
    assert docs.where("n_chars <> char_length(text)").count() == 0


def test_run_packs_what_is_left(spark, sf_small):
    out = corpus_pipeline.run(spark, sf_small)
    assert out.where("size(token_ids) <> length").count() == 0
    full = out.groupBy("sequence_id").sum("length").toDF("id", "n")
    assert full.where("n > 4096").count() == 0
    assert out.agg({"length": "sum"}).first()[0] / 4096 + 2 > full.count()
