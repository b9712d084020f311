"""The pipeline's stages, one after another, on a small sample folder."""

import corpus_pipeline


def test_stages_keep_the_columns_and_pack(spark, data_root):
    path = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = apply(spark, docs, path).checkpoint()
        assert docs.columns == columns and docs.count() > before / 2, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096
