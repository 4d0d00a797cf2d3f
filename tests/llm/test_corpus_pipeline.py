"""The corpus pipeline: each stage's decisions hold in the end."""

import corpus_pipeline


def test_stages_keep_columns_and_only_drop_what_they_judge(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # rows made up for the test: no letters, a null text and a copy of another row
    odd = spark.createDataFrame([(9001, "123 !!", None, "x", 6), (9002, None, None, "x", None)], docs.schema)
    docs = docs.union(odd).union(docs.limit(1)).cache()
    ids = {r.doc_id for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} <= ids
        docs = kept
    left = [r.doc_id for r in docs.collect()]
    assert len(left) == len(set(left)) > 0.6 * len(ids)
    assert not {9001, 9002} & set(left)
    pieces = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in pieces.collect()} <= ids
