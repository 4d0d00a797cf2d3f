"""Language identification: codewords, held-out accuracy and odd rows made up for the test."""

import numpy as np

from tilefactor.llm.language import codewords, document_languages, identify_languages, learn_languages


def test_codewords_are_well_apart():
    for classes in (2, 3, 4, 7, 30):
        code = codewords(classes)
        apart = [(code[i] != code[j]).sum() for i in range(classes) for j in range(i)]
        assert min(apart) >= code.shape[1] / 3
        assert (np.abs(code.sum(0)) < classes).all()


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = document_languages(spark, folder).where("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth.where("lang is not null"), "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, "the cat and the dog", "en", "a"), (2, "der hund und die katze", "de", "b"),
            (2, "der hund und die katze", "de", "b"), (3, None, "fr", None), (None, "12 34 !!", None, None),
            (4, "", "en", ""), (5, "a", None, None), (6, "und die " * 100_000, None, None)]
    docs = spark.createDataFrame(rows, schema)
    model = learn_languages(docs)
    assert model.languages == ["de", "en"]
    found = sorted(map(tuple, identify_languages(docs, model).select("doc_id", "lang_pred", "lang").collect()), key=repr)
    assert [r[1] for r in found if r[0] in (3, None, 4)] == ["und"] * 3
    assert [r[1] for r in found if r[0] in (1, 2, 6)] == ["en", "de", "de", "de"]
    assert [r[1] for r in found if r[0] == 5][0] in ("de", "en")
    nothing = learn_languages(docs.limit(0))
    assert {r[0] for r in identify_languages(docs, nothing).select("lang_pred").collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == 0
