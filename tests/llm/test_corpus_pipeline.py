"""Stages of the corpus pipeline on documents with NULLs."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_documents_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 !", None), (None, "été", None)], SCHEMA)
    kept = corpus_pipeline.with_language(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(1, "some words", "und"), (None, "été", "und")}


def test_documents_without_an_id_are_no_near_copies(spark):
    docs = spark.createDataFrame([(1, "some words", "en"), (2, "some words", "en"), (None, "other words", "en"), (None, None, "en")], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, (r.doc_id for r in kept))) == ["1", "None", "None"]
