"""Stages of the corpus pipeline on made-up rows."""

import os

import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = ["one text that occurs again and again", "nothing like the first: other words altogether", "a third, without any id"]
    rows = [(3, 0), (3, 0), (None, 0), (7, 0), (3, 1), (2, 1), (2, 1), (None, 2), (None, 2)]
    docs = spark.createDataFrame([(i, texts[k]) for i, k in rows], "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert {(r.doc_id, texts.index(r.text)) for r in kept} == {(3, 0), (2, 1), (None, 2)} and len(kept) == 3


def test_texts_in_languages_that_were_not_learned_go(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    # Sentences made up for the test.
    other = spark.createDataFrame([(-1, "Dzisiaj rano poszliśmy do lasu zbierać grzyby i jagody", None),
                                   (-2, "Сегодня утром мы пошли в лес собирать грибы", None),
                                   (-3, "This morning we went to the forest to gather mushrooms", None)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.known_languages(spark, docs.unionByName(other), "").collect()}
    assert kept == {r.doc_id for r in docs.collect()} | {-3}


def test_the_whole_run_packs_every_document_that_the_stages_keep(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed, filled = corpus_pipeline.run(spark, folder).collect(), {}
    ids = {r.doc_id for r in placed}
    assert 0.5 * docs.count() < len(ids) < docs.count() and ids < {r.doc_id for r in docs.collect()}
    for r in placed:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in filled.values():
        spans.sort()
        assert spans[0][0] == 0 and sum(spans[-1]) <= 2048 and all(sum(a) == b[0] for a, b in zip(spans, spans[1:]))


def test_stages_keep_nothing_of_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name
