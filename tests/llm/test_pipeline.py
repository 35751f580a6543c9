"""Stages of the corpus pipeline on small odd tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import corpus_pipeline
from tarmac.llm.mixing import mix_sources
from tarmac.llm.tables import saved, settled

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_without_any_labelled_language(spark):
    texts = ["some words", "12 !", None, "", "слово", "x"]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], DOCS)
    rows = corpus_pipeline.name_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.lang) for r in rows} == {(0, None), (4, None), (5, None)}


def _odd_ids(spark):
    """Different texts of ten words under missing and repeated ids, and copies of two of them."""
    ids = [None, None, 3, 3, 3, 4, 5, None]
    texts = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(6)]
    texts += [texts[0], texts[5]]
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)], DOCS), texts


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    docs, texts = _odd_ids(spark)
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(5, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (3, texts[4]), (4, texts[5])]
    assert sorted((r.text, r.doc_id) for r in rows) == sorted((t, i) for i, t in want)


def test_mixing_with_missing_and_repeated_ids(spark):
    docs, _ = _odd_ids(spark)
    rows = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    taken = sum(r.taken for r in mix_sources(docs).collect())
    assert sum(len(r.text.split()) for r in rows) == taken == 120
    assert sum(r.doc_id is None for r in rows) >= 3


def test_tables_on_the_way_are_removed(spark):
    before = saved(spark.range(2), "before")
    made = []

    def double():
        made.append(saved(spark.range(5), "on-the-way"))
        return made[0].selectExpr("2 * id AS id")

    result = settled(double, "doubled")
    assert sorted(r.id for r in result.collect()) == [0, 2, 4, 6, 8]
    assert before.count() == 2
    assert not any(os.path.exists(urlparse(file).path) for file in made[0].inputFiles())
