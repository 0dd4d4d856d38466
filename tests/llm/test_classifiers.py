"""Held-out accuracy of the quality and language models, and their results for odd rows."""

import os

from pyspark.sql import functions as F

from graphloom.llm import languages, quality, queries

ODD = [(None, None), (1, ""), (1, ""), (2, "123 ---"), (3, "x"), (4, "der und " * 50_000)]


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = queries.read_table(spark, folder, "labels")
    rows = queries.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.quality for r in rows)
    assert len(rows) > 500 and right / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in ODD], "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(1, 0), (3, 1), (4, None), (None, 1)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        rows = quality.score_quality(docs, quality.fit_quality(docs, given)).collect()
        assert len(rows) == len(ODD) and all(0 <= r.quality_score <= 1 for r in rows)
    assert {r.quality_score for r in rows} == {0.5}
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0


def test_isotonic_shares_rise():
    import numpy as np

    counts = np.zeros(quality.STEPS + 1)
    positives = np.zeros(quality.STEPS + 1)
    counts[[0, 10, 20, 30]], positives[[0, 10, 20, 30]] = [4, 4, 4, 4], [0, 3, 1, 4]
    outputs, shares = quality.isotonic(counts, positives)
    assert shares.tolist() == [0, 0, 0.5, 0.5, 1, 1]
    assert (outputs * quality.STEPS).round().tolist() == [0, 0, 10, 20, 30, 30]


def test_language_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    truth = queries.read_table(spark, folder, "documents").select("doc_id", "lang").filter("lang IS NOT NULL")
    rows = queries.document_languages(spark, folder).filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 2000 and sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "old") for i, t in ODD], "doc_id long, text string, language string")
    dictionaries = {"de": b"der die das und ist nicht ein eine " * 9, "en": b"the and of to in is that it was " * 9}
    rows = languages.identify(docs, dictionaries).collect()
    found = [(r.doc_id, r.language.nearest, r.language.language) for r in rows]
    assert found[:4] == [(None, "und", "und"), (1, "und", "und"), (1, "und", "und"), (2, "und", "und")]
    assert found[4][2] == "und" and found[5] == (4, "de", "de")  # one letter says too little
    assert {r.language.nearest for r in languages.identify(docs, {}).collect()} == {"und"}
    nothing = docs.withColumn("lang", F.lit(None).cast("string"))
    assert languages.sample_dictionaries(nothing) == {} == languages.sample_dictionaries(nothing.limit(0))
