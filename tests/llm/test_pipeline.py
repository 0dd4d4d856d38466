"""The stages on a few made-up documents, each of which one stage should meet."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pick = random.Random(1)
    words = lambda n: " ".join("".join(pick.choices("aeioulmnrst", k=pick.randrange(2, 9))) for _ in range(n))
    passage, question = words(120), words(30)
    short_words = " ".join("".join(pick.choices("aeioulmnrst", k=5)) for _ in range(55))
    shared_line = words(40)
    good = [(i, "\n".join(words(pick.randrange(20, 150)) for _ in range(1 + i % 4)), "en", "web", 0) for i in range(60)]
    bad = [(100 + i, "!! ".join(["BUY"] * 200), "en", "web", 0) for i in range(60)]
    special = [
        (200, good[3][1] + " end", "en", "web", 0),  # a near copy
        (201, words(60) + "\n" + passage + "\n" + words(60), "en", "web", 0),
        (202, words(60) + "\n" + passage + "\n" + words(60), "en", "web", 0),
        (203, words(60) + " " + question, "en", "web", 0),
        (205, "\n".join([words(60), short_words, shared_line]), "en", "web", 0),
        (206, "\n".join([words(60), shared_line, short_words, words(10)]), "en", "web", 0),
        (204, None, None, None, None),
    ]
    labels = [(i, 1) for i in range(0, 60)] + [(100 + i, 0) for i in range(60)]
    folder = tables(
        spark,
        documents=spark.createDataFrame(good + bad + special, "doc_id long, text string, lang string, source string, n_chars long"),
        labels=spark.createDataFrame(labels, "doc_id long, quality int"),
        benchmark=spark.createDataFrame([(1, question)], "item_id int, text string"),
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(range(60)) <= set(left["quality"]) and not set(range(100, 160)) & set(left["quality"])
    assert 3 in left["near_duplicates"] and 200 not in left["near_duplicates"]
    assert passage in left["near_duplicates"][201] and passage not in left["repeated_passages"][201]
    for i in (205, 206):
        assert short_words in left["near_duplicates"][i] and short_words not in left["repeated_passages"][i]
        assert shared_line in left["repeated_passages"][i]
    assert 203 in left["repeated_passages"] and 203 not in left["benchmark"]
    result = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in result.collect()} == set(left["benchmark"])
    assert result.filter(~F.col("round_trip")).count() == 0


def test_one_row_stays_of_repeated_ones_and_rows_without_an_id_pass(spark):
    pick = random.Random(3)
    texts = [" ".join("".join(pick.choices("aeioulmnrst", k=6)) for _ in range(100)) for _ in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, texts[3]), (None, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.materialize(stage(spark, docs, ""), "stage")
        left = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda row: texts.index(row[1]))
        assert left == [(1, texts[0]), (1, texts[1]), (None, texts[2]), (7, texts[3]), (None, texts[4])]


@pytest.mark.parametrize("labelled", [0, 1])
def test_all_documents_stay_without_enough_labels(spark, tables, labelled):
    docs = spark.createDataFrame([(i, f"A plain sentence about thing {i}.") for i in range(5)] + [(None, None)], "doc_id long, text string")
    folder = tables(spark, labels=spark.createDataFrame([(0, 1)][:labelled], "doc_id long, quality int"))
    assert corpus_pipeline.keep_good_quality(spark, docs, folder).count() == 6
