"""License phrases against a search at every word, and notices with a changed word."""

import random
import re

from pyspark.sql import types as T

from graphloom.llm import licenses

SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


def direct(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = sorted(
        (i, label)
        for label, phrase in licenses.EXACT_PHRASES
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )
    return len(words), [i for i, _ in found], sorted({label for _, label in found})


def test_phrases_equal_a_search_at_every_word(spark):
    pick = random.Random(9)
    parts = ["CC", "by", "general", "Public", "license", "all", "RIGHTS", "reserved", "é", "x1", "all rights reserved", "İcc", "GENERAL PUBLIC LICENSE", "cc-by"]
    texts = [None, "", " --- ", "cc by", "\x00all\x7frights, reserved.", "cc by " * 30_000]
    texts += [pick.choice(["", "(", "é "]) + pick.choice([" ", ", ", "\n- "]).join(pick.choices(parts, k=pick.randrange(40))) for _ in range(200)]
    rows = [("clash", i if i else None, t) for i, t in enumerate(texts)] + [("clash", 3, "cc by")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and sum(r.doc_id == 3 for r in got) == 2
    for row in got:
        assert (row.n_words, row.places, row.exact_labels) == direct(texts[row.doc_id or 0])
        assert set(row.exact_labels) <= set(row.labels) and 0 <= row.score <= 1
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notices_may_have_a_word_more_or_less(spark):
    texts = [
        "x y Licensed under the Apache License, Version 2.0. z",
        "Permission is now hereby granted, free of charge, to any person obtaining one copy of this software",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use are permitted",
        "Released under the MIT License.",
    ]
    got = licenses.scan_licenses(spark.createDataFrame([("", i, t) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.labels for r in got} == {0: ["apache-2.0"], 1: ["mit"], 2: ["bsd"], 3: [], 4: ["mit"]}


def test_creative_commons_licenses_are_told_apart_by_their_full_names(spark):
    name = "This work is licensed under a Creative Commons Attribution{} International License."
    texts = {
        name.format(" 4.0"): ["cc-by"],
        name.format("-ShareAlike 4.0"): ["cc-by-sa"],
        name.format("-NonCommercial 4.0"): ["cc-by-nc"],
        name.format("-NonCommercial-ShareAlike 4.0"): ["cc-by-nc-sa"],
        name.format("-NonCommercial-NoDerivatives 4.0"): ["cc-by-nc-nd"],
        "Creative Commons Attribution-NoDerivs 3.0 Unported": ["cc-by-nd"],
        "Creative Commons and attribution": [],
    }
    got = licenses.scan_licenses(spark.createDataFrame([("", i, t) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(texts.values()))
    assert not any(r.exact_labels for r in got)


def test_notices_can_be_given_as_a_table(spark):
    notices = spark.createDataFrame([("house", "For use within Our House, only!"), ("other", "some other words")], "label string, text string")
    docs = spark.createDataFrame([("", 1, "x for use within our house only"), ("", 2, "released under the MIT license"), ("", 3, "cc by")], SCHEMA)
    got = licenses.scan_licenses(docs, notices).collect()
    assert {r.doc_id: (r.labels, r.n_words) for r in got} == {1: (["house"], 7), 2: ([], 5), 3: (["cc-by"], 2)}
