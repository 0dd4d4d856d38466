"""License notices in texts, found by diagonal voting in plain DataFrame operations.

All neighbouring word pairs of a text are joined by hash with the pairs of known
phrases. A pair at word ``p`` of the text and word ``q`` of a phrase votes for the
diagonal ``p - q``, where the phrase would start. Votes on neighbouring diagonals
belong to one place with a word more or less; the share of a phrase's pairs found
there decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count only word by word, and their labels.
EXACT_PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: Sentences of license notices that may be changed a little, and their labels.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
]
_NC, _SA = ["noncommercial", "non commercial"], ["sharealike", "share alike"]
_ND = ["noderivatives", "noderivs", "no derivatives", "no derivs"]
#: What follows the name of a license whose name is also the start of another one's.
_ENDS = ["1", "2", "3", "4", "license", "licence"]
#: Names of licenses that differ by a single word, so that every word counts, and their labels.
NAMES = [
    ("agpl", "gnu affero general public license"),
    ("cc0", "cc0 1 0 universal"),
    ("lgpl", "gnu lesser general public license"),
    *(
        (label, f"creative commons attribution {rest}")
        for label, names in [
            ("cc-by", _ENDS),
            ("cc-by-nc", [f"{nc} {end}" for nc in _NC for end in _ENDS]),
            ("cc-by-nc-nd", [f"{nc} {nd}" for nc in _NC for nd in _ND]),
            ("cc-by-nc-sa", [f"{nc} {sa}" for nc in _NC for sa in _SA]),
            ("cc-by-nd", _ND),
            ("cc-by-sa", _SA),
        ]
        for rest in names
    ),
]
#: Share of a notice's word pairs that a place must have, and words by which its diagonals may differ.
LEAST_SHARE, MOST_SHIFT = 0.75, 2
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_word_pairs(texts: DataFrame) -> DataFrame:
    """For ``text`` a row for each word with the next one and their hash, then one of two empty words.

    Lower case beyond A-Z changes no word into another one that is asked for here.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    # Columns of their own, since a function's body would split the text again for every word.
    listed = texts.withColumn("words", F.array_append(words, F.lit("")))
    listed = listed.withColumn("following", F.array_append(F.slice("words", 2, F.size("words")), F.lit("")))
    pairs = F.zip_with(
        "words",
        "following",
        lambda word, following: F.struct(
            F.xxhash64(word, following).alias("hash"), word.alias("word"), following.alias("next")
        ),
    )
    kept = [column for column in texts.columns if column != "text"]
    return listed.select(*kept, F.posexplode(pairs).alias("place", "pair")).select(*kept, "place", "pair.*")


def phrase_pairs(spark: SparkSession, notices: DataFrame | None = None) -> DataFrame:
    """The word pairs of all phrases. The empty pair that ends each text is phrase 0."""
    phrases = [("", "", True, 1.0), *((label, text, True, 1.0) for label, text in EXACT_PHRASES)]
    if notices is None:
        phrases += [(label, text, False, LEAST_SHARE) for label, text in NOTICES] + [(label, text, False, 1.0) for label, text in NAMES]
    rows = [
        F.struct(
            F.lit(i).cast("long").alias("phrase"), F.lit(label).alias("label"), F.lit(text).alias("text"),
            F.lit(exact).alias("exact"), F.lit(least).alias("least"),
        )
        for i, (label, text, exact, least) in enumerate(phrases)
    ]
    listed = spark.range(1).select(F.inline(F.array(*rows)))
    if notices is not None:
        number = F.monotonically_increasing_id() + len(phrases)
        share = F.col("least_share").cast("double") if "least_share" in notices.columns else F.lit(None).cast("double")
        listed = listed.unionByName(
            notices.select(
                number.alias("phrase"), F.col("label").cast("string").alias("label"), F.col("text").cast("string").alias("text"),
                F.lit(False).alias("exact"), F.coalesce(share, F.lit(LEAST_SHARE)).alias("least"),
            )
        )
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    size = F.greatest(F.lit(1), F.size(words) - 1)
    pairs = with_word_pairs(listed.withColumn("size", size)).withColumnRenamed("place", "at")
    return pairs.filter("phrase = 0 OR next <> ''")


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """For each row of ``docs`` its doc_id, n_words and what was found.

    ``places`` has the start of each exact phrase's occurrence in order, words counted
    from 0; ``exact_labels`` and ``labels`` the distinct labels in order, the latter with
    those of notices; ``score`` the largest share of a phrase found, 0 without any.
    Words are runs of ASCII letters and digits and of all characters beyond ASCII, in
    lower case. Null and empty texts have none. Repeated rows and null ids stay; other
    columns are ignored.

    ``notices`` (label, text of two words or more, and if wanted least_share, the share of
    its word pairs that must be found) takes the place of the notices and names listed here.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    pairs = with_word_pairs(rows)
    phrases = phrase_pairs(docs.sparkSession, notices)
    # The phrases listed here have a few hundred pairs, whatever the input.
    votes = pairs.join(F.broadcast(phrases) if notices is None else phrases, ["hash", "word", "next"])

    diagonals = votes.groupBy("row", "doc_id", "phrase", "label", "exact", "least", "size", (F.col("place") - F.col("at")).alias("start")).agg(
        F.count(F.lit(1)).alias("votes")
    )
    by_start = Window.partitionBy("row", "phrase").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start", 1, -1000).over(by_start) > MOST_SHIFT)
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(by_start))
    places = merged.groupBy("row", "doc_id", "phrase", "label", "exact", "least", "size", "group").agg(
        F.min("start").alias("start"), F.least(F.lit(1.0), F.sum("votes") / F.first("size")).alias("share")
    )
    is_end = F.col("phrase") == 0
    found = ~is_end & (F.col("share") >= F.col("least"))
    exact = found & F.col("exact")
    return places.groupBy("row", "doc_id").agg(
        F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(exact, F.col("start").cast("long")))).alias("places"),
        F.array_sort(F.collect_set(F.when(exact, F.col("label")))).alias("exact_labels"),
        F.array_sort(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(~is_end, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
