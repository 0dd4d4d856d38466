"""Removal of repeated passages, against a count of every string of the minimum length."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import types as T

from graphloom.llm import passages

SCHEMA = T.StructType([T.StructField("passages", T.StringType()), T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


def direct(texts, least):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + least] for t in data for i in range(len(t) - least + 1))
    for text in data:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - least + 1):
            if seen[text[i : i + least]] > 1:
                gone[i : i + least] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
        yield [tuple(x) for x in edges.reshape(-1, 2).tolist()], bytes(c for c, g in zip(text, gone, strict=False) if not g)


def made_up_texts():
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("abcdeéß漢 \n") for _ in range(pick.randrange(1, 9)))
    common = ["".join(word() for _ in range(40)) for _ in range(6)]
    texts = [None, "", "a", "x" * 39, "x" * 40, "y" * 41, "abc" * 300, "abc" * 300 + "d", "\x00" * 90]
    for _ in range(150):
        parts = ["".join(word() for _ in range(pick.randrange(12)))]
        for _ in range(pick.randrange(4)):
            text = pick.choice(common)
            a = pick.randrange(len(text))
            parts += [text[a : a + pick.randrange(20, 150)], word()]
        texts.append("".join(parts))
    return texts + texts[20:24]


def test_removed_ranges_equal_a_count_of_all_strings(spark, monkeypatch):
    texts = made_up_texts()
    frame = spark.createDataFrame([("old", i, t) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    want = list(direct(texts, 40))
    for sorted_bytes, part_bytes, anchor_bytes in ((passages.SORTED_BYTES, passages.PART_BYTES, None), (500, 300, 10)):
        monkeypatch.setattr(passages, "SORTED_BYTES", sorted_bytes)
        monkeypatch.setattr(passages, "PART_BYTES", part_bytes)
        rows = {r.doc_id: r.passages for r in passages.remove_repeated(frame, 40, anchor_bytes=anchor_bytes).collect()}
        assert len(rows) == len(texts)
        for i, (removed, kept) in enumerate(want):
            assert ([tuple(x) for x in rows[i].removed], bytes(rows[i].kept)) == (removed, kept), (i, texts[i])


def test_short_passages_may_stay(spark):
    many, few = "ab cd ef gh ij kl " * 3, "abcdefghijklmnopqrstuvwxyz0123456789 and so on"
    frame = spark.createDataFrame([("", i, f"{i}{many}{i}{few}{i}") for i in range(2)], SCHEMA)
    kept = {r.doc_id: bytes(r.passages.kept) for r in passages.remove_repeated(frame, 40, least_words=10).collect()}
    assert kept == {i: f"{i}{i}{few}{i}".encode() for i in range(2)}


def test_suffix_order_and_common_prefixes():
    pick = np.random.default_rng(1)
    for letters in (1, 2, 5):
        text = np.append(pick.integers(1, letters + 1, 400).astype(np.uint8), np.uint8(0))
        suffixes = [text[i:].tobytes() for i in range(len(text))]
        order = passages.suffix_order(text)
        assert order.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
        apart = passages.told_apart(text, order, 4)
        same = [suffixes[a][:4] == suffixes[b][:4] and len(suffixes[b]) >= 4 for a, b in zip(order[:-1], order[1:], strict=True)]
        assert (~apart[1:]).tolist() == same


def test_empty_table_and_rows_without_an_id(spark):
    assert passages.remove_repeated(spark.createDataFrame([], SCHEMA), 40).count() == 0
    rows = [("", None, "z" * 50), ("", 1, "q" * 10 + "r" * 30), ("", 1, "q" * 10 + "r" * 30)]
    kept = sorted(bytes(r.passages.kept) for r in passages.remove_repeated(spark.createDataFrame(rows, SCHEMA), 40).collect())
    assert kept == [b"", b"", b"z" * 50]
