"""Importance resampling, against plain counts and a full sort."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from graphloom.llm import importance

SCHEMA = "doc_id long, text string, score string, row int"


def direct(docs, target, most_words, least_words, percent):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]

    found = [buckets(text) for _, text in docs]
    here, there = (Counter(b for _, all_of_it in side for b in all_of_it) for side in (found, [buckets(t) for t in target]))
    ratio = lambda b: (there[b] + 1) * (here.total() + 50) / ((here[b] + 1) * (there.total() + 50))
    gains = [math.floor(1000 * math.log(ratio(b))) for b in range(50)]
    rows = []
    for (doc_id, _), (n_words, runs) in zip(docs, found, strict=True):
        weight = sum(gains[b] for b in runs) // len(runs) if runs else 0
        noise = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))
        rows.append((doc_id, len(runs), weight, score, n_words >= least_words))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = order[: len(order) * percent // 100]
    return Counter(r[:4] for r in rows), [r[:4] for r in drawn]


@pytest.mark.parametrize("most_words", [1, 2])
def test_draw_equals_a_full_sort(spark, monkeypatch, most_words):
    monkeypatch.setattr(importance, "FEW_KEYS", 5)
    monkeypatch.setattr(importance, "BLOCK_KEYS", 40)
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abABéß漢7", k=pick.choice([1, 2, 3, 70])))
    text = lambda: "".join(word() + pick.choice([" ", "\n", "-", "... "]) for _ in range(pick.randrange(12)))
    docs = [(i, text()) for i in range(400)] + [(7, "a b c d e f")] * 3 + [(None, "b " * 9)] * 2 + [(500, None), (501, ""), (502, "x" * 5000)]
    target = [text() for _ in range(30)] + [None]
    frame = spark.createDataFrame([(*row, "old", 1) for row in docs], SCHEMA).repartition(6)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, wanted, 30, 4, 50, most_words).collect()
    rows, drawn = direct(docs, target, most_words, 4, 30)
    assert Counter(tuple(r)[:4] for r in got) == rows
    ranked = sorted((r for r in got if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [tuple(r)[:4] for r in ranked] == drawn


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "one two", None, None)], SCHEMA)
    empty = docs.limit(0)
    assert [r["rank"] for r in importance.resample(docs, empty, 10).collect()] == [None]
    assert importance.resample(empty, docs, 10).count() == 0


def test_checksums():
    pick = np.random.default_rng(1)
    data = pick.integers(0, 256, 3000).astype(np.uint8)
    starts = pick.integers(0, 2000, 200)
    ends = starts + pick.choice([0, 1, 5, 63, 64, 65, 900], 200)
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    assert importance.checksums(data, starts, ends).tolist() == want
